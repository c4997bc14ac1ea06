"""Web archives: write pages as WARC records, and read archives even where they are damaged.

Each record is a gzip member of its own. A page whose payload an earlier record has is
written as a revisit of that record, without the payload. The reader checks every record;
after a failed check it searches for the next member or version line that begins a valid
record, goes on from there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spark's text writer ends each value with a separator, so values are followed by an empty gzip member.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_MEMBER, _VERSION, _END = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
#: Records of one archive file. Files are read whole, so this bounds a task's memory.
RECORDS_PER_FILE = 5_000

RECORD_FIELDS = ("file string, start long, size long, problem string, record_type string, record_id string, refers_to string, "
                 "uri string, payload_digest string, payload_bytes long, payload binary")


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: five hexadecimal digits are as many bits as four of base 32."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(page: dict, date: str) -> bytes:
    payload, revisit = page["payload"], page["first"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % page["bytes"]
    block = http if revisit else http + payload
    uri = "".join(c if c > " " else "%%%02X" % ord(c) for c in page["url"] or "")
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page['id'] or ''}>"),
              ("WARC-Date", date), ("WARC-Target-URI", uri), ("WARC-Payload-Digest", f"sha1:{page['digest']}"),
              ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")]
    if revisit:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:page:{page['first']}>")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + _END


def write_warc(pages: DataFrame, path: str, date: str, page_id: str = "page_id", url: str = "url",
               payload: str = "html", least_revisit: int = 0) -> None:
    """Write one record for each row to archives in the new folder `path`.

    Of rows with equal payloads of at least `least_revisit` bytes, the one with the smallest
    id is a response and the others revisit it; if that id is repeated, each of its rows is a
    response. A null payload is empty, a null URL too. Rows without an id are revisits where
    another row with an id has the payload. `date` is the records' time, like 2026-02-10T00:00:00Z.
    """
    body = F.coalesce(F.col(f"`{payload}`").cast("binary"), F.lit(b""))
    rows = pages.select(F.col(f"`{page_id}`").alias("id"), F.col(f"`{url}`").alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("bytes", F.length("payload").cast("long"))
    keys = rows.where(F.col("bytes") >= least_revisit).groupBy("digest", "id").agg(F.lit(1))
    first = keys.groupBy("digest").agg(F.min("id").alias("first"))
    # Only ids and digests meet by digest, so a payload that many pages share isn't moved by it.
    revisits = keys.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("first"))).select(
        F.col("id").alias("own_id"), F.col("digest").alias("own_digest"), F.col("first").cast("string"))
    judged = rows.join(revisits, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("digest") == F.col("own_digest")), "left")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                made = [gzip.compress(_record(page, date), 6, mtime=0) for page in batch.slice(start, 500).to_pylist()]
                yield pa.record_batch([pa.array(made, pa.binary())], ["value"])

    records = judged.select(F.col("id").cast("string"), "url", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
                            "digest", "bytes", "first").mapInArrow(members, "value binary")
    writer = records.select(F.col("value").cast("string")).write.options(
        lineSep=_EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=RECORDS_PER_FILE)
    writer.text(path)


def _member(data: memoryview, start: int) -> tuple[bytes, int]:
    """Content of the gzip member at `start` and where it ends; its checksum is checked."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    while not unpack.eof:
        piece = data[at:at + 65536]
        if not piece:
            raise ValueError("member is cut off")
        parts.append(unpack.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(unpack.unused_data)


def _parse(data: bytes, start: int) -> tuple[dict, int]:
    """The record at `start` and where it ends; ValueError if a check fails."""
    closing = data.find(_END, start) if data.startswith(_VERSION, start) else -1
    if closing < 0:
        raise ValueError("no record header")
    lines = data[start:closing].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    begin = closing + 4
    end = begin + int(fields["content-length"])
    block = data[begin:end]
    if data[end:end + 4] != _END:
        raise ValueError("record doesn't end where it should")
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
        raise ValueError("block digest differs")
    http, _, payload = block.partition(_END) if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    revisit = fields.get("warc-type") == "revisit"
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
            "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"),
            "payload_digest": fields.get("warc-payload-digest"), "payload": None if revisit else payload,
            "payload_bytes": int(sizes[0]) if revisit and sizes else len(payload)}, end + 4


def salvage(data: bytes) -> Iterator[dict]:
    """Valid records of an archive in order, and between them the gaps, which have a `problem`.

    A gzip member may hold several records; they and the gaps between them all have the
    member's place. A member without a valid record is a gap itself.
    """
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            if data.startswith(_MEMBER, at):
                content, end = _member(view, at)
                records = list(salvage(content))
                if records and all("problem" in record for record in records):
                    raise ValueError(records[0]["problem"])
            else:
                record, end = _parse(data, at)
                records = [record]
        except (ValueError, zlib.error) as error:
            gap, problem = (at, str(error)) if gap is None else (gap, problem)
            places = [place for mark in (_MEMBER, _VERSION) if (place := data.find(mark, at + 1)) >= 0]
            at = min(places, default=len(data))
            continue
        if gap is not None:
            yield {"start": gap, "size": at - gap, "problem": problem}
            gap = None
        for record in records:
            yield {**record, "start": at, "size": end - at}
        at = end
    if gap is not None:
        yield {"start": gap, "size": at - gap, "problem": problem}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in a folder, compressed by record or not at all.

    A gap has its place and `problem` and nothing else. `payload_bytes` and `payload_digest`
    are those of the full payload, also for revisits, whose own `payload` is null. Archives are
    read whole, one at a time in each task, and may have up to 2 GB.
    """
    columns = [field.split() for field in RECORD_FIELDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows = []
                for found in salvage(batch.column(1)[k].as_py()):
                    rows.append({"file": batch.column(0)[k].as_py(), **found})
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, RECORD_FIELDS)


def archive_pages(pages: DataFrame, path: str, date: str = "2026-02-10T00:00:00Z") -> DataFrame:
    """Archive all pages in the new folder `path`, then report each page as the archives hold it."""
    write_warc(pages, path, date)
    def page(urn: str) -> Column:
        return F.nullif(F.regexp_extract(urn, "^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    records = read_warc(pages.sparkSession, path).where("problem is null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", F.substring("payload_digest", 6, 32).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))
