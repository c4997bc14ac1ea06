"""Benchmark decontamination with a positional inverted index of the training texts.

The index is kept in blocks of documents: each block lists, for each of its terms, the
positions where it stands. Finding a phrase in a block takes the list of its rarest term,
shifts it to where the phrase would begin, and keeps what the other terms' shifted lists
have too, rarest first. A block holds whole documents, so no list ever has to be moved
or gathered across the corpus, however frequent its term.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.llm.text import ALNUM, Texts, blocks
from skyweave.session import run_folder

#: Positions left free between documents; a proximity search reaches less far.
GAP = 1 << 10
#: Benchmark items are looked up this many words at a time.
QUERY_WORDS = 1 << 21


def build_index(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Store the postings of all words of all documents in the new folder `path`.

    One row for each block: its documents (`keys` are unique, `doc_ids` need not be), how many
    words they have and the position of their first, then the sorted `terms`, where each one's
    list ends, and the `positions` of all lists, as differences.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("doc_ids", T.ArrayType(kind)),
        T.StructField("n_words", T.ArrayType(T.LongType())), T.StructField("firsts", T.ArrayType(T.LongType())),
        T.StructField("terms", T.BinaryType()), T.StructField("ends", T.BinaryType()), T.StructField("positions", T.BinaryType())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch, 1):
                words, n_words = Texts(block.column(1), lower=True).words(ALNUM)
                firsts = np.cumsum(n_words + GAP) - n_words - GAP
                places = np.repeat(firsts - np.cumsum(n_words) + n_words, n_words) + np.arange(len(words))
                order = np.argsort(words, kind="stable")
                terms, starts = np.unique(words[order], return_index=True)
                ends = np.append(starts[1:], len(words))[:len(terms)]
                arrays = [np.arange(key, key + block.num_rows), None, n_words, firsts]
                key += block.num_rows
                ids = pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block.column(0))
                lists = [ids if a is None else pa.array([a.astype(np.int64)]) for a in arrays]
                steps = np.diff(places[order].astype(np.int32), prepend=np.int32(0))
                blobs = [pa.array([a.tobytes()], pa.binary()) for a in (terms, ends.astype(np.int32), steps)]
                yield pa.record_batch([*lists, *blobs], schema.names)

    source.mapInArrow(index, schema).write.option("compression", "zstd").parquet(path)


@dataclass
class Phrases:
    """Phrases of at most `size` terms; row k of `terms` has `lengths[k]` of them and comes from item `items[k]`."""

    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @staticmethod
    def of(texts: list[str | None], size: int) -> Phrases:
        words, n_words = Texts(pa.array(texts, pa.string()), lower=True).words(ALNUM)
        rows = []
        for item, (end, n) in enumerate(zip(np.cumsum(n_words), n_words, strict=True)):
            own = words[end - n:end]
            for start in range(max(n - size + 1, min(n, 1))):
                part = own[start:start + size]
                rows.append((item, len(part), np.pad(part, (0, size - len(part)))))
        items, lengths, terms = zip(*rows, strict=True) if rows else ((), (), ())
        return Phrases(np.array(items, int), np.array(lengths, int), np.array(terms, np.uint64).reshape(-1, size))


class Postings:
    """One block of the index."""

    def __init__(self, terms: bytes, ends: bytes, positions: bytes):
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.frombuffer(ends, np.int32).astype(np.int64)
        self.starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.positions = np.cumsum(np.frombuffer(positions, np.int32), dtype=np.int32)

    def search(self, phrases: Phrases, reach: int = 0) -> Iterator[tuple[int, np.ndarray, bool]]:
        """Phrase numbers with the positions where the phrase begins (True) or where its rarest
        term has all others within `reach` words (False)."""
        if not len(self.terms) or not len(phrases.terms):
            return
        number = np.minimum(np.searchsorted(self.terms, phrases.terms), len(self.terms) - 1)
        used = np.arange(phrases.terms.shape[1]) < phrases.lengths[:, None]
        present = ((self.terms[number] == phrases.terms) | ~used).all(axis=1)
        sizes = (self.ends - self.starts)[number]
        for k in np.flatnonzero(present):
            order = np.argsort(sizes[k, :phrases.lengths[k]], kind="stable")
            lists = [self.positions[self.starts[t]:self.ends[t]] for t in number[k, order]]
            found = lists[0] - order[0]
            for other, shift in zip(lists[1:], order[1:], strict=True):
                found = found[_has(other, found + shift)]
                if not len(found):
                    break
            if len(found):
                yield k, found, True
            if reach:
                near = lists[0]
                for other in lists[1:]:
                    after = np.searchsorted(other, near - reach)
                    near = near[(after < len(other)) & (other[np.minimum(after, len(other) - 1)] <= near + reach)]
                    if not len(near):
                        break
                if len(near):
                    yield k, near, False


def _has(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(values, wanted)
    return (at < len(values)) & (values[np.minimum(at, len(values) - 1)] == wanted)


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of all items, about `QUERY_WORDS` words at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(f"`{item_id}`").cast("string").alias("i"), F.col(f"`{text}`").alias("t")).toLocalIterator():
        ids.append(row["i"])
        texts.append(row["t"])
        size += len(row["t"] or "") // 5
        if size > QUERY_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def find_phrases(spark: SparkSession, index: str, items: DataFrame, path: str, size: int = 10, reach: int = 0,
                 item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Where phrases of the items occur in the indexed documents.

    A phrase is `size` consecutive words of an item, or all words of a shorter one. One row for
    each document, item and run of positions that phrases cover: `key` and `doc_id` of the
    document, `item_id`, `start` and `length` in words, and `exact`. With `reach`, rows that
    aren't exact tell where a phrase's rarest word has all its other words within `reach` words.
    The items are looked up in blocks; each block's matches are added to the folder `path`.
    """
    if reach >= GAP:
        raise ValueError(f"reach must be under {GAP}")
    stored = spark.read.parquet(index)
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("doc_id", stored.schema["doc_ids"].dataType.elementType),
                           *(T.StructField(n, k) for n, k in (("item_id", T.StringType()), ("start", T.LongType()),
                                                             ("length", T.LongType()), ("exact", T.BooleanType())))])

    def lookup(ids: list, phrases: Phrases):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = batch.slice(k, 1)
                    keys, doc_ids, firsts = (row.column(row.schema.get_field_index(c))[0].values for c in ("keys", "doc_ids", "firsts"))
                    begins = firsts.to_numpy()
                    spans: dict[tuple, list] = {}
                    postings = Postings(*(row.column(row.schema.get_field_index(c))[0].as_py() for c in ("terms", "ends", "positions")))
                    for phrase, starts, exact in postings.search(phrases, reach):
                        length = int(phrases.lengths[phrase]) if exact else 1
                        for start, doc in zip(starts.tolist(), (np.searchsorted(begins, starts, side="right") - 1).tolist(), strict=True):
                            spans.setdefault((doc, int(phrases.items[phrase]), exact), []).append((start, start + length))
                    rows = [(doc, ids[item], start - begins[doc], end - start, exact)
                            for (doc, item, exact), found in spans.items() for start, end in merged(found)]
                    docs, *rest = zip(*rows, strict=True) if rows else ((),) * 5
                    at = pa.array(docs, pa.int64())
                    kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
                    yield pa.record_batch([keys.take(at), doc_ids.take(at), *(pa.array(c, t) for c, t in zip(rest, kinds, strict=True))], schema.names)
        return search

    columns = stored.select("keys", "doc_ids", "firsts", "terms", "ends", "positions")
    spark.createDataFrame([], schema).write.parquet(path)
    for ids, texts in item_blocks(items, item_id, text):
        columns.mapInArrow(lookup(ids, Phrases.of(texts, size)), schema).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def merged(spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Runs covered by spans that touch or overlap."""
    start = end = None
    for first, last in sorted(spans):
        if end is not None and first <= end:
            end = max(end, last)
        else:
            if end is not None:
                yield start, end
            start, end = first, last
    if end is not None:
        yield start, end


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, size: int = 10, reach: int = 0, doc_id: str = "doc_id",
                           text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document: `key`, `doc_id`, `n_words`, the `spans` of words that stand in phrases
    of the benchmark, and the sorted `items` they come from; `near_items` with `reach`.

    A null text has no words and is clean. Repeated rows and ids are judged each for itself. An
    item without an id marks words but isn't listed. Without items every document is clean.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "phrase-index")
    build_index(docs, f"{folder}/index", doc_id, text)
    found = find_phrases(spark, f"{folder}/index", benchmark, f"{folder}/matches", size, reach, item_id, item_text)
    exact = F.col("exact")
    matches = found.groupBy("key").agg(
        F.array_sort(F.collect_set(F.when(exact, F.struct("start", (F.col("start") + F.col("length")).alias("end"))))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~exact, F.col("item_id")))).alias("near_items"))
    every = spark.read.parquet(f"{folder}/index").select(F.explode(F.arrays_zip("keys", "doc_ids", "n_words")).alias("d"))
    return every.select(F.col("d.keys").alias("key"), F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").alias("n_words")).join(matches, "key", "left")


def covered(spans: F.Column) -> F.Column:
    """Words in sorted spans, each counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.coalesce(F.aggregate(spans, start, lambda sum_, span: F.struct(
        (sum_["n"] + F.greatest(span["end"] - F.greatest(span["start"], sum_["end"]), F.lit(0))).alias("n"),
        F.greatest(sum_["end"], span["end"]).alias("end")), lambda sum_: sum_["n"]), F.lit(0).cast("long"))


def document_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document stands in the benchmark, and in how many items and which (as a digest)."""
    found = contaminated_documents(docs, benchmark)
    items, n_hit = F.coalesce("items", F.array().cast("array<string>")), covered(F.col("spans"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
