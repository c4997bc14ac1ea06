"""Remove passages that an earlier text has too, to the byte, by prefix-free parsing.

Every window of 100 bytes has a trigger: the place in it with the smallest rolling hash. A
phrase is the text under consecutive windows with the same trigger, so equal windows lie at
the same place of phrases that share a trigger, wherever the texts put them. Of equal phrases
only the first is left in the dictionary, which for repetitive text is much smaller than the
text. Dictionary phrases that share a trigger but differ go through a suffix array, which
brings their equal windows together in corpus order; all else is settled by the parse. No
window is longer than its phrase, so the order of whole phrases in the parse is never needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.llm.text import Texts, blocks, mix
from skyweave.session import run_folder

#: Bytes that the rolling hash covers.
TRIGGER = 32
#: Phrases that a task compares with each other before it passes them on.
TASK_PHRASES = 1_000_000
#: A place holds the first window's start and how many windows there are.
COUNT_BITS = 8

CUT = T.StructType([T.StructField("kept", T.BinaryType()), *(
    T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))])


def phrases(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First windows of all phrases, how many windows each has, and fingerprints of trigger and phrase."""
    size = len(texts.data)
    if size < length:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    at = np.arange(size - TRIGGER + 1)
    hashes = texts.fingerprints(at, at + TRIGGER)
    bits = np.uint64(size.bit_length())
    least = (hashes >> bits << bits) | at.astype(np.uint64)
    windows, width = length - TRIGGER + 1, 1
    while width < windows:
        step = min(width, windows - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    triggers = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.repeat(texts.offsets[1:], texts.sizes)[:len(triggers)] - np.arange(len(triggers)) >= length
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (triggers[1:] != triggers[:-1])
    begins = texts.offsets[:-1][texts.sizes >= length]
    first[begins] = True
    starts = np.flatnonzero(first)
    stops = np.flatnonzero(~inside)
    ends = np.minimum(np.append(starts[1:], len(triggers)), np.append(stops, len(triggers))[np.searchsorted(stops, starts)])
    return starts, ends - starts, hashes[triggers[starts]], texts.fingerprints(starts, ends + length - 1) | np.uint64(1)


def _place(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    return start.astype(np.int64) << COUNT_BITS | count.astype(np.int64)


def _unplace(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> COUNT_BITS, place & ((1 << COUNT_BITS) - 1)


def _parse(length: int):
    """Phrases of a task's texts. Those that the task itself has earlier are marked by phrase 0."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, documents = [], [], 0

        def rows() -> pa.RecordBatch:
            own = pa.concat_arrays(ids)
            document, trigger, phrase, place, digest = (np.concatenate(column) for column in zip(*parts, strict=True))
            rank = pc.rank(own, sort_keys="ascending", null_placement="at_start", tiebreaker="dense").to_numpy()[document]
            order = np.lexsort((place, digest, rank, phrase, trigger))
            document, trigger, phrase, place, digest, rank = (column[order] for column in (document, trigger, phrase, place, digest, rank))
            again = np.zeros(len(order), bool)
            again[1:] = (trigger[1:] == trigger[:-1]) & (phrase[1:] == phrase[:-1])
            once = ~again  # of phrases that repeated rows bring, one is left
            once[1:] |= (place[1:] != place[:-1]) | (digest[1:] != digest[:-1]) | (rank[1:] != rank[:-1])
            trigger = np.where(again, mix(place.view(np.uint64) + rank.astype(np.uint64)), trigger)  # spread them
            return pa.record_batch([pa.array(trigger.view(np.int64)[once]), pa.array(np.where(again, 0, phrase.view(np.int64))[once]),
                                    own.take(pa.array(document[once])), pa.array(place[once]), pa.array(digest[once])],
                                   ["trigger", "phrase", "doc_id", "place", "digest"])

        found = 0
        for batch in batches:
            for block in blocks(batch, 2):
                texts = Texts(block.column(2))
                starts, counts, trigger, phrase = phrases(texts, length)
                owner = texts.owner(starts)
                place = _place(starts - texts.offsets[owner], counts)
                ids.append(block.column(0))
                parts.append((owner + documents, trigger, phrase, place, block.column(1).to_numpy()[owner]))
                documents, found = documents + len(texts), found + len(starts)
                if found > TASK_PHRASES:
                    yield rows()
                    ids, parts, documents, found = [], [], 0, 0
        if found:
            yield rows()
    return parse


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted phrases, each place of a text once: rows with the same id and text are one document."""
    before: pa.RecordBatch | None = None  # the last row so far
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.ones(batch.num_rows, bool)
        numbers = [name for name in ("trigger", "phrase", "place", "digest") if name in batch.schema.names]
        new[1:] = np.any([np.diff(batch[name].to_numpy()) != 0 for name in numbers], axis=0)
        alike = np.flatnonzero(~new)
        new[alike] = ~_same(batch["doc_id"].take(pa.array(alike)), batch["doc_id"].take(pa.array(alike - 1)))
        if before is not None and all(before[name][0] == batch[name][0] for name in numbers):
            new[0] = not _same(before["doc_id"], batch["doc_id"][:1])[0]
        before = batch.slice(batch.num_rows - 1)
        yield batch if new.all() else batch.filter(pa.array(new))


def _same(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Where two columns are equal; a null equals a null."""
    return pc.if_else(pc.is_null(a), pc.is_null(b), pc.fill_null(pc.equal(a, b), False)).to_numpy(zero_copy_only=False)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted phrases: repeats, with a null trigger, and first ones whose trigger another phrase has."""
    before: tuple | None = None       # trigger and phrase of the last row so far
    waiting: pa.RecordBatch | None = None  # the last first phrase, until the next one is known
    waiting_shared = False
    for batch in _once(batches):
        if not batch.num_rows:
            continue
        trigger, phrase = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        last_trigger, last_phrase = np.roll(trigger, 1), np.roll(phrase, 1)
        new = np.ones(len(trigger), bool)
        new[1:] = (trigger[1:] != last_trigger[1:]) | (phrase[1:] != last_phrase[1:])
        new[0] = before is None or before != (trigger[0], phrase[0])
        new &= phrase != 0
        yield _found(batch, np.flatnonzero(~new), repeats=True)
        firsts = np.flatnonzero(new)
        if len(firsts):
            own = trigger[firsts]
            same = own[1:] == own[:-1]
            joined = waiting is not None and waiting.column(0)[0].as_py() == own[0]
            if waiting is not None and (waiting_shared or joined):
                yield _found(waiting, np.array([0]), repeats=False)
            shared = np.concatenate([[joined], same])
            shared[:-1] |= same
            yield _found(batch, firsts[:-1][shared[:-1]], repeats=False)
            waiting, waiting_shared = batch.slice(int(firsts[-1]), 1), bool(shared[-1])
        before = (trigger[-1], phrase[-1])
    if waiting is not None and waiting_shared:
        yield _found(waiting, np.array([0]), repeats=False)


def _found(batch: pa.RecordBatch, rows: np.ndarray, repeats: bool) -> pa.RecordBatch:
    part = batch.take(pa.array(rows, pa.int64()))
    trigger = pa.nulls(len(rows), pa.int64()) if repeats else part.column(0)
    return pa.record_batch([trigger, *part.columns[2:]], ["trigger", "doc_id", "place", "digest"])


def _excerpts(length: int):
    """The bytes of the phrases that each text is asked for."""
    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, 2):
                texts, asked = Texts(block.column(2)), block.column(3)
                owner = np.repeat(np.arange(len(texts)), pc.list_value_length(asked).to_numpy(zero_copy_only=False).astype(int))
                triggers, places = asked.flatten().flatten()
                starts, counts = _unplace(places.to_numpy())
                sizes = counts + length - 1
                begins = texts.offsets[owner] + starts
                ends = np.cumsum(sizes)
                at = np.repeat(begins - ends + sizes, sizes) + np.arange(sizes.sum())
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(offsets), pa.py_buffer(texts.data[at])])
                ids, digests = (block.column(k).take(pa.array(owner)) for k in (0, 1))
                yield pa.record_batch([triggers, ids, places, digests, data], ["trigger", "doc_id", "place", "digest", "bytes"])
    return excerpts


def suffix_array(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of `data` in the order of the `length` bytes that begin there, and a number for each that equal bytes share.

    Equal ones stay in the order of their places. Each step sorts pairs of ranks, which
    stand for neighbouring stretches, and so doubles how far the order looks.
    """
    width = min(7, length)  # so many bytes fit into one signed number
    key = np.zeros(len(data) - width + 1, np.int64)
    for k in range(width):
        key = key << 8 | data[k:k + len(key)]
    while True:
        order = np.argsort(key, kind="stable" if width == length else None)
        group = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        if width == length:
            return order, group
        rank, step = np.empty_like(group), min(width, length - width)
        rank[order] = group
        key, width = rank[:-step] * len(rank) + rank[step:], width + step


def _compare(length: int):
    """Windows of sorted phrases that an earlier phrase with the same trigger has too."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigger, seen = None, np.empty(0, np.uint64)  # windows of the trigger at the end of the last block
        for batch in _once(batches):
            for block in blocks(batch, 4):
                own = block.column(0).to_numpy()
                texts = Texts(block.column(4))
                counts = texts.sizes - length + 1
                ends = np.cumsum(counts)
                row = np.repeat(np.arange(len(own)), counts)
                at = np.arange(ends[-1]) + np.repeat(texts.offsets[:-1] - ends + counts, counts)
                again = np.zeros(len(texts.data), bool)
                inside = again.copy()
                inside[at] = True
                order, group = suffix_array(texts.data, length)
                order, group = order[inside[order]], group[inside[order]]
                again[order[1:][group[1:] == group[:-1]]] = True
                repeated = again[at]
                head, tail = own[row] == trigger, at[own[row] == own[-1]]
                if own[0] == trigger:
                    repeated[head] |= np.isin(texts.fingerprints(at[head], at[head] + length), seen)
                last = texts.fingerprints(tail, tail + length)
                seen = np.unique(np.concatenate([seen, last]) if own[-1] == trigger else last)
                trigger = own[-1]
                begin = repeated.copy()
                begin[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
                finish = repeated.copy()
                finish[:-1] &= ~repeated[1:] | (row[1:] != row[:-1])
                begin, finish = np.flatnonzero(begin), np.flatnonzero(finish) + 1
                start, _ = _unplace(block.column(2).to_numpy()[row[begin]])
                place = _place(start + begin - (ends - counts)[row[begin]], finish - begin)
                ids, digests = (block.column(k).take(pa.array(row[begin])) for k in (1, 3))
                yield pa.record_batch([ids, pa.array(place), digests], ["doc_id", "place", "digest"])
    return compare


def _cut(length: int, characters: bool):
    """What is left of texts without their repeated windows; `characters` keeps those that a cut would break."""
    def cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
        kept, figures = [], []
        for raw, places in zip(text.cast(pa.large_binary()), repeats, strict=True):
            data = np.frombuffer(raw.as_py() or b"", np.uint8)
            starts, counts = _unplace(places.values.to_numpy() if places.is_valid else np.empty(0, np.int64))
            steps = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + counts + length - 1, minlength=len(data) + 1)
            gone = np.cumsum(steps[:-1]) > 0
            if characters:
                first = np.flatnonzero((data & 0xC0) != 0x80)
                gone = np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(data))) if len(first) else gone
            kept.append(data[~gone].tobytes())
            figures.append((len(data), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
        sizes = np.array(figures, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *map(pa.array, sizes)], CUT.names)
    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text",
                             result: str = "passages", characters: bool = False) -> DataFrame:
    """All rows and columns of `docs`, and a struct `passages`: `kept` bytes, `n_bytes`, `n_removed`, `n_spans`.

    A byte goes if it lies in `length` bytes that also start earlier: in a text with a smaller
    id, or before in the same text. Texts are compared as they came, so it doesn't matter what
    else is removed. A null or empty text has 0 bytes. A null id comes before all others. Rows
    with the same id and text count as one document and all get its result; those with the same
    id and another text come in the order of a hash of their texts. `length` is 33 to 280.
    """
    if not TRIGGER < length <= TRIGGER + (1 << COUNT_BITS) - 8:
        raise ValueError("length must be 33 to 280")
    spark, folder, id_type = docs.sparkSession, run_folder(docs.sparkSession, "passages"), docs.schema[doc_id].dataType.simpleString()
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("digest"), F.col(f"`{text}`").alias("text"))
    found = f"trigger long, doc_id {id_type}, place long, digest long"
    parsed = source.where("text is not null").mapInArrow(_parse(length), f"trigger long, phrase long, doc_id {id_type}, place long, digest long")
    parsed.repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc_id", "digest", "place").mapInArrow(
        _settle, found).write.parquet(f"{folder}/settled")
    settled = spark.read.parquet(f"{folder}/settled")

    asked = _by_text(settled.where("trigger is not null"), F.struct("trigger", "place"))
    excerpts = source.join(asked.hint("shuffle_hash"), _same_text(F.col("doc_id"), F.col("digest"))).select(
        "doc_id", "digest", "text", "found").mapInArrow(_excerpts(length), f"{found}, bytes binary")
    excerpts.repartition("trigger").sortWithinPartitions("trigger", "doc_id", "digest", "place").mapInArrow(
        _compare(length), f"doc_id {id_type}, place long, digest long").write.parquet(f"{folder}/compared")
    compared = spark.read.parquet(f"{folder}/compared")

    repeats = _by_text(settled.where("trigger is null").select("doc_id", "place", "digest").union(compared), F.col("place"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))  # no name in it can clash
    own_text = F.col("row")[text]
    cut = F.arrow_udf(_cut(length, characters), CUT)(own_text, F.col("found"))
    joined = rows.join(repeats.hint("shuffle_hash"), _same_text(F.col("row")[doc_id], F.xxhash64(own_text)), "left")
    return joined.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != result], cut.alias(result))


def _by_text(places: DataFrame, value: Column) -> DataFrame:
    return places.groupBy(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest")).agg(F.collect_list(value).alias("found"))


def _same_text(doc_id: Column, digest: Column) -> Column:
    return doc_id.eqNullSafe(F.col("own_id")) & (digest == F.col("own_digest"))


def unrepeated_texts(docs: DataFrame) -> DataFrame:
    """What is left of each document without its repeated passages, as a digest, and how much went."""
    cut = remove_repeated_passages(docs.select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_bytes", "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"))
