"""Documents with nearly the same word shingles: a Jaccard join by T-occurrence search.

Two sets with a Jaccard similarity of p % share at least p % of the larger one's shingles. For
one document, DivideSkip looks for others that occur in so many of its inverted lists: it
merges the short lists, and looks candidates up in the few long ones by binary search.

To spread this, documents with equal sets become one, and documents that agree in a band of
minhashes form a pool. Bands are so many that a pair at the threshold has a chance of 1e-9
to agree in none. Each pool gets an inverted index of its own; large pools get several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.llm.components import connected_components
from skyweave.llm.text import SPACED, Texts, blocks, mix, windows
from skyweave.session import run_folder

#: Shingles that one inverted index may hold, which bounds the memory of a task.
INDEX_SHINGLES = 4_000_000
MISSED = 1e-9
BAND_ROWS = 5


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text, as fingerprints; A-Z count as a-z."""
    grams, per_text = windows(*Texts(column, lower=True).words(SPACED), words)
    return [np.unique(part) for part in np.split(grams, np.cumsum(per_text)[:-1])] if len(per_text) else []


class MinHash:
    def __init__(self, percent: int):
        agree = (percent / 100) ** BAND_ROWS
        self.bands = 1 if percent == 100 else math.ceil(math.log(MISSED) / math.log(1 - agree))
        random = np.random.default_rng(percent)
        self._factors = random.integers(0, 1 << 63, self.bands * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._masks = random.integers(0, 1 << 63, self.bands * BAND_ROWS, dtype=np.uint64)

    def keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """A key for each set and band; no set is empty."""
        shingles, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
        keys = np.empty((len(sets), self.bands), np.uint64)
        for band in range(self.bands):
            key = np.full(len(sets), band, np.uint64)
            for k in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                key = mix(key * np.uint64(3) + np.minimum.reduceat((shingles ^ self._masks[k]) * self._factors[k], starts))
            keys[:, band] = key
        return keys


class InvertedIndex:
    """The documents that hold each shingle, for those documents that aren't linked with any yet."""

    def __init__(self, sets: list[np.ndarray], alive: np.ndarray):
        self.sets, self.size = sets, len(sets)
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        self.refresh(alive)

    def refresh(self, alive: np.ndarray) -> None:
        own = np.flatnonzero(alive)
        self.documents = len(own)
        shingles = np.concatenate([self.sets[k] for k in own]) if len(own) else np.empty(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.postings = np.repeat(own, self.sizes[own])[order]
        self.shingles, self.starts, self.lengths = np.unique(shingles[order], return_index=True, return_counts=True)
        self.keys = np.repeat(np.arange(len(self.shingles)), self.lengths) * self.size + self.postings

    def search(self, query: int, percent: int) -> np.ndarray:
        """Documents in the index that are similar to one of the sets."""
        own = self.sets[query]
        at = np.minimum(np.searchsorted(self.shingles, own), len(self.shingles) - 1)
        lists = at[self.shingles[at] == own]
        least = -(-percent * len(own) // 100)
        if len(lists) < least:
            return lists[:0]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        n_long = min(int(least / (0.01 * math.log2(self.lengths[lists[-1]] + 1) + 1)), least - 1)
        short, long = lists[:len(lists) - n_long], lists[len(lists) - n_long:]
        lengths = self.lengths[short]
        places = np.repeat(self.starts[short] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        found, times = np.unique(self.postings[places], return_counts=True)
        enough = times >= least - n_long
        found, times = found[enough], times[enough]
        for part in np.array_split(long, max(1, len(long) * len(found) // 1_000_000)) if len(found) else ():
            probes = part[:, None] * self.size + found
            places = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            times = times + (self.keys[places] == probes).sum(axis=0)
        return found[100 * times >= percent * (len(own) + self.sizes[found] - times)]


def linked(sets: list[np.ndarray], pools: np.ndarray, percent: int) -> np.ndarray:
    """For each set the number of the first one that it is connected with; only sets of one pool are compared."""
    sets = [mix(own ^ np.uint64(pool * 0x9E3779B97F4A7C15 % (1 << 64))) for own, pool in zip(sets, pools.tolist(), strict=True)]
    sets = [np.sort(own) for own in sets]
    group, alive = np.arange(len(sets)), np.ones(len(sets), bool)
    waiting = np.bincount(pools)
    index = InvertedIndex(sets, alive)
    for first in range(len(sets)):
        queue = [first] if alive[first] else []
        if queue:
            alive[first], waiting[pools[first]] = False, waiting[pools[first]] - 1
        while queue:
            query = queue.pop()
            if not waiting[pools[query]]:
                break
            found = index.search(query, percent)
            found = found[alive[found]]
            alive[found], group[found] = False, first
            waiting[pools[query]] -= len(found)
            queue += found.tolist()
            if 2 * alive.sum() < index.documents and index.documents > 1000:
                index.refresh(alive)
    return group


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: `doc_id`, `n_shingles`, and `component_id`.

    Documents link when the intersection of their sets has at least `percent` % of the union's
    size. A set holds all different runs of `words` words; a text with fewer words has them all
    as one. `component_id` is the smallest id reachable by links; of a text without words, or a
    null, it is the document's own. Rows that share an id count as one document. A row with a
    null id gets the component of its equals, or null.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "similar")
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind, hashes = source.schema["doc_id"].dataType.simpleString(), MinHash(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, 1):
                sets = shingle_sets(block.column(1), words)
                filled = [own for own in sets if len(own)]
                keys = iter(hashes.keys(filled).view(np.int64)) if filled else iter(())
                sums = [(int(np.bitwise_xor.reduce(own)), int(own.sum())) if len(own) else None for own in sets]
                yield pa.record_batch([
                    block.column(0), pa.array(map(len, sets), pa.int64()),
                    pa.array([s and b"%d,%d" % s for s in sums], pa.binary()),
                    pa.array([next(keys) if len(own) else None for own in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "class", "bands"])

    source.mapInArrow(sign, f"doc_id {kind}, n_shingles long, class binary, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    signed.where("class is not null and doc_id is not null").groupBy("class").agg(
        F.min(F.struct("doc_id", "n_shingles", "bands")).alias("r")).select("class", "r.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    keys.groupBy("key").agg(F.min("doc_id").alias("root"), F.max("doc_id").alias("last")).where("root != last").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    edges = keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("root").alias("b")).distinct()
    pooled = connected_components(edges, f"{folder}/pools")
    members = pooled.select(F.col("node").alias("member"), F.col("component").alias("pool")).union(
        pooled.select("component", "component").distinct())
    links = _pool_links(source, classes, members, words, percent)
    components = connected_components(links, f"{folder}/components")

    named = classes.select("class", F.col("doc_id").alias("node")).join(components, "node", "left").select(
        "class", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "class").join(named, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _pool_links(source: DataFrame, classes: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges that connect what is similar within each pool.

    A pool too large for one index is cut into parts by document, and each two parts share an
    index, so that every pair of documents meets in one.
    """
    sizes = members.join(classes.groupBy(F.col("doc_id").alias("member")).agg(F.sum("n_shingles").alias("n")), "member")
    parts = sizes.groupBy("pool").agg((F.sum("n") * 2 / INDEX_SHINGLES).cast("int").alias("more"))
    more, part = F.col("more"), F.pmod(F.xxhash64("member"), F.col("more") + 1).cast("int")
    places = members.join(parts, "pool").withColumn("part", part).select(
        "member", "pool", "part", F.explode(F.sequence(F.lit(0), more)).alias("other"))
    places = places.select("member", "pool", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    texts = source.join(places.hint("shuffle_hash"), F.col("doc_id") == F.col("member"))
    dealt = texts.select("doc_id", "text", F.xxhash64("pool", "i", "j").alias("index")).repartition("index").sortWithinPartitions("index")
    kind = source.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, pools, size = [], [], [], 0

        def edges() -> pa.RecordBatch:
            first = linked(sets, np.unique(pools, return_inverse=True)[1], percent) if sets else np.empty(0, int)
            own = pa.array(ids, id_type)
            return pa.record_batch([own, own.take(pa.array(first))], ["a", "b"])

        id_type = None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for block in blocks(batch, 1):
                new = zip(block.column(0).to_pylist(), shingle_sets(block.column(1), words), block.column(2).to_pylist(), strict=True)
                for key, own, pool in new:
                    if size > INDEX_SHINGLES // 2 and pool != pools[-1]:
                        yield edges()
                        ids, sets, pools, size = [], [], [], 0
                    ids.append(key)
                    sets.append(own)
                    pools.append(pool)
                    size += len(own)
        if ids:
            yield edges()

    return dealt.mapInArrow(link, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(docs, words=3, percent=90)
