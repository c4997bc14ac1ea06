"""Language-model scores from a hashed maximum-entropy model with class-factored softmax.

The probability of a word is that of its class after the two words before, times that of the
word within its class. The most frequent words are classes of their own; all others share
classes by a hash of their ending, so every word, known or not, has one. The first factor is
a softmax over features of the previous word (n-gram) and the one before it (skip), each
hashed to the class of that word. The second comes from counts over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.llm.language import held_out
from skyweave.llm.text import SPACED, Texts, blocks
from skyweave.session import run_folder

OWN_CLASSES, SHARED_CLASSES = 192, 64
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Words whose counts every task has at hand; the counts of all others are found by a join.
FREQUENT_WORDS = 1 << 18
UPDATES = 8
_END = np.uint64(0x5DEECE66D)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of each text's words and its end, the shared class of each, and how many each text has."""
    texts = Texts(column, lower=True)
    starts, ends = texts.spans(SPACED)
    words, per_text = texts.fingerprints(starts, ends), texts.per_text(starts)
    ending = texts.data[ends - 1] * np.uint16(31) + np.where(ends - starts > 1, texts.data[ends - 2], 0)
    places = np.cumsum(per_text)
    return np.insert(words, places, _END), np.insert(ending % SHARED_CLASSES, places, 0).astype(np.int64), per_text + 1


@dataclass
class LanguageModel:
    frequent: np.ndarray      # sorted fingerprints
    counts: np.ndarray        # their counts in training
    own: np.ndarray           # sorted fingerprints of the words with a class of their own
    total: int                # tokens in training
    distinct: int
    sizes: np.ndarray         # by shared class: counts of its words, plus one for each and for an unknown one
    weights: np.ndarray       # feature x previous class x class

    def classes(self, words: np.ndarray, shared: np.ndarray) -> np.ndarray:
        at, found = _find(self.own, words)
        return np.where(found, at, OWN_CLASSES + shared)

    def contexts(self, classes: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes of the previous word and of the one before; before a text there are ends."""
        start = self.classes(np.array([_END]), np.array([0]))[0]
        begins = np.cumsum(per_text) - per_text
        last = np.concatenate([[start], classes[:-1]])
        last[begins] = start
        skip = np.concatenate([[start], last[:-1]])
        skip[begins] = start
        return last, skip


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where values would stand in a sorted table, and whether they do."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _sums(values: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(per_text) - per_text) if len(per_text) else np.empty(0)


def count_words(texts: DataFrame, path: str) -> DataFrame:
    """How often each word stands in all texts: `word`, its shared class `shared`, and `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, 0):
                words, shared, _ = tokens(block.column(0))
                distinct, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(shared[first]), pa.array(n)], ["word", "shared", "n"])

    found = texts.mapInArrow(count, "word long, shared long, n long")
    found.groupBy("word").agg(F.min("shared").alias("shared"), F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def train_scorer(texts: DataFrame, words: DataFrame, path: str) -> LanguageModel:
    """Fit the model to all texts (the only column), whose word counts are in `words`.

    One pass gathers how often each class follows each feature, and each pair of features; the
    updates then run over the stored pairs, as many tasks as those need. What the driver holds
    is bounded by the number of classes and of frequent words.
    """
    spark = texts.sparkSession
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent, shared, counts = (top[c].to_numpy() for c in ("word", "shared", "n"))
    frequent = frequent.astype(np.int64).view(np.uint64)
    sizes = np.ones(SHARED_CLASSES)
    for row in words.groupBy("shared").agg((F.sum("n") + F.count("*")).alias("size")).collect():
        sizes[row["shared"]] += row["size"]
    np.subtract.at(sizes, shared[:OWN_CLASSES], counts[:OWN_CLASSES] + 1)
    order, total = np.argsort(frequent), words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = LanguageModel(frequent[order], counts[order], np.sort(frequent[:OWN_CLASSES]), *total, sizes, np.zeros((2, CLASSES, CLASSES)))

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((3, CLASSES * CLASSES), np.int64)
        for batch in batches:
            for block in blocks(batch, 0):
                found, common, per_text = tokens(block.column(0))
                own = model.classes(found, common)
                last, skip = model.contexts(own, per_text)
                for k, pair in enumerate((last * CLASSES + own, skip * CLASSES + own, last * CLASSES + skip)):
                    seen[k] += np.bincount(pair, minlength=CLASSES * CLASSES)
        kind, cell = np.nonzero(seen)
        yield pa.record_batch([pa.array(kind), pa.array(cell), pa.array(seen[kind, cell])], ["kind", "cell", "n"])

    texts.mapInArrow(observe, "kind long, cell long, n long").groupBy("kind", "cell").agg(F.sum("n").alias("n")).write.parquet(path)
    seen = spark.read.parquet(path)
    rows = seen.where("kind < 2").toArrow()
    observed = np.zeros((2, CLASSES * CLASSES))
    observed[rows["kind"].to_numpy(), rows["cell"].to_numpy()] = rows["n"].to_numpy()
    observed = observed.reshape(2, CLASSES, CLASSES)
    share = observed[0].sum(axis=0) + 1
    prior = share / share.sum()
    smooth = (observed + 10 * prior) / (observed.sum(axis=2, keepdims=True) + 10)
    weights = np.log(smooth)
    weights[1] -= np.log(prior)
    for _ in range(UPDATES):
        expected = expectation(seen.where("kind = 2").select("cell", "n"), weights)
        weights = weights + 0.5 * (observed - expected) / (np.maximum(observed, expected) + 10)
    return replace(model, weights=weights)


def expectation(contexts: DataFrame, weights: np.ndarray) -> np.ndarray:
    """How often the model expects each class after each feature: the other half of its gradient."""
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(weights)
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                last, skip = np.divmod(part.column(0).to_numpy(), CLASSES)
                odds = np.exp(weights[0, last] + weights[1, skip])
                odds *= (part.column(1).to_numpy() / odds.sum(axis=1))[:, None]
                for k, feature in enumerate((last, skip)):
                    order = np.argsort(feature, kind="stable")
                    values, starts = np.unique(feature[order], return_index=True)
                    sums[k, values] += np.add.reduceat(odds[order], starts)
        yield pa.record_batch([pa.array([sums.tobytes()], pa.binary())], ["sums"])

    parts = contexts.coalesce(8).mapInArrow(expect, "sums binary").toLocalIterator()
    return sum((np.frombuffer(row["sums"]).reshape(weights.shape) for row in parts), np.zeros_like(weights))


def score_texts(docs: DataFrame, model: LanguageModel, words: DataFrame, path: str, text: str = "text", result: str = "scores") -> DataFrame:
    """All other columns of `docs`, and a struct `result` of `n_tokens`, `n_known`, `base_score` and `score` of each text.

    `docs` may have columns of any names but that of `result`.
    Scores are log10 probabilities: `base_score` counts words alone, `score` is the model's.
    A null or empty text has one token, its end. Each row is scored for itself, repeated ones too.
    """
    if result in docs.columns:
        raise ValueError(f"the documents already have a column {result!r}; name another one for the scores")
    keep = {f"kept {k}": c for k, c in enumerate(docs.columns) if c != text}
    normal = np.stack([np.logaddexp.reduce(row + model.weights[1], axis=1) for row in model.weights[0]])
    names = ["key", "n_tokens", "n_known", "logs", "class_score", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch, 0):
                found, shared, per_text = tokens(block.column(0))
                own = model.classes(found, shared)
                last, skip = model.contexts(own, per_text)
                chance = model.weights[0][last, own] + model.weights[1][skip, own] - normal[last, skip]
                chance = chance / np.log(10) - np.where(own < OWN_CLASSES, 0, np.log10(model.sizes)[shared])
                at, known = _find(model.frequent, found)
                logs = np.where(known, np.log10(model.counts[at] + 1.0), 0.0) if len(model.counts) else np.zeros(len(found))
                rare = np.flatnonzero(~known)
                rare_words = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(_sums(~known, per_text))]).astype(np.int32)), pa.array(found[rare].view(np.int64)))
                n = block.num_rows
                yield pa.record_batch([
                    *block.columns[1:], pa.array(np.arange(key, key + n)), pa.array(per_text), pa.array(_sums(known.astype(np.int64), per_text)),
                    pa.array(_sums(logs, per_text)), pa.array(_sums(chance + np.where(own < OWN_CLASSES, 0, logs), per_text)), rare_words],
                    [*keep, *names])
                key += n

    kept = [F.col(f"`{c}`").alias(name) for name, c in keep.items()]
    source, schema = docs.select(F.col(f"`{text}`"), *kept), docs.select(*kept).schema
    for name, kind in zip(names, ("long", "long", "long", "double", "double", T.ArrayType(T.LongType())), strict=True):
        schema = schema.add(name, kind)
    source.mapInArrow(score, schema).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    seen = scored.select("key", F.explode("rare").alias("word")).join(words.select("word", "n"), "word")
    more = seen.groupBy("key").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    extra = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(more, "key", "left").select(
        *[F.col(f"`{name}`").alias(c) for name, c in keep.items()],
        F.struct(
            "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (F.col("logs") + extra - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
            (F.col("class_score") + extra).alias("score")).alias(result))


def document_scores(docs: DataFrame) -> DataFrame:
    """Score every document with a model that learned from six sevenths of them."""
    folder, out = run_folder(docs.sparkSession, "scores"), held_out("doc_id", 7, 2)
    texts = docs.where(~out).select("text")
    words = count_words(texts, f"{folder}/words")
    model = train_scorer(texts, words, f"{folder}/features")
    rows = docs.select("doc_id", out.alias("held_out"), "text")
    return score_texts(rows, model, words, f"{folder}/scored").select(
        "doc_id", "held_out", "scores.n_tokens", "scores.n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "scores.base_score", "scores.score")
