"""Language identification with error-correcting output codes.

Each language has a codeword. For each of its bits a binary classifier over hashed letter
trigrams tells the languages with a 1 from those with a 0. A text gets the language whose
codeword loses least against all predicted bits; each bit counts by how well it is known
to separate that language. If the second-best codeword is close, the text is ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.llm.text import BYTES, LOWER, Texts, blocks
from skyweave.session import run_folder

FEATURES = 1 << 14
#: Evidence of at most this many trigrams counts, since neighbouring ones aren't independent.
EVIDENCE = 200
#: Languages whose counts a task holds at once, 128 KB each.
HELD = 64
#: Texts under this score are ambiguous.
CLEAR = 0.9

_LETTER = ((BYTES >= 0x41) & (BYTES <= 0x5A)) | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
_NORMAL = np.where(_LETTER, LOWER, 0x20).astype(np.uint32)
_ASCII_LETTER = _LETTER & (BYTES < 0x80)
UNKNOWN = "und"
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])


def trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the normalised bytes with a letter in the middle, and how many each text has."""
    if len(texts.data) < 3:
        return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    data = _NORMAL[texts.data]
    codes = (data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(18)
    inside = np.zeros(len(data) + 1, bool)
    inside[1:-2] = data[1:-1] != 0x20
    for back in (0, 1):  # trigrams that reach into the next text
        inside[np.maximum(texts.offsets[1:] - back, 0)] = False
    sums = np.cumsum(inside)
    return codes[inside[1:-2]], np.diff(sums[texts.offsets])


def codewords(n: int) -> np.ndarray:
    """n rows of -1 and 1: every different split of up to 5 languages, else random splits."""
    if n <= 5:
        splits = [(1, *bits) for bits in itertools.product((1, -1), repeat=n - 1) if -1 in bits]
        return np.array(splits, np.int8).reshape(-1, n).T
    random, length = np.random.default_rng(n), 8 * (n - 1).bit_length()
    tries = [random.permuted(np.tile(np.where(np.arange(n) % 2, 1, -1)[:, None], length), axis=0) for _ in range(50)]
    return max(tries, key=lambda m: -np.max(m @ m.T - length * np.eye(n, dtype=int) * 2)).astype(np.int8)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray    # language x bit: -1 or 1
    weights: np.ndarray  # bit x feature: log odds
    trust: np.ndarray    # language x bit, each row adding up to 1

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The number of the best language of each text, and its score."""
        features, per_text = trigrams(texts)
        ends = np.cumsum(per_text)
        scale = np.minimum(1, EVIDENCE / np.maximum(per_text, 1))
        distance = np.zeros((len(texts), len(self.languages)))
        for bit, weights in enumerate(self.weights):
            sums = np.concatenate([[0], np.cumsum(weights[features], dtype=np.float64)])
            margin = (sums[ends] - sums[ends - per_text]) * scale
            distance += np.logaddexp(0, -margin[:, None] * self.codes[:, bit]) * self.trust[:, bit]
        likely = np.exp(distance.min(axis=1, keepdims=True) - distance)
        return distance.argmin(axis=1), 1 / likely.sum(axis=1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language, handed on whenever `HELD` languages have come up in a task."""
    sums: dict[str, np.ndarray] = {}

    def held() -> pa.RecordBatch:
        names, features, counts = [], [], []
        for name, own in sums.items():
            features.append(np.flatnonzero(own))
            counts.append(own[features[-1]])
            names += [name] * len(features[-1])
        whole = [np.concatenate([np.empty(0, np.int64), *parts]) for parts in (features, counts)]
        return pa.record_batch([pa.array(names, pa.string()), *map(pa.array, whole)], ["lang", "feature", "n"])

    for batch in batches:
        for block in blocks(batch, 1):
            features, per_text = trigrams(Texts(block.column(1)))
            names = block.column(0).to_pylist()
            number = {name: k for k, name in enumerate(dict.fromkeys(names))}
            own = np.repeat(np.array([number[name] for name in names], np.int64), per_text)
            for name, k in number.items():
                found = np.bincount(features[own == k], minlength=FEATURES)
                sums[name] = sums[name] + found if name in sums else found
                if len(sums) == HELD:
                    yield held()
                    sums.clear()
    yield held()


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every language from all rows that have one and a text with letters.

    Trigrams are counted over whole texts and stored by language. The driver takes the
    languages one after the other and adds each to the classifiers of its codeword's bits, so
    it holds the names, the classifiers and one language's counts, not those of all.
    """
    spark, path = docs.sparkSession, f"{run_folder(docs.sparkSession, 'languages')}/trigrams"
    rows = docs.select(F.col(f"`{lang}`").alias("lang"), F.col(f"`{text}`").alias("text")).where("lang is not null")
    counted = rows.mapInArrow(_count_trigrams, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    counted.groupBy("lang").agg(F.collect_list("feature").alias("features"), F.collect_list("n").alias("counts")).write.parquet(path)
    stored = spark.read.parquet(path)

    def shares() -> Iterator[np.ndarray]:
        for row in stored.sort("lang").toLocalIterator():
            counts = np.full(FEATURES, 0.5)
            counts[row["features"]] += row["counts"]
            yield counts / counts.sum()

    languages = [row["lang"] for row in stored.select("lang").sort("lang").collect()]
    codes = codewords(len(languages)) if len(languages) > 1 else np.ones((len(languages), 0), np.int8)
    ones, zeros = np.zeros((codes.shape[1], FEATURES)), np.zeros((codes.shape[1], FEATURES))
    for code, share in zip(codes, shares(), strict=True):
        ones[code > 0] += share
        zeros[code < 0] += share
    weights = np.log(ones / (codes > 0).sum(axis=0)[:, None]) - np.log(zeros / (codes < 0).sum(axis=0)[:, None])
    trust = np.ones(codes.shape)
    for k, share in enumerate(shares()):
        trust[k] = np.maximum((weights @ share) * codes[k], 1e-6)
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / np.maximum(trust.sum(axis=1, keepdims=True), 1e-9))


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", prediction: str = "prediction") -> DataFrame:
    """All rows and columns of `docs`, and a struct column `prediction` of `lang`, `score`, `ambiguous`.

    A text that is null or has no letter, and every text if nothing was learned, is `und`
    with a score of 0. With a single learned language that one is predicted with score 1.
    """
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for block in blocks(pa.record_batch([column], ["text"]), 0):
            texts = Texts(block.column(0))
            lettered = texts.counts(_ASCII_LETTER) > 0
            for k in np.flatnonzero(~lettered & (texts.counts(BYTES >= 0x80) > 0)):
                lettered[k] = any(map(str.isalpha, block.column(0)[int(k)].as_py()))
            if not model.languages:
                lettered[:] = False
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            else:
                best, score = model.predict(texts)
            names += [model.languages[b] if known else UNKNOWN for b, known in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, score, 0.0))
        scored = np.concatenate(scores) if scores else np.empty(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scored), pa.array(scored < CLEAR)],
                                          PREDICTION.names)

    return docs.withColumn(prediction, F.arrow_udf(predict, PREDICTION)(F.col(f"`{text}`")))


def held_out(doc_id: str, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language from a model that learned from four fifths of the rows."""
    model = train_language_model(docs.where(~held_out("doc_id", 5, 0)))
    rows = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "text")
    return identify_language(rows, model).select(
        "doc_id", "held_out", F.col("prediction.lang").alias("lang_pred"), "prediction.score", "prediction.ambiguous")
