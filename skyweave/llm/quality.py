"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

The ledger keeps a text's measurements and one failure bit for each rule. A policy is a
named, versioned set of rules, so changing a policy, comparing two of them or asking what
one rule costs needs bit operations on the ledger, never another look at the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyweave.llm.text import ALNUM, BYTES, LINES, SPACED, Texts, blocks, chain, windows

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_letters", "n_capitals", "n_hostile")
MEASURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

#: Insults in English, German, French and Spanish: a start for corpora with few labelled texts.
#: Words that are harmless in another of these languages are left out.
INSULTS = (
    "arsehole", "asshole", "assholes", "bastard", "bastards", "bitch", "bitches", "bullshit", "clown", "cretin", "cretins", "cunt", "cunts",
    "despicable", "dimwit", "disgusting", "dumbass", "fucker", "fuckers", "fucking", "halfwit", "idiot", "idiotic", "idiots", "imbecile",
    "imbeciles", "loser", "losers", "lowlife", "moron", "moronic", "morons", "motherfucker", "nitwit", "pathetic", "scum", "scumbag",
    "scumbags", "shithead", "stupid", "subhuman", "trash", "twat", "wanker", "wankers", "whore", "whores", "worthless",
    "abschaum", "arschloch", "arschlöcher", "blödmann", "drecksau", "dummkopf", "fotze", "hurensohn", "idioten", "idiotin", "missgeburt",
    "schlampe", "schwachkopf", "trottel", "untermensch", "vollidiot", "vollidioten", "vollpfosten", "wichser",
    "abruti", "abrutis", "bouffon", "connard", "connards", "connasse", "crétin", "crétins", "enculé", "enculés", "idiote", "idiotes",
    "imbécile", "imbéciles", "pouffiasse", "salaud", "salauds", "salope", "salopes",
    "cabrón", "cabrones", "escoria", "estúpida", "estúpido", "estúpidos", "gilipollas", "hijoputa", "idiotas", "imbécil", "malnacido",
    "maricón", "pendejo", "pendejos")
#: Words of a passage in which hostile words are counted.
PASSAGE = 500
#: Labelled texts that hostile words are learned from.
LABELLED_TEXTS = 10_000

_SYMBOLS = np.isin(BYTES, list(b"#*$%&|<>"))
_CHARACTERS = (BYTES & 0xC0) != 0x80
_CAPITALS = (BYTES >= 0x41) & (BYTES <= 0x5A)
_LETTERS = _CAPITALS | ((BYTES >= 0x61) & (BYTES <= 0x7A))


def _in_texts(flags: np.ndarray, per_text: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    ends = np.cumsum(per_text)
    return sums[ends] - sums[ends - per_text]


def _densest(places: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The most places, sorted by text, that lie within one passage of each text."""
    far = owner * (1 << 40) + places
    most = np.zeros(texts, np.int64)
    np.maximum.at(most, owner, np.searchsorted(far, far + PASSAGE) - np.arange(len(far)))
    return most


def _measure(column: pa.Array, hostile: np.ndarray) -> dict[str, np.ndarray]:
    texts = Texts(column)
    starts, ends = texts.spans(SPACED)
    n_words = texts.per_text(starts)
    characters = np.concatenate([[0], np.cumsum(_CHARACTERS[texts.data], dtype=np.int64)])

    line_starts, line_ends = texts.spans(LINES)
    line_owner = texts.owner(line_starts)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, side="right")
    lines = np.empty(int(with_word.sum()), [("text", np.int64), ("line", np.uint64)])
    lines["text"], lines["line"] = line_owner[with_word], texts.fingerprints(line_starts, line_ends)[with_word]
    n_lines = np.bincount(lines["text"], minlength=len(texts))
    distinct = np.unique(lines)

    grams, per_text = windows(texts.fingerprints(starts, ends), n_words, 3)
    per_text = np.where(n_words >= 3, per_text, 0)
    grams = grams[np.repeat(n_words >= 3, np.minimum(n_words, np.maximum(n_words - 2, 1)))]
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), per_text)
    _, which, times = np.unique(grams ^ (owner * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True, return_counts=True)
    first_word = np.repeat(np.cumsum(n_words) - n_words - (np.cumsum(per_text) - per_text), per_text) + np.arange(len(grams))
    repeated = np.zeros(len(starts), bool)
    for k in range(3):
        repeated[first_word[times[which] > 1] + k] = True

    lowered = Texts(column, lower=True)
    plain, plain_counts = lowered.words(ALNUM)
    places = np.flatnonzero(np.isin(plain, hostile))
    return {
        "n_words": n_words,
        "word_chars": _in_texts(characters[ends] - characters[starts], n_words),
        "n_symbols": texts.counts(_SYMBOLS),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(distinct["text"], minlength=len(texts)),
        "n_repeat_words": _in_texts(repeated, n_words),
        "n_letters": texts.counts(_LETTERS),
        "n_capitals": texts.counts(_CAPITALS),
        "n_hostile": _densest(places, np.repeat(np.arange(len(texts)), plain_counts)[places], len(texts)),
    }


def measures(hostile: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    """The measurements of each whole text; of a null or empty one all are 0."""
    def measure(text: pa.Array) -> pa.Array:
        parts = [_measure(block.column(0), hostile) for block in blocks(pa.record_batch([text], ["text"]), 0)]
        columns = [np.concatenate([part[name] for part in parts]) if parts else np.empty(0) for name in MEASURES]
        return pa.StructArray.from_arrays([pa.array(column.astype(np.int64)) for column in columns], list(MEASURES))
    return measure


def _first_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each text once: its fingerprint, that of the word before its first use, and the text's label."""
    for batch in batches:
        for block in blocks(batch, 0):
            words, per_text = Texts(block.column(0), lower=True).words(ALNUM)
            owner = np.repeat(np.arange(len(per_text)), per_text)
            before = np.concatenate([[0], words[:-1]]).astype(np.uint64)
            before[np.diff(owner, prepend=-1) != 0] = 0
            _, first = np.unique(chain(words, owner.astype(np.uint64)), return_index=True)
            yield pa.record_batch([pa.array(words[first].view(np.int64)), pa.array(before[first].view(np.int64)),
                                   block.column(1).take(pa.array(owner[first]))], ["word", "before", "toxic"])


def hostile_words(docs: DataFrame, labels: DataFrame, texts: int = LABELLED_TEXTS) -> np.ndarray:
    """Fingerprints of the words that mark texts labelled `toxic`, the built-in insults among them.

    Learned from at most `texts` labelled documents, chosen by a hash of their id. A word
    counts once for each different word before its first use in a text, so copies of one text
    have one vote. It is hostile if four in five of these uses, and at least eight, are in toxic
    texts, and far more than the share of toxic texts explains. Without labels, or with few,
    only the insults are left. Null ids and labels don't count; of several labels the highest does.
    """
    insults = Texts(pa.array(INSULTS)).words(ALNUM)[0]
    sample = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(texts).toPandas()
    share = sample["toxic"].mean()
    if not 0 < share < 1:
        return insults
    chosen = F.broadcast(docs.sparkSession.createDataFrame(sample, f"doc_id {labels.schema['doc_id'].dataType.simpleString()}, toxic int"))
    uses = docs.join(chosen, "doc_id").select(docs["text"], chosen["toxic"]).mapInArrow(_first_uses, "word long, before long, toxic int").distinct()
    words = uses.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - part) / (1 - share))).otherwise(0)
    learned = words.where((F.col("toxic") >= 8) & (part >= 0.8) & (surprise >= 15)).select("word").toPandas()["word"]
    return np.union1d(insults, learned.to_numpy(np.int64).view(np.uint64))


def rules(m: Column) -> dict[str, Column]:
    """What fails each rule, by measurements. A rule's place is its bit: only ever append."""
    return {
        "few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated_lines": (m["n_dup_lines"] >= 3) & (2 * m["n_dup_lines"] > m["n_lines"]),
        "word_length": (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
        "capitals": (m["n_letters"] >= 20) & (2 * m["n_capitals"] > m["n_letters"]),
        "hostile_words": m["n_hostile"] >= 2,
    }


RULES = ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length", "capitals", "hostile_words")
#: The base rules apply in every policy.
BASE = ("few_words", "repeated_words")
POLICIES = {
    "base": BASE,
    "prose-1": (*BASE, "symbols", "repeated_lines", "word_length", "capitals"),
    "prose-3": (*BASE, "symbols", "repeated_lines", "word_length", "capitals", "hostile_words"),
}


def mask(names: tuple[str, ...]) -> int:
    return sum(1 << RULES.index(name) for name in names)


def quality_ledger(docs: DataFrame, text: str = "text", ledger: str = "ledger", labels: DataFrame | None = None) -> DataFrame:
    """All rows and columns of `docs`, and a struct column `ledger` of measurements and `failures`.

    A null text counts as an empty one and fails `few_words`. Rows stay as they are, repeated
    ones included; a column that already has the ledger's name is replaced. With `labels` (`doc_id`
    and `toxic`, 0 or 1) for some of the documents, hostile words are learned from those.
    """
    hostile = Texts(pa.array(INSULTS)).words(ALNUM)[0] if labels is None else hostile_words(docs, labels)
    measured = docs.withColumn(ledger, F.arrow_udf(measures(hostile), MEASURES_TYPE)(F.col(f"`{text}`")))
    bits = [F.when(failed, F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint")
            for k, failed in enumerate(rules(F.col(f"`{ledger}`")).values())]
    return measured.withColumn(ledger, F.col(f"`{ledger}`").withField("failures", reduce(Column.bitwiseOR, bits)))


def passes(failures: Column, policy: str = "prose-3") -> Column:
    """Whether a text with these failure bits is kept by a policy."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = "prose-3", column: str = "ledger") -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that only it rejects.

    One row for each rule; the second figure is what dropping the rule would bring back.
    """
    failures = F.col(f"`{column}`.failures").bitwiseAND(F.lit(mask(POLICIES[policy])))
    names = POLICIES[policy]
    sums = ledger.agg(*[F.count_if(failures.bitwiseAND(F.lit(mask((n,)))) != 0).alias(f"any_{n}") for n in names],
                      *[F.count_if(failures == mask((n,))).alias(f"only_{n}") for n in names])
    return sums.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"any_{n}").alias("n_failed"), F.col(f"only_{n}").alias("n_only"))
        for n in names])).alias("row")).select("row.*")


def judge_documents(docs: DataFrame, policy: str = "prose-3", doc_id: str = "doc_id", text: str = "text",
                    labels: DataFrame | None = None) -> DataFrame:
    """One row for each document: its measurements, failure bits and the policy's verdict."""
    ledger = quality_ledger(docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")), labels=labels)
    failures = F.col("ledger.failures")
    return ledger.select(
        "doc_id", *[f"ledger.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(failures, "base")).alias("base_failed"), passes(failures, policy).alias("kept"),
        failures.alias("failures"), F.lit(policy).alias("policy"))
