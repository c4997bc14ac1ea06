"""Each corpus operator against a plain version of what it computes, on small rows with odd ones."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyweave.llm import decontaminate, language, licences, packing, passages, quality, scoring, similar, urls, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {k: k + 32 for k in range(65, 91)}
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented words: prose, copies, near copies, shared passages, and odd texts."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdeinorst", k=draw.randint(2, 8))) for _ in range(400)]
    prose = [" ".join(draw.choices(vocabulary, k=draw.randint(60, 200))) for _ in range(30)]
    near = [prose[0].replace(" ", "\n", 2).replace(prose[0].split()[k + 20], "changed", 1) for k in range(5)]
    shared = "A passage of Müller's that two texts share, long enough — by far — to count as repeated: " + prose[1][:120]
    odd = [None, "", " \n\t", "one", "Two words", "x" * 300, "é" * 150, "\n".join(["same line"] * 60), "1234 5678",
           " ".join(prose) * 3]
    return [*prose, prose[2], prose[2], *near, prose[3] + shared, "Before. " + shared + prose[4], *odd]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(k, t, "x", -1) for k, t in rows], "doc_id long, text string, key string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated rows, a repeated id, null ids and texts."""
    text = "some words that are here only to be repeated " * 4
    return spark.createDataFrame([(1, text), (1, text), (2, text), (2, "other"), (None, text), (None, None), (3, None)], "doc_id long, text string")


def test_quality_measurements(docs, rows):
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    for key, text in rows:
        words = SPACED.findall(text or "")
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if grams[tuple(words[k:k + 3])] > 1}
        row = found[key]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_hostile_words_are_learned_from_labels(spark):
    """Invented words: "grolk" marks toxic texts; one text with "copied" is there 50 times, and a long one repeats "often"."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abdeilnorst", k=5)) for _ in range(300)]
    def prose(*more):
        words = draw.choices(vocabulary, k=80)
        for word in more:
            words.insert(draw.randrange(1, 80), word)
        return " ".join(words)
    copy = prose("copied")
    texts = [(prose(), 0) for _ in range(200)] + [(prose("Grolk"), 1) for _ in range(30)] + [(copy, 1)] * 50 + [(prose(*["often"] * 40), 1)]
    labels = [(k, toxic) for k, (_, toxic) in enumerate(texts)] + [(0, None), (None, 1), (3, 0)]
    asked = [prose("grolk", "GROLK"), prose("grolk"), prose("copied", "copied"), prose("often", "often"), prose("idiot", "morons"),
             " ".join(["grolk", *draw.choices(vocabulary, k=600), "grolk"])]
    docs = spark.createDataFrame([*((k, text) for k, (text, _) in enumerate(texts)), *((1000 + k, text) for k, text in enumerate(asked))],
                                 "doc_id long, text string")
    ledger = quality.quality_ledger(docs, labels=spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = ledger.where("doc_id >= 1000").orderBy("doc_id").select("ledger.n_hostile").collect()
    assert [r.n_hostile for r in found] == [2, 1, 0, 0, 2, 1]


def test_ablation_counts_what_only_one_rule_rejects(docs):
    ledger = quality.quality_ledger(docs)
    figures = {r.rule: (r.n_failed, r.n_only) for r in quality.ablation(ledger, "base").collect()}
    few, repeated = F.col("ledger.failures").bitwiseAND(1) != 0, F.col("ledger.failures").bitwiseAND(2) != 0
    assert figures == {"few_words": (ledger.where(few).count(), ledger.where(few & ~repeated).count()),
                       "repeated_words": (ledger.where(repeated).count(), ledger.where(repeated & ~few).count())}


def shingles(text, size):
    words = SPACED.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + size]) for k in range(max(len(words) - size + 1, min(1, len(words))))}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, size, percent):
    sets = {key: shingles(text, size) for key, text in rows}
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_documents(docs, size, percent).collect()}
    assert found == {key: (len(sets[key]), group[key]) for key in sets}
    assert len(set(group.values())) < len(group) - 5


def test_large_pools_are_searched_in_parts(docs, monkeypatch):
    whole = sorted(similar.similar_documents(docs).collect())
    monkeypatch.setattr(similar, "INDEX_SHINGLES", 300)
    assert sorted(similar.similar_documents(docs).collect()) == whole


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(data[k:k + 100])
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[key] = (len(data), sum(gone), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in passages.unrepeated_texts(docs).collect()}
    assert found == expected


@pytest.mark.parametrize("parts", [1, 8])
@pytest.mark.parametrize("key", [1, None])
def test_repeated_rows_keep_their_text(spark, key, parts):
    """The texts are invented: two share parts of a passage, so phrases are compared as well."""
    letters = random.Random(5)
    first, common, last = ("".join(letters.choices("abcdefgh ", k=400)) for _ in range(3))
    rows = [(key, first + common), (key, first + common), (key, first + common), (2, common[7:] + last), (2, common[7:] + last)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    found = passages.remove_repeated_passages(docs).select("doc_id", "passages.kept").collect()
    assert sorted((r.doc_id == 2, bytes(r.kept).decode()) for r in found) == [(False, first + common)] * 3 + [(True, last)] * 2


def test_many_texts_without_an_id_stay_apart(spark):
    """The texts are invented: the first half is unique, the second half starts with a passage that all have."""
    letters = random.Random(9)
    common = "".join(letters.choices("abcdefgh ", k=150))
    own = ["".join(letters.choices("abcdefgh ", k=120)) for _ in range(4000)]
    texts = own[:2000] + [common + text for text in own[2000:]]
    docs = spark.createDataFrame([(None, text, 1, "x") for text in texts], "doc_id long, text string, found int, own_id string")
    cut = passages.remove_repeated_passages(docs)
    assert cut.columns == [*docs.columns, "passages"]
    kept = [bytes(r.kept).decode() for r in cut.select("passages.kept").collect()]
    assert sum(text.startswith(common) for text in kept) == 1
    assert set(own[:2000]) <= set(kept)
    # Where the passage ends, a few letters may go on like in another text.
    assert sorted(text[-110:] for text in kept) == sorted(text[-110:] for text in own)
    assert sum(len(text) > 120 for text in kept) == 1


def test_suffix_array_orders_places_by_what_follows():
    data = b"abracadabra abracadabra" * 5 + b"bra"
    order, group = passages.suffix_array(np.frombuffer(data, np.uint8), 33)
    wanted = sorted(range(len(data) - 32), key=lambda k: (data[k:k + 33], k))
    assert order.tolist() == wanted
    assert len(set(group.tolist())) == len({data[k:k + 33] for k in wanted})
    assert all((a == b) == (data[i:i + 33] == data[j:j + 33]) for a, b, i, j in zip(group, group[1:], wanted, wanted[1:]))


def test_phrases_compare_alike_in_one_batch_and_one_by_one():
    letters = random.Random(3)
    common = bytes(letters.choices(b"abcd", k=120))
    texts = [bytes(letters.choices(b"xyz", k=n)) + common[n:] + bytes(letters.choices(b"xyz", k=n)) for n in (0, 5, 9, 5, 2, 30)]
    rows = pa.record_batch([pa.array([1, 1, 1, 1, 2, 2]), pa.array(range(6)), pa.array([0] * 6), pa.array([0] * 6), pa.array(texts)],
                           ["trigger", "doc_id", "place", "digest", "bytes"])
    def found(batches):
        return [row for batch in passages._compare(100)(iter(batches)) for row in batch.to_pylist()]
    seen, repeated = set(), 0
    for text in texts:
        windows = [text[k:k + 100] for k in range(len(text) - 99)]
        repeated += sum(window in seen for window in windows)
        seen.update(windows)
    single = found([rows.slice(0, 4)])
    assert single == found([rows.slice(k, 1) for k in range(4)])
    assert sum(passages._unplace(np.array([row["place"]]))[1][0] for row in found([rows])) == repeated


def test_cuts_keep_characters_whole(docs):
    kept = passages.remove_repeated_passages(docs, characters=True).select("passages.kept").collect()
    assert all(bytes(r.kept).decode() is not None for r in kept)


def test_contaminated_documents(spark, docs, rows):
    texts = dict(rows)
    items = [(1, " ".join(texts[5].split()[10:40])), (2, "two WORDS"), (2, texts[6]), (3, None), (None, texts[7]), (4, "--")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = []
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOWER))
        windows += [(item, words[k:k + 10]) for k in range(max(len(words) - 9, min(1, len(words))))]
    found = {r.doc_id: r for r in decontaminate.document_contamination(docs, benchmark).collect()}
    for key, text in rows:
        words, hit, names = ALNUM.findall((text or "").translate(LOWER)), set(), set()
        for item, window in windows:
            for k in range(len(words)):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    names |= {str(item)} if item is not None else set()
        row = found[key]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(words), len(hit), len(names), bool(hit))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_proximity_finds_the_words_in_another_order(spark):
    docs = spark.createDataFrame([(1, "gamma and alpha then beta"), (2, "alpha" + " x" * 50 + " beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "alpha beta gamma")], "item_id string, text string")
    found = {r.doc_id: r.near_items for r in decontaminate.contaminated_documents(docs, items, reach=5).collect()}
    assert found == {1: ["i"], 2: None}


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(TOKENIZER)
    pieces = packing.pack_documents(docs, TOKENIZER, capacity=256).collect()
    for key, text in rows:
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == key), key=lambda p: p.start))
        assert ids == b"".join(i.to_bytes(4, "little") for i in [*plain.encode(text or "", add_special_tokens=False).ids, 2])
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert all(size <= 256 and size & (size - 1) == 0 for size in sequences.values())


def test_fullest_window_is_the_best_subset_sum():
    draw = random.Random(1)
    for _ in range(50):
        counts = Counter(draw.choices(range(3, 60), k=8))
        target, sums = draw.randint(1, 200), {0}
        for length in counts.elements():
            sums |= {s + length for s in sums}
        chosen = packing.fullest(counts, target)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= target)
        assert all(n <= counts[k] for k, n in chosen.items())


def test_scores(docs, rows):
    found = {r.doc_id: r for r in scoring.document_scores(docs).collect()}
    words = {key: [*SPACED.findall((text or "").translate(LOWER)), None] for key, text in rows}
    counts = Counter(w for key in words if not found[key].held_out for w in words[key])
    total, distinct = sum(counts.values()), len(counts)
    for key in words:
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words[key])
        row = found[key]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words[key]), sum(w in counts for w in words[key]), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_rare_words_are_counted_by_the_join(docs, monkeypatch):
    whole = {r.doc_id: r.base_score for r in scoring.document_scores(docs).collect()}
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 20)
    assert {r.doc_id: r.base_score for r in scoring.document_scores(docs).collect()} == pytest.approx(whole)


def test_scores_are_products_of_class_and_word_chances(docs, rows, tmp_path, monkeypatch):
    """Also with columns that are named like the results, and with words that only a join finds."""
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 250)
    words = scoring.count_words(docs.select("text"), f"{tmp_path}/words")
    model = scoring.train_scorer(docs.select("text"), words, f"{tmp_path}/features")
    clashing = {name: F.lit(name) for name in ("n_tokens", "n_known", "logs", "rare", "score", "word", "more_logs")}
    table = scoring.score_texts(docs.withColumns(clashing), model, words, f"{tmp_path}/scored", result="found")
    assert table.columns == ["doc_id", "key", "n_words", *clashing, "found"]
    found = {r.doc_id: r for r in table.collect()}
    assert len(found) == len(rows) and all(r[name] == name for r in found.values() for name in clashing)

    split = {key: [*SPACED.findall((text or "").translate(LOWER)), ""] for key, text in rows}
    counts = Counter(word for tokens in split.values() for word in tokens)
    own = {mark: k for k, mark in enumerate(model.own.tolist())}
    classes = {}
    for word in counts:
        mark, ending = int(scoring.tokens(pa.array([word]))[0][0]), (b"\0" + word.encode())[-2:]
        shared = (ending[1] * 31 + ending[0]) % scoring.SHARED_CLASSES if word else 0
        classes[word] = own.get(mark, scoring.OWN_CLASSES + shared)
    sizes = Counter({k: 1 for k in range(scoring.OWN_CLASSES, scoring.CLASSES)})
    for word, n in counts.items():
        sizes[classes[word]] += n + 1
    for key, tokens in split.items():
        score, skip, last = 0.0, classes[""], classes[""]
        for word in tokens:
            odds = np.exp(model.weights[0, last] + model.weights[1, skip])
            score += math.log10(odds[classes[word]] / odds.sum())
            if classes[word] >= scoring.OWN_CLASSES:
                score += math.log10((counts[word] + 1) / sizes[classes[word]])
            skip, last = last, classes[word]
        assert found[key].found.score == pytest.approx(score), key
    with pytest.raises(ValueError, match="already have a column"):
        scoring.score_texts(docs, model, words, f"{tmp_path}/again", result="key")


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "the house", "en"), (2, "das Haus", "de"), (3, "12 !", None), (4, None, "en"), (5, "—", None), (6, "ß", None)],
                                 "doc_id long, text string, lang string")
    model = language.train_language_model(docs)
    found = {r.doc_id: r.prediction.lang for r in language.identify_language(docs, model).collect()}
    assert (found[1], found[2], found[3], found[4], found[5]) == ("en", "de", "und", "und", "und") and found[6] in ("de", "en")


def test_many_languages_are_all_learned(spark):
    """Each of these invented languages has its own syllables."""
    draw = random.Random(11)
    rows = []
    for k in range(70):
        syllables = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyzäöüñç", k=3)) for _ in range(12)]
        rows += [(f"l{k:02}", " ".join("".join(draw.choices(syllables, k=2)) for _ in range(60))) for _ in range(4)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language.train_language_model(docs)
    assert len(model.languages) == 70
    found = language.identify_language(docs, model).collect()
    assert sum(r.lang == r.prediction.lang for r in found) > 0.98 * len(found)


def test_numbers_are_no_letters(spark):
    docs = spark.createDataFrame([("½ ² Ⅷ", "en"), ("word", "en")], "text string, lang string")
    found = language.identify_language(docs, language.train_language_model(docs)).collect()
    assert [r.prediction.lang for r in found] == ["und", "en"]


def test_url_rules(spark):
    pages = spark.createDataFrame([
        (1, "http://A.Example.net/en/x?y"), (2, "http://example.net"), (3, "https://net/"), (4, "http://badexample.com/de/"),
        (5, "http://www.example.com/de/#a"), (6, "x.org/fr/"), (7, None), (8, "ftp://b.org/fr/?x"), (9, "http://h.io/cart/1"), (9, "://net/")],
        "page_id long, url string")
    found = [(r.page_id, r.host, r.rule, r.verdict) for r in urls.page_verdicts(pages).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "a.example.net", "example.net/en/", "allow"), (2, "example.net", None, "allow"), (3, "net", "net/", "block"),
        (4, "badexample.com", None, "allow"), (5, "www.example.com", "example.com/de/", "block"), (6, "", None, "allow"),
        (7, "", None, "allow"), (8, "b.org", "org/fr/", "allow"), (9, "h.io", None, "block"), (9, "net", "net/", "block")], key=str)


def test_licence_texts_match_in_other_dress(spark):
    text = licences.known_licences()["MIT"]
    worn = "Copyright (c) 2020 Someone\n\n" + text.upper().replace("SUBLICENSE", "sub-licence").replace(" ", "\n", 30)
    docs = spark.createDataFrame([(1, worn), (2, text + " Or not."), (3, None), (4, "Hello.\nReleased under the MIT licence!")], "doc_id long, text string")
    found = {r.doc_id: (r.whole_text, r.notices) for r in licences.document_licences(docs).collect()}
    assert found == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, ["MIT"])}


def test_licence_texts_match_with_their_titles(spark):
    known = licences.known_licences()
    assert {"Apache-2.0", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MIT", "MPL-2.0"} <= set(known)
    rows = [(name, text) for name, text in known.items()]
    rows += [(name, f"{licences.TITLES[name][0]}\n\nCopyright (c) 2020 Someone\n\n{text}") for name, text in known.items()]
    rows += [("Apache-2.0", known["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Someone")),
             ("GPL-3.0-only", known["GPL-3.0-only"].split("How to Apply These Terms to Your New")[0]), (None, "MIT License")]
    found = licences.document_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and all(r.whole_text == r.doc_id for r in found)


def test_archives_hold_all_pages(spark, tmp_root):
    pages = spark.createDataFrame([(3, "http://a b/", "<p>ü</p>"), (1, None, "<p>ü</p>"), (2, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n")],
                                  "page_id long, url string, html string")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages, f"{tmp_root}/warc").collect()}
    assert found == {1: (9, "response", None), 3: (9, "revisit", 1), 2: (0, "response", None), 4: (0, "revisit", 2), 5: (12, "response", None)}


def test_long_urls_are_archived(spark, tmp_root):
    pages = spark.createDataFrame([(1, "http://a/" + "x" * 70_000, "one"), (2, "u", "two")], "page_id long, url string, html string")
    found = {r.page_id: r.payload_digest for r in warc.archive_pages(pages, f"{tmp_root}/warc").collect()}
    assert found == {k: base64.b32encode(hashlib.sha1(text).digest()).decode() for k, text in ((1, b"one"), (2, b"two"))}
    assert warc.archive_pages(pages.where("false"), f"{tmp_root}/empty").count() == 0


def test_archives_compressed_as_a_whole():
    """The damage is made up: one record has a wrong byte."""
    records = [warc._record({"id": str(k), "url": "u", "payload": b"text %d" % k, "bytes": 6, "digest": "", "first": None}, "now") for k in range(4)]
    records[2] = records[2].replace(b"text 2", b"text ?")
    found = list(warc.salvage(gzip.compress(b"".join(records))))
    assert [f.get("payload") for f in found] == [b"text 0", b"text 1", None, b"text 3"] and "problem" in found[2]


@pytest.mark.parametrize("compressed", [True, False])
def test_damaged_archives_are_salvaged(compressed):
    """The damage is made up: one record is overwritten, one cut off."""
    records = [warc._record({"id": str(k), "url": "u", "payload": b"text %d" % k, "bytes": 6, "digest": "", "first": None}, "now") for k in range(5)]
    parts = [gzip.compress(r) if compressed else r for r in records]
    parts[1] = parts[1][:-12] + b"?????" + parts[1][-7:]
    parts[4] = parts[4][:-9]
    found = list(warc.salvage(b"".join(parts)))
    assert [f.get("payload") for f in found] == [b"text 0", None, b"text 2", b"text 3", None]
    assert [(f["start"], f["size"]) for f in found if "problem" in f] == [
        (len(parts[0]), len(parts[1])), (sum(map(len, parts[:4])), len(parts[4]))]


OPERATORS = {
    "quality": quality.judge_documents, "similar": similar.similar_documents, "passages": passages.unrepeated_texts,
    "packing": lambda docs: packing.pack_documents(docs, TOKENIZER).where("start = 0"), "scores": scoring.document_scores,
    "licences": licences.document_licences, "languages": lambda docs: language.document_languages(docs.withColumn("lang", F.lit(None).cast("string"))),
    "contamination": lambda docs: decontaminate.document_contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(odd_docs, name):
    assert OPERATORS[name](odd_docs).count() == odd_docs.count()
    assert OPERATORS[name](odd_docs.where("false")).count() == 0
