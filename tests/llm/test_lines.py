"""Shared lines against a plain version, on small rows with odd ones."""

import hashlib
import os
from collections import defaultdict

import pytest

from skyweave.llm import lines

LOWER = {k: k + 32 for k in range(65, 91)}
COMMON = "This line is invented and stands in many documents — É."


def plain(rows, least_chars=40, least_docs=5):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    gone = {k: max(ids) for k, ids in holders.items() if len(k) >= least_chars and len(ids) >= least_docs}
    found = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [line for line in every if gone.get(key(line), doc_id) == doc_id]
        found.append((doc_id, len(every), len(every) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_rows():
    rows = [(k, f"own line {k}\n{COMMON}\n" + "\n".join(f"Shared by some of them, line number {j} of all" for j in range(k % 7)))
            for k in range(40)]
    return [*rows, (40, None), (41, ""), (42, "\n\n"), (43, f"  {COMMON.upper().replace('É', 'é')}\t\r"), (44, f"\t{COMMON.swapcase().replace('é', 'É')} "),
            (45, f"{COMMON}\n{COMMON}\n"), (46, "short\n" * 2000), (None, COMMON), (None, f"x\n{COMMON}"), (3, rows[3][1]), (5, f"{COMMON}\nother text")]


@pytest.mark.parametrize("batches", [1, 8])
def test_shared_lines(spark, batches):
    rows = made_up_rows()
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, key string, docs int").repartition(5)
    cut = lines.drop_shared_lines(docs, batches=batches)
    assert cut.columns == [*docs.columns, "lines"]
    found = [(r.doc_id, r.lines.n_lines, r.lines.n_dropped, hashlib.sha256(r.lines.kept.encode()).hexdigest()) for r in cut.collect()]
    assert sorted(found, key=str) == plain(rows)


def test_ids_in_more_ranges_than_batches(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ranged = type(docs).repartitionByRange
    monkeypatch.setattr(type(docs), "repartitionByRange", lambda self, number, *by: ranged(self, 5 * number, *by))
    assert {r[0] for r in docs.select(lines._batch_of(docs, 3)).distinct().collect()} == {0, 1, 2}
    cut = lines.document_lines(docs.repartition(5))
    assert sorted((tuple(r) for r in cut.collect()), key=str) == plain(rows)


def test_few_documents_keep_their_lines(spark):
    rows = [(k, COMMON) for k in range(4)] + [(0, COMMON)] * 3
    found = lines.document_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 7 and all(r.n_dropped == 0 for r in found)
    assert lines.document_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_are_merged_and_hold_each_key_once(spark, tmp_root):
    runs = lines.LineRuns(tmp_root, fanout=3)
    for number in range(7):
        keys = [(bytes([k]), number, 1) for k in range(number, number + 4)]
        runs.add(spark.createDataFrame(keys, "key binary, keeper long, docs long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert sorted((r.key[0], r.keeper) for r in runs.rows().collect()) == [(k, max(0, k - 3)) for k in range(10)]
    assert sorted(r.key[0] for r in runs.shared_by(4).collect()) == [3, 4, 5, 6]


def test_each_batch_is_written_once(spark, tmp_root):
    runs = lines.LineRuns(tmp_root, fanout=4)
    for number in range(8):
        runs.add(spark.createDataFrame([(b"common", number, 1), (bytes([number]), number, 1)], "key binary, keeper long, docs long"))
    assert len(os.listdir(tmp_root)) == 9  # eight batches and one merge
    assert [tuple(r) for r in runs.shared_by(8).collect()] == [(b"common", 0)]
