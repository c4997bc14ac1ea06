"""The manifest against a plain one that is built in one piece."""

import hashlib

import pytest
from pyspark.sql import functions as F

from skyweave.llm import manifest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, fanout):
    """The root of `nodes`, and the siblings of each, level by level."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(at):
            start = place // fanout * fanout
            proofs[k] += "".join(d for j, d in enumerate(nodes[start:start + fanout], start) if j != place)
        nodes, at = [digest(*nodes[k:k + fanout]) for k in range(0, len(nodes), fanout)], [place // fanout for place in at]
    return nodes[0], proofs


def plain(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    found, subroots = [], []
    for name in names:
        ordered = sorted(groups[name], key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        subroot, proofs = climb([leaf(row) for row in ordered], fanout)
        subroots.append(subroot)
        found += [(row[0], leaf(row), subroot, proof, len(subroots) - 1) for row, proof in zip(ordered, proofs, strict=True)]
    root, above = climb(subroots, fanout)
    return sorted(((i, own, sub, root, digest(proof, above[k])) for i, own, sub, proof, k in found), key=str)


@pytest.mark.parametrize("fanout,depth", [(2, 8), (2, 2), (3, 1)])
def test_proofs(spark, fanout, depth):
    rows = [(k * 7 % 101, f"s{k % 3}", ["en", "de", "é", None][min(k % 9, 3)], None if k % 5 == 0 else k, f"text é {k}") for k in range(101)]
    rows += [(200, None, "zz", None, None), (7, "s", "en", 1, ""), (7, "s", "en", 1, ""), (None, "s", "en", 1, "a"), (None, "s", "en", 1, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    proofs = manifest.document_proofs(docs.withColumn("tree", F.lit(1)), fanout=fanout, depth=depth)
    folded = manifest.fold_proof(F.col("leaf"), F.col("proof"))
    found = proofs.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), folded.alias("folded")).collect()
    assert sorted((tuple(row)[:5] for row in found), key=str) == plain(rows, fanout)
    assert all(row.folded == row.root for row in found)


def test_changed_copies_are_found(spark):
    rows = [(k, "s", "en", k if k else None, "t", k + 1 if k == 3 else k if k else None) for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, found_chars long")
    found = {r.doc_id: r.verified for r in manifest.check_copy(docs, {"n_chars": "found_chars"}).collect()}
    assert found == {k: k != 3 for k in range(6)}
    assert manifest.check_copy(docs.where("false"), {"n_chars": "found_chars"}).count() == 0
