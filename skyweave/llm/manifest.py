"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

The documents of each group (a language, say) are the leaves of a tree, in the order of their
ids, and the trees' roots are the leaves of the manifest's tree. Every node carries the interval
of leaf ranks that it covers. Trees are built in blocks of consecutive nodes, the tops of which
are the nodes of the next tier. On the way down each block is joined with the node of the tier
above that contains its interval, bucketed by the tier's width, and takes over that node's proof.
Within a parent, the intervals before and after a node's own are its siblings. So no tree, however
large, comes together in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.session import run_folder

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before string, after string>>"
BLOCK = f"struct<top string, proofs array<{PROOF}>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of a document's values: each as its length in bytes, `:` and text; `-` for a null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), ""), 256)


def fold_block(nodes: list[tuple[int, int, str]], fanout: int, levels: int | None) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of consecutive nodes (first leaf, last leaf, digest), and the siblings of each on its way there.

    Every level joins `fanout` nodes to one. Without `levels` it ends at a single node.
    """
    proofs = [[] for _ in nodes]
    owners = [[k] for k in range(len(nodes))]  # the nodes of the block that each node of the level covers
    while levels != 0 and (levels is not None or len(nodes) > 1):
        above, covered = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start:start + fanout]
            for (first, last, _), own in zip(run, owners[start:start + fanout], strict=True):
                side = ("".join(d for _, end, d in run if end < first), "".join(d for begin, _, d in run if begin > last))
                for k in own:
                    proofs[k].append(side)
            above.append((run[0][0], run[-1][1], hashlib.sha256("".join(d for _, _, d in run).encode()).hexdigest()))
            covered.append([k for own in owners[start:start + fanout] for k in own])
        nodes, owners, levels = above, covered, levels and levels - 1
    return nodes[0][2], proofs


def _ranked(rows: DataFrame, order: Sequence[str], path: str) -> DataFrame:
    """Stored `rows` with `rank` within their `tree` and its `size`.

    They are sorted over all tasks and numbered within each; one row per tree and task then
    says where the task's part of the tree begins.
    """
    rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn(
        "place", F.monotonically_increasing_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    parts = placed.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("begin"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("tree").alias("own tree"), F.col("part").alias("own part"), "begin",
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                          F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    same = F.col("part").eqNullSafe(F.col("own part")) & F.col("tree").eqNullSafe(F.col("own tree"))
    rank = (F.col("start") + F.col("place") - F.col("begin")).alias("rank")
    return placed.join(starts, same).select("tree", "size", rank, *[c for c in rows.columns if c != "tree"])


def _build(leaves: DataFrame, folder: str, fanout: int, depth: int) -> list[DataFrame]:
    """The blocks of each tier, lowest first; those of the last tier hold a whole tree each."""
    spark, width, span, tiers = leaves.sparkSession, fanout ** depth, 1, []
    nodes = leaves.select("tree", "size", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest", "item")
    fold = F.udf(lambda block, whole: fold_block([(n.first, n.last, n.digest) for n in block], fanout, None if whole else depth),
                 BLOCK, useArrow=False)
    while True:
        span *= width
        grouped = nodes.groupBy("tree", "size", F.floor(F.col("first") / span).alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("first", "last", "digest", "item"))).alias("nodes"))
        folded = grouped.withColumn("folded", fold("nodes", F.col("size") <= span))
        folded.write.parquet(f"{folder}/tier-{len(tiers)}")
        blocks = spark.read.schema(folded.schema).parquet(f"{folder}/tier-{len(tiers)}")
        tiers.append(blocks.withColumn("span", F.lit(span)))
        nodes = blocks.select("tree", "size", F.get("nodes", F.lit(0))["first"].alias("first"),
                              F.element_at("nodes", -1)["last"].alias("last"), F.col("folded.top").alias("digest"),
                              F.lit(None).cast(leaves.schema["item"].dataType).alias("item"))
        if blocks.where(F.col("size") > span).isEmpty():
            return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    return tiers[-1].select("tree", "size", F.col("folded.top").alias("top"))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """`item`, `digest`, `proof` and `roots` of all leaves, with those of the trees as `above` gives them."""
    for blocks in reversed(tiers):
        ancestor = above.select(F.col("tree").alias("own tree"), F.col("first").alias("from"), F.col("last").alias("to"), "proof", "roots")
        contained = (F.col("tree").eqNullSafe(F.col("own tree")) & (F.col("bucket") == F.floor(F.col("from") / F.col("span")))
                     & F.get("nodes", F.lit(0))["first"].between(F.col("from"), F.col("to")))
        above = blocks.join(ancestor, contained).select(
            "tree", "roots", F.col("proof").alias("rest"), F.explode(F.arrays_zip("nodes", F.col("folded.proofs").alias("proofs"))).alias("node")).select(
            "tree", "roots", "node.nodes.*", F.concat("node.proofs", "rest").alias("proof"))
    return above


def document_proofs(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "lang", doc_id: str = "doc_id",
                    copy: dict[str, str] | None = None, fanout: int = 2, depth: int = 8) -> DataFrame:
    """Each document's `leaf`, the `subroot` of its group, the `root` of all, and the `proof` between them.

    A proof lists per level the digests `before` and `after` the node; `fold_proof` leads from
    the leaf to the root. `copy` names columns that hold what a copy of the documents has in place
    of a field; `copy_leaf` is the leaf of that copy. Groups stand in the order of their names,
    that without a name first, and documents by id, a null first; rows that share an id stand by
    their leaves. An empty table has no root and gives no rows.
    """
    folder, copied = run_folder(docs.sparkSession, "manifest"), copy or {}
    original, claimed = ([F.col(f"`{names.get(f, f)}`") for f in fields] for names in ({}, copied))
    item = F.struct(F.col(f"`{doc_id}`").alias("doc_id"), leaf_digest(claimed).alias("copy_leaf"))
    leaves = docs.select(F.col(f"`{group}`").alias("tree"), leaf_digest(original).alias("digest"), item.alias("item"))
    trees = _build(_ranked(leaves, ["item.doc_id", "digest"], f"{folder}/leaves"), f"{folder}/groups", fanout, depth)

    tops = _tops(trees).select(F.lit(0).alias("tree"), F.struct(F.col("tree").alias("name"), "size").alias("item"), F.col("top").alias("digest"))
    crown = _build(_ranked(tops, ["item.name"], f"{folder}/subroots"), f"{folder}/root", fanout, depth)
    nothing = F.array().cast(PROOF)
    root = _tops(crown).select("tree", F.lit(0).alias("first"), (F.col("size") - 1).alias("last"), nothing.alias("proof"),
                               F.col("top").alias("roots"))
    subroots = _descend(crown, root).select(
        F.col("item.name").alias("tree"), F.lit(0).alias("first"), (F.col("item.size") - 1).alias("last"), "proof",
        F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"))
    return _descend(trees, subroots).select(F.col("item.doc_id").alias(doc_id), F.col("digest").alias("leaf"), "item.copy_leaf", "roots.*", "proof")


def check_copy(docs: DataFrame, copy: dict[str, str]) -> DataFrame:
    """Whether the manifest of the documents confirms each row of a copy, whose columns `copy` names."""
    proofs = document_proofs(docs, copy=copy).withColumn("folded_root", fold_proof(F.col("copy_leaf"), F.col("proof")))
    return proofs.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
