"""Lines that many documents share, found with levelled sorted runs of line hashes.

Documents arrive in batches, those with the largest ids first. Each batch is joined with the
runs once: keys that no run holds yet become a new run, so every key stands in one run only,
with the largest id that has it; the others are stored beside it and only counted. Runs of a
level are merged into one of the next level when it is full and another comes. Only hashes
and ids are shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyweave.session import run_folder

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """Runs of (key, keeper, docs) under `path`, each sorted by key; no key is in two runs.

    `fanout` runs of one level are merged into a run of the next, so a key is rewritten once
    per level and their number grows with the logarithm of the batches.
    """

    def __init__(self, path: str, fanout: int = 4):
        self.path, self.fanout = path, fanout
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []
        self._written = 0

    def rows(self) -> DataFrame | None:
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.union, runs) if runs else None

    def _write(self, rows: DataFrame, kind: str) -> DataFrame:
        path, self._written = f"{self.path}/{kind}-{self._written}", self._written + 1
        rows.sortWithinPartitions("key").write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def add(self, batch: DataFrame) -> None:
        """Take in a batch of (key, keeper, docs) with one row per key; earlier batches keep their keepers."""
        self._make_room(0)
        held, columns = self.rows(), ["key", "keeper", "docs"]
        if held is None:
            run = self._write(batch.select(columns), "level-0")
        else:
            keys = held.select("key", F.lit(True).alias("held")).hint("merge")
            met = self._write(batch.join(keys, "key", "left").select(*columns, "held"), "level-0")
            self.repeats.append(met.where("held").select("key", "docs"))
            run = met.where("held is null").select(columns)
        self.levels[0].append(run)

    def _make_room(self, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        if len(self.levels[level]) == self.fanout:
            self._make_room(level + 1)
            merged = reduce(DataFrame.union, self.levels[level]).repartition("key")
            self.levels[level + 1].append(self._write(merged, f"level-{level + 1}"))
            self.levels[level] = []

    def shared_by(self, least: int) -> DataFrame:
        """(key, keeper) of the keys that at least so many documents of all batches have."""
        counted = self.rows()
        if self.repeats:
            more = reduce(DataFrame.union, self.repeats).groupBy("key").agg(F.sum("docs").alias("more"))
            counted = counted.join(more, "key", "left").withColumn("docs", F.col("docs") + F.coalesce("more", F.lit(0)))
        return counted.where(F.col("docs") >= least).select("key", "keeper")


def line_key(line: Column) -> Column:
    """A line without blanks at both ends and with A-Z lowered; other letters stay as they are."""
    bare = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _hashes(text: Column, least_chars: int) -> Column:
    """The hash of each line's key, null for keys that are too short to count."""
    return F.transform(_lines(text), lambda line: F.when(
        F.length(F.btrim(line, F.lit(BLANKS))) >= least_chars, F.md5(line_key(line).cast("binary"))))


def _batch_of(docs: DataFrame, batches: int) -> Column:
    """The number of a document's batch by its id, below `batches`: largest ids first, null last.

    Only the bounds of ranges reach the driver. However many ranges there are, neighbours share a batch.
    """
    ordered = docs.select("doc_id").where("doc_id is not null").repartitionByRange(batches, F.desc("doc_id"))
    ranges = ordered.groupBy(F.spark_partition_id()).agg(F.min("doc_id").alias("least")).sort(F.desc("least")).collect()
    each = max(1, -(-len(ranges) // batches))
    later = [F.when(F.col("doc_id") < F.lit(row.least), 1).otherwise(0) for row in ranges[:-1][each - 1::each]]
    return F.when(F.col("doc_id").isNull(), len(later)).otherwise(reduce(Column.__add__, later, F.lit(0)))


def drop_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 8,
                      doc_id: str = "doc_id", text: str = "text", result: str = "lines") -> DataFrame:
    """All rows and columns of `docs`, and a struct `lines`: the `kept` text, `n_lines` and `n_dropped`.

    Lines count as equal if they differ only in blanks at the ends and in the case of A-Z. One of
    at least `least_chars` characters that stands in `least_docs` documents or more stays only
    in the document with the largest id, there as often as it occurs. The other lines stay in
    order. A null or empty text is one empty line. Rows with one id count as one document, and so
    do all rows without an id, which come before all others. An empty table stays empty.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lines")
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    hashes = _hashes(F.col("text"), least_chars)
    held = source.select("doc_id", _batch_of(source, batches).alias("batch"), F.explode(F.array_distinct(hashes)).alias("key"))
    # A null id is counted by its presence, since a distinct count leaves nulls out.
    documents = F.count_distinct("doc_id") + F.max(F.col("doc_id").isNull().cast("int"))
    held.where("key is not null").groupBy("batch", F.unhex("key").alias("key")).agg(
        F.max("doc_id").alias("keeper"), documents.alias("docs")).sortWithinPartitions("batch", "key").write.parquet(f"{folder}/batches")
    stored = spark.read.parquet(f"{folder}/batches")

    runs = LineRuns(f"{folder}/runs")
    for number in range(batches):
        runs.add(stored.where(F.col("batch") == number).drop("batch"))
    runs.shared_by(least_docs).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    # Stored before it meets the texts, so that Spark knows its size and moves them only if it must.
    found = source.select("doc_id", F.md5("text").alias("digest"), F.posexplode(hashes).alias("at", "key")).where(
        "key is not null").withColumn("key", F.unhex("key")).join(shared, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    found.groupBy("doc_id", "digest").agg(F.sort_array(F.collect_set("at")).alias("at")).write.parquet(f"{folder}/dropped")
    dropped = spark.read.parquet(f"{folder}/dropped").select(
        F.struct("doc_id", "digest").alias("dropped from"), F.col("at").alias("dropped at"))

    own_text, at = F.col(f"`{text}`"), F.col("`dropped at`")
    same = (F.col("`dropped from`.doc_id").eqNullSafe(F.col(f"`{doc_id}`"))) & (F.col("`dropped from`.digest") == F.md5(own_text))

    def cut(lines: Column) -> Column:
        stretches = F.zip_with(F.concat(F.array(F.lit(-1)), at), F.concat(at, F.array(F.size(lines))),
                               lambda before, after: F.slice(lines, before + 2, after - before - 1))
        kept = F.when(at.isNull(), F.coalesce(own_text, F.lit(""))).otherwise(F.array_join(F.flatten(stretches), "\n"))
        return F.struct(kept.alias("kept"), F.size(lines).cast("long").alias("n_lines"),
                        F.coalesce(F.array_size(at), F.lit(0)).cast("long").alias("n_dropped"))

    # The lambda splits each text once, however many stretches are taken from it.
    figures = F.get(F.transform(F.array(_lines(own_text)), cut), 0)
    return docs.join(dropped, same, "left").select(*[F.col(f"`{c}`") for c in docs.columns if c != result], figures.alias(result))


def document_lines(docs: DataFrame) -> DataFrame:
    """What is left of each document without the lines that many share, as a digest, and how many went."""
    cut = drop_shared_lines(docs.select("doc_id", "text"))
    return cut.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.kept"), 256).alias("kept_sha256"))
