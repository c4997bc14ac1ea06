"""Reader of files that each hold one top-level JSON array, element by element.

Spark reads the files in pieces that end at a comma, so neither a file nor its array has to
fit into one value. The pieces of a file are put in order and joined to elements again.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKS = re.compile(r'\\.|["\[\]{}]', re.S)


class _ArrayFile:
    """Joins the pieces of one file and returns each element when it is complete."""

    def __init__(self, path: str):
        self.path, self.pieces, self.depth, self.quoted, self.elements = path, [], 0, False, 0

    def _element(self, last: bool) -> str | None:
        """The text of the element just read if it is an object; any other valid one is skipped."""
        text, self.pieces = ",".join(self.pieces).strip(), []
        if self.elements == 0:
            if not text.startswith("["):
                raise ValueError(f"not a top-level JSON array: {self.path}")
            text = text[1:]
        if last:
            if self.depth or self.quoted or not text.endswith("]"):
                raise ValueError(f"not one complete JSON array: {self.path}")
            text = text[:-1]
            if not text.strip() and self.elements == 0:
                return None
        self.elements += 1
        try:
            return text if isinstance(json.loads(text), dict) else None
        except ValueError as error:
            raise ValueError(f"element {self.elements} of {self.path} is not valid JSON: {error}") from None

    def add(self, piece: str) -> str | None:
        done = self._element(last=False) if self.pieces and self.depth <= 1 and not self.quoted else None
        for mark in _MARKS.findall(piece):
            if mark == '"':
                self.quoted = not self.quoted
            elif not self.quoted and len(mark) == 1:
                self.depth += 1 if mark in "[{" else -1
        self.pieces.append(piece)
        return done

    def end(self) -> str | None:
        return self._element(last=True)


def _objects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        found = []
        for path, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or path != current.path:
                found.append(current.end() if current else None)
                current = _ArrayFile(path)
            found.append(current.add(piece))
        yield pa.record_batch([pa.array([text for text in found if text is not None], pa.string())], ["value"])
    if current is not None:
        yield pa.record_batch([pa.array([text for text in [current.end()] if text is not None], pa.string())], ["value"])


def read_json_array(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Rows from files that each hold one top-level JSON array; ``.gz`` files are decompressed.

    Elements that aren't objects are skipped. Fields absent from an object are NULL, unknown
    fields are ignored, and of a repeated key the last value counts. A file whose top level is
    not an array, or that isn't valid JSON, fails the job.
    """
    pieces = spark.read.option("recursiveFileLookup", "true").option("lineSep", ",").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    ordered = pieces.repartition("path").sortWithinPartitions("path", "block", "place").select("path", "value")
    return ordered.mapInArrow(_objects, "value string").select(F.from_json("value", schema).alias("r")).select("r.*")
