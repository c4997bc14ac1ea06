"""Retention and constraint checks."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.functions.columns import ts_lit


def expire_rows(df: DataFrame, ts_col: str, as_of: datetime, keep: timedelta) -> DataFrame:
    """Rows that survive retention: time at or after ``as_of - keep``, or NULL time."""
    cutoff = ts_lit(as_of - keep)
    return df.filter(F.col(ts_col).isNull() | (F.col(ts_col) >= cutoff))


def expired_rows(df: DataFrame, ts_col: str, as_of: datetime, keep: timedelta) -> DataFrame:
    """The complement of :func:`expire_rows`: what retention removes."""
    return df.filter(F.col(ts_col) < ts_lit(as_of - keep))


def _counts(table: str, df: DataFrame, rules: list[tuple[str, object]]) -> DataFrame:
    aggs = [F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(rules)]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{name}', r{i}" for i, (name, _) in enumerate(rules))
    return row.selectExpr(f"stack({len(rules)}, {stack}) as (rule, violations)") \
        .select(F.lit(table).alias("table_name"), "rule",
                F.col("violations").cast("bigint").alias("violations"))


def pk_violations(table: str, df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key repeats (all of them count) and rows with a NULL key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dup = per_key.filter(F.col(key).isNotNull() & (F.col("n") > 1)).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    nulls = per_key.filter(F.col(key).isNull()).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
    return dup.select(F.lit(table).alias("table_name"), F.lit("pk_unique").alias("rule"),
                      "violations").unionByName(
        nulls.select(F.lit(table).alias("table_name"), F.lit("pk_not_null").alias("rule"),
                     "violations"))


def not_null_violations(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    return _counts(table, df, [(f"not_null:{c}", F.col(c).isNull()) for c in columns])


def fk_violations(table: str, child: DataFrame, parent: DataFrame, key: str,
                  rule: str) -> DataFrame:
    """Child rows with a non-NULL key absent from the parent."""
    orphans = child.filter(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def constraint_violations(city_rows: DataFrame, cell_weather: DataFrame, cell_history: DataFrame,
                          flight_hits: DataFrame) -> DataFrame:
    """Primary-key, not-null and history-to-cell violations of the curated tables."""
    parts = [
        pk_violations("city_rows", city_rows, "city_id"),
        pk_violations("cell_weather", cell_weather, "cell"),
        not_null_violations("cell_history", cell_history, ["cell", "fetched_at"]),
        fk_violations("cell_history", cell_history, cell_weather, "cell", "fk_cell"),
        not_null_violations("flight_hits", flight_hits, ["icao24", "ts"]),
    ]
    return reduce(DataFrame.unionByName, parts)
