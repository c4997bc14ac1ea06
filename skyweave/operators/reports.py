"""Report figures: weather mix, label counts and the temperature histogram."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.functions.columns import label_counts, label_report, temp_kelvin
from skyweave.operators.flatten import within_lookback


def pct_half_even(part: Column, total: Column, decimals: int = 1) -> Column:
    """``100 * part / total`` rounded to ``decimals`` places, exact ties to even.

    Computed in integers, so a tie is a true tie and not a binary-fraction accident.
    """
    scale = 10 ** decimals
    num = part.cast("bigint") * (100 * scale)
    q = F.floor(num / total).cast("bigint")
    q = F.when(q * total > num, q - 1).otherwise(q)
    rem2 = (num - q * total) * 2
    up = (rem2 > total) | ((rem2 == total) & (F.pmod(q, F.lit(2)) == 1))
    return (F.when(up, q + 1).otherwise(q) / scale).cast("double")


def label_mix(labelled: DataFrame, label: str = "label", count_name: str = "hits",
              by: tuple[str, ...] = ()) -> DataFrame:
    """Rows per label (within each ``by`` group) with share and group total.

    The grouped result has one row per label and group, a small set, so the total
    is a window over it rather than a second pass over the input.
    """
    counts = labelled.groupBy(*by, label).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy(*by)).cast("bigint")
    return counts.withColumn("total", total) \
        .withColumn("pct", pct_half_even(F.col(count_name), F.col("total"))) \
        .select(*by, label, count_name, "pct", "total")


def weather_mix(hits: DataFrame, as_of: datetime,
                lookback: timedelta = timedelta(minutes=60)) -> DataFrame:
    """Share of recent hits by report label, 'Unknown' included."""
    recent = within_lookback(hits, "ts", as_of, lookback)
    return label_mix(recent.select(label_report("weather").alias("label")))


def condition_counts(latest: DataFrame, payload: str = "weather") -> DataFrame:
    """Cells per label in the latest-weather table; rows without a label are left out."""
    labelled = latest.select(label_counts(payload).alias("label")).filter(F.col("label").isNotNull())
    return labelled.groupBy("label").agg(F.count(F.lit(1)).alias("cells"))


def temperature_histogram(latest: DataFrame, bins: int = 40, payload: str = "weather") -> DataFrame:
    """Equal-width histogram of ``main.temp`` between its min and max.

    Bin b covers [lo + (b-1)w, lo + bw); the last bin also holds the max. When all
    values are equal the range is widened by 0.5 on each side. The range is one
    scalar aggregate; binning and counting are a second, distributed pass.
    """
    spark: SparkSession = latest.sparkSession
    values = latest.select(temp_kelvin(payload).alias("v")).filter(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    schema = "bin int, lo double, hi double, n bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col("v")
    guess = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    # Correct the guess against the exact edges, as floating division can land one off.
    low_edge = F.lit(lo) + guess * F.lit(width)
    high_edge = F.lit(lo) + (guess + 1) * F.lit(width)
    idx = F.when(v < low_edge, guess - 1).when(v >= high_edge, guess + 1).otherwise(guess)
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
    counts = values.groupBy((idx + 1).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
