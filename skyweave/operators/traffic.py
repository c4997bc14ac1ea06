"""What weather aircraft met, their flight legs, and how well the cells' weather keeps up."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.columns import (
    clean_callsign,
    is_valid_json,
    label_report,
    label_text,
    temp_kelvin,
    ts_lit,
    utc_date,
)
from skyweave.operators.flatten import fresh_weather
from skyweave.operators.joins import nearest_asof_join, restrict_to_keys

CELL_ID = r"^6_(-?\d{1,9})_(-?\d{1,9})$"


def observed_labels(history: DataFrame) -> DataFrame:
    """The report label of each cell and observation time, read once from the greatest payload of that time."""
    newest = history.groupBy("cell", "fetched_at").agg(F.max("weather").alias("weather"))
    return newest.select("cell", "fetched_at", label_report("weather").alias("label"))


def with_nearest_label(states: DataFrame, history: DataFrame) -> DataFrame:
    """States with the report label of the same-cell weather nearest in time, within 15 minutes.

    Labels are read once per observation, so weather texts never travel with the states.
    Where observations of one cell and time differ, the first label in binary order counts.
    """
    labels = history.groupBy("cell", "fetched_at").agg(F.min(label_report("weather")).alias("label"))
    return nearest_asof_join(states, labels, right_cols=("label",))


def callsign_weather_exposure(states: DataFrame, history: DataFrame) -> DataFrame:
    """Matched states per callsign and label, with the callsign's rank under that label.

    Ranks come from the number of callsigns per label and count, which stays small
    however many callsigns share a label.
    """
    matched = with_nearest_label(states.select("callsign", "ts", "cell"), history)
    name = F.coalesce(clean_callsign("callsign"), F.lit("UNKNOWN")).alias("callsign")
    counts = matched.groupBy(name, "label").agg(F.count(F.lit(1)).alias("states"))
    above = Window.partitionBy("label").orderBy(F.desc("states")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.groupBy("label", "states").agg(F.count(F.lit(1)).alias("equals")).select(
        "label", "states", (F.coalesce(F.sum("equals").over(above), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, ["label", "states"]).select("callsign", "label", "states", "rank")


def weather_speed_effect(states: DataFrame, history: DataFrame) -> DataFrame:
    """Mean airborne speed under each label beside the clear-weather speed of the same cells.

    Repeated rows count once. States in cells without a clear speed are counted but not compared.
    """
    airborne = states.where(~F.col("on_ground") & (F.abs("velocity") < float("inf"))).distinct()
    matched = with_nearest_label(airborne.select("ts", "cell", "velocity"), history)
    cells = matched.groupBy("cell", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("velocity").alias("total"))
    clear = F.max(F.when(F.col("label") == "Clear", F.col("total") / F.col("n"))).over(Window.partitionBy("cell"))
    compared = F.when(F.col("clear").isNotNull(), F.col("n"))
    return cells.withColumn("clear", clear).groupBy("label").agg(
        F.sum("n").alias("states"), F.coalesce(F.sum(compared), F.lit(0)).alias("compared"),
        (F.sum(F.when(F.col("clear").isNotNull(), F.col("total"))) / F.sum(compared)).alias("velocity"),
        (F.sum(F.col("clear") * F.col("n")) / F.sum(compared)).alias("clear_velocity"))


def flight_legs(states: DataFrame, history: DataFrame, gap: timedelta = timedelta(minutes=20)) -> DataFrame:
    """One row per leg of each aircraft; a pause longer than `gap` begins a new one.

    A leg has its first and last time, the number of polls and cells, the greatest of its
    callsigns, and the sorted labels of the weather it met. Repeated rows don't matter.
    """
    seen = states.select("icao24", "ts", "cell", clean_callsign("callsign").alias("callsign")).distinct()
    met = with_nearest_label(states.select("icao24", "ts", "cell").distinct(), history)
    rows = seen.unionByName(met.select("icao24", "ts", "label"), allowMissingColumns=True)

    def leg_start(first: str, last: str, *within: str) -> Column:
        """When the leg of a row began: at its own `first` time or that of an earlier row."""
        in_time = Window.partitionBy("icao24", *within).orderBy(first)
        pause = F.unix_micros(first) - F.unix_micros(F.lag(last).over(in_time))
        return F.when(pause.isNull() | (pause > gap // timedelta(microseconds=1)), F.col(first))

    def running(column: str, first: str, *within: str) -> Column:
        return F.max(column).over(Window.partitionBy("icao24", *within).orderBy(first))

    # Legs of one UTC day each, then those joined that go on over midnight.
    daily = rows.withColumn("day", utc_date("ts")).withColumn("begins", leg_start("ts", "ts", "day")) \
        .withColumn("part_ts", running("begins", "ts", "day")).groupBy("icao24", "day", "part_ts").agg(
        F.max("ts").alias("part_end"), F.count_distinct("ts").alias("polls"), F.collect_set("cell").alias("cells"),
        F.max("callsign").alias("callsign"), F.collect_set("label").alias("labels"))
    return daily.withColumn("begins", leg_start("part_ts", "part_end")).withColumn("start_ts", running("begins", "part_ts")).groupBy(
        "icao24", "start_ts").agg(
        F.max("part_end").alias("end_ts"), F.sum("polls").alias("polls"),
        F.size(F.array_distinct(F.flatten(F.collect_list("cells")))).cast("long").alias("cells"), F.max("callsign").alias("callsign"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("labels"))


def nearby_cells(cells: DataFrame, reach: int) -> DataFrame:
    """For each `cell`, the cells `near` it with their distance in grid `steps`, at most `reach`; itself included.

    Cell ids of another form are near themselves only.
    """
    q, r = (F.regexp_extract("cell", CELL_ID, part).cast("int") for part in (1, 2))
    around = cells.where(F.col("cell").rlike(CELL_ID)).select(
        "cell", q.alias("q"), r.alias("r"), F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("dq"))
    around = around.withColumn("dr", F.explode(F.sequence(
        F.greatest(F.lit(-reach), -reach - F.col("dq")), F.least(F.lit(reach), reach - F.col("dq")))))
    own = cells.where(~F.col("cell").rlike(CELL_ID)).select("cell", F.col("cell").alias("near"), F.lit(0).alias("steps"))
    return around.select(
        "cell", F.concat(F.lit("6_"), F.col("q") + F.col("dq"), F.lit("_"), F.col("r") + F.col("dr")).alias("near"),
        F.greatest(F.abs("dq"), F.abs("dr"), F.abs(F.col("dq") + F.col("dr"))).alias("steps")).unionByName(own)


def nearby_weather_hits(states: DataFrame, latest: DataFrame, as_of: datetime, reach: int = 5,
                        lookback: timedelta = timedelta(hours=1), max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    """Each recent state with the fresh weather the fewest grid steps away, at most `reach`.

    Every cell with fresh weather is offered to the cells around it, by id only, and each
    cell keeps its nearest offer; among equally near ones the first id. Repeated states
    give one row.
    """
    fresh = fresh_weather(latest, as_of, max_age).where("weather is not null").select(
        F.col("cell").alias("weather_cell"), F.col("last_updated").alias("weather_ts"), "weather")
    offers = nearby_cells(fresh.select(F.col("weather_cell").alias("cell")), reach)
    nearest = offers.groupBy(F.col("near").alias("cell")).agg(
        F.min(F.struct("steps", F.col("cell").alias("weather_cell"))).alias("n")).select("cell", "n.*")
    recent = states.where((F.col("ts") >= ts_lit(as_of - lookback)) & F.col("cell").isNotNull())
    return recent.select("icao24", "ts", "cell").distinct().join(nearest, "cell").join(fresh, "weather_cell").select(
        "icao24", "ts", "cell", "steps", "weather_cell", "weather_ts", "weather")


def daily_weather(raw: DataFrame) -> DataFrame:
    """One row per cell and UTC day: observations, temperatures in Kelvin, most frequent label.

    Only complete JSON payloads count, and repeated rows count once. Of equally frequent
    labels the first in binary order is taken.
    """
    rows = raw.where("cell is not null and fetched_at is not null").where(is_valid_json("payload")).distinct()
    temp = F.when(F.coalesce("units", F.lit("standard")) == "standard", temp_kelvin("payload")).when(
        F.col("units") == "metric", temp_kelvin("payload") + 273.15)
    typed = rows.select("cell", utc_date("fetched_at").alias("day"), temp.alias("temp"), label_text("payload").alias("label"))
    per_label = typed.groupBy("cell", "day", "label").agg(
        F.count(F.lit(1)).alias("n"), F.count("temp").alias("temps"), F.sum("temp").alias("total"),
        F.min("temp").alias("low"), F.max("temp").alias("high"))
    top = F.min(F.when(F.col("label").isNotNull(), F.struct((-F.col("n")).alias("order"), "label")))
    return per_label.groupBy("cell", "day").agg(
        F.sum("n").alias("observations"), F.min("low").alias("min_temp_k"),
        F.try_divide(F.sum("total"), F.sum("temps")).alias("mean_temp_k"), F.max("high").alias("max_temp_k"),
        top.getField("label").alias("label"))


def stale_cell_backlog(latest: DataFrame, raw: DataFrame, as_of: datetime,
                       max_age: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Per UTC day, the known cells that are due for a fetch when the day ends.

    A cell is fresh if it was observed in the last `max_age` of the day, stale if only
    before, and never fetched if not at all yet. Days run from the first observation to the
    last one that has ended by `as_of`; days without observations are included.
    """
    midnight = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    known = latest.select("cell").distinct()
    usable = raw.where(F.col("fetched_at") < ts_lit(midnight)).where(is_valid_json("payload"))
    per_cell = restrict_to_keys(usable, known).groupBy("cell", utc_date("fetched_at").alias("day")).agg(
        F.max("fetched_at").alias("newest"))
    day_end = (F.unix_date("day").cast("long") + 1) * 86_400_000_000
    fresh = F.unix_micros("newest") >= day_end - max_age // timedelta(microseconds=1)
    first = F.col("day") == F.min("day").over(Window.partitionBy("cell"))
    days = per_cell.select("day", fresh.cast("int").alias("fresh"), first.cast("int").alias("first")).groupBy("day").agg(
        F.sum("fresh").alias("fresh"), F.sum("first").alias("first"))
    by_day = Window.orderBy("day")  # one row per calendar day
    last_day = F.lit((midnight - timedelta(days=1)).date())
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last_day)
    filled = days.select(F.col("day").alias("seen"), "fresh", F.sum("first").over(by_day).alias("fetched"), until.alias("until")).select(
        F.explode(F.sequence("seen", "until")).alias("day"), "seen", "fresh", "fetched")
    stale = F.col("fetched") - F.when(F.col("day") == F.col("seen"), F.col("fresh")).otherwise(0)
    never = known.agg(F.count(F.lit(1))).scalar() - F.col("fetched")
    return filled.select("day", stale.alias("stale"), never.alias("never_fetched")).withColumn(
        "backlog", F.col("stale") + F.col("never_fetched"))
