"""Weather as flights and cities meet it: current, curated, ahead, and beside clear hours."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.columns import (
    MICROS_PER_HOUR,
    first_label,
    is_valid_json,
    json_number,
    label_report,
    label_text,
    temp_kelvin,
    ts_lit,
)
from skyweave.functions.grid import DEFAULT_GRID, HexGrid, cell_of, valid_point
from skyweave.operators.flatten import fresh_weather
from skyweave.operators.traffic import nearby_cells


def city_conditions(cities: DataFrame, latest: DataFrame, states: DataFrame, as_of: datetime,
                    lookback: timedelta = timedelta(hours=1), grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """Each city with the stored weather of its cell, whatever its age, and the recent aircraft there.

    A city without a stored cell gets that of its coordinates, if they are valid.
    """
    placed = cities.select("city_id", "name", "state", F.coalesce("cell", cell_of("lat", "lon", grid)).alias("cell"))
    weather = latest.select("cell", "last_updated", label_text("weather").alias("label"), temp_kelvin("weather").alias("temp_k"))
    traffic = states.where(F.col("ts") >= ts_lit(as_of - lookback)).groupBy("cell").agg(F.count_distinct("icao24").alias("aircraft"))
    return placed.join(weather, "cell", "left").join(traffic, "cell", "left").select(
        "city_id", "name", "state", "cell", "last_updated", "label", "temp_k", F.coalesce("aircraft", F.lit(0)).alias("aircraft"))


#: Where a payload holds the curated measurements.
MEASURES = {"pressure": "main.pressure", "humidity": "main.humidity", "visibility": "visibility", "wind_speed": "wind.speed",
            "wind_deg": "wind.deg", "wind_gust": "wind.gust", "clouds": "clouds.all"}
_READ = ("weather array<struct<main variant>>, main struct<temp variant, pressure variant, humidity variant>, visibility variant, "
         "wind struct<speed variant, deg variant, gust variant>, clouds struct<all variant>")
KELVIN_OFFSET = 273.15


def unusable_reason(payload: str = "payload") -> Column:
    """Why a raw observation can't be curated; NULL if it can."""
    whole = is_valid_json(payload) & F.ltrim(F.col(payload), F.lit(" \t\r\n")).startswith("{")
    return F.when(F.col("cell").isNull(), "no cell").when(F.col("fetched_at").isNull(), "no time").when(
        ~F.coalesce("units", F.lit("standard")).isin("standard", "metric"), "unknown units").when(~whole, "payload is no JSON object")


def curate_weather(usable: DataFrame) -> DataFrame:
    """Typed conditions of usable raw observations; rows that are equal in every column give one.

    Temperatures are in Kelvin. A measurement that isn't a JSON number is NULL.
    """
    read = usable.distinct().withColumn("_p", F.from_json("payload", _READ))
    temp = json_number(F.col("_p.main.temp")) + F.when(F.col("units") == "metric", KELVIN_OFFSET).otherwise(0.0)
    return read.select("cell", "fetched_at", first_label(F.col("_p")).alias("label"), temp.alias("temp_k"),
                       *[json_number(F.col(f"_p.{path}")).alias(name) for name, path in MEASURES.items()])


def weather_traffic_effect(states: DataFrame, history: DataFrame) -> DataFrame:
    """Hourly aircraft in cells under each label, beside the clear hours of the same cells.

    A cell's hour counts if it has an observation and there is any state in that hour. Its
    label is that of the newest observation; of several at that time, the first in binary order.
    """
    def hour(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / MICROS_PER_HOUR).alias("hour")

    newest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), label_report("weather").alias("label")))
    labels = history.where("cell is not null").groupBy("cell", hour("fetched_at")).agg(newest.getField("label").alias("label"))
    # One row per hour of the record, so this side stays small however many states there are.
    flown = F.broadcast(states.select(hour("ts")).distinct())
    traffic = states.where(~F.col("on_ground")).groupBy("cell", hour("ts")).agg(F.count_distinct("icao24").alias("aircraft"))
    hours = labels.join(flown, "hour", "left_semi").join(traffic, ["cell", "hour"], "left").fillna(0, ["aircraft"])
    clear = F.avg(F.when(F.col("label") == "Clear", F.col("aircraft"))).over(Window.partitionBy("cell"))
    return hours.withColumn("clear", clear).groupBy("label").agg(
        F.count(F.lit(1)).alias("hours"), F.count("clear").alias("compared"),
        F.avg(F.when(F.col("clear").isNotNull(), F.col("aircraft"))).alias("traffic"), F.avg("clear").alias("clear_traffic"))


def positions_ahead(states: DataFrame, as_of: datetime, minutes: int, grid: HexGrid = DEFAULT_GRID) -> DataFrame:
    """The cell of each state's aircraft at `as_of` and every minute after it, on a great circle at constant speed."""
    far = F.col("velocity") * (F.lit(as_of.timestamp()) + F.col("minute") * 60 - F.unix_micros("ts") / 1e6) / (grid.radius_km * 1000)
    lat, course = F.radians("lat"), F.radians("heading")
    sine = F.sin(lat) * F.cos(far) + F.cos(lat) * F.sin(far) * F.cos(course)
    sine = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sine))
    lon = F.col("lon") + F.degrees(F.atan2(F.sin(course) * F.sin(far) * F.cos(lat), F.cos(far) - F.sin(lat) * sine))
    lon = F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    # The lambda takes each position as a value; written out in place of it, the formulas would outgrow compiled code.
    place = F.array(F.struct(F.degrees(F.asin(sine)).alias("lat"), lon.alias("lon")))
    cell = F.get(F.transform(place, lambda at: cell_of(at["lat"], at["lon"], grid)), 0)
    return states.withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(minutes)))).select("icao24", "minute", cell.alias("cell"))


def upcoming_weather(states: DataFrame, latest: DataFrame, as_of: datetime, minutes: int = 15, reach: int = 5,
                     lookback: timedelta = timedelta(minutes=20), max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    """Fresh weather that airborne aircraft come near if they keep course and speed, and when they first do.

    Each aircraft goes on from its newest state; if it has several of that time, from each.
    """
    recent = states.where(F.col("ts").between(ts_lit(as_of - lookback), ts_lit(as_of)))
    newest = recent.withColumn("newest", F.max("ts").over(Window.partitionBy("icao24"))).where("ts = newest")
    finite = (F.abs("velocity") < float("inf")) & (F.abs("heading") < float("inf"))
    ahead = positions_ahead(newest.where(~F.col("on_ground") & valid_point("lat", "lon") & finite), as_of, minutes)
    first = ahead.groupBy("icao24", "cell").agg(F.min("minute").alias("minute"))
    fresh = fresh_weather(latest, as_of, max_age).where("weather is not null").select(
        "cell", F.col("last_updated").alias("weather_ts"), label_report("weather").alias("label"))
    near = nearby_cells(fresh.select("cell"), reach).select("near", F.col("cell").alias("weather_cell"))
    met = first.join(near, F.col("cell") == F.col("near")).groupBy("icao24", F.col("weather_cell").alias("cell")).agg(F.min("minute").alias("minute"))
    at = F.timestamp_micros(F.unix_micros(ts_lit(as_of)) + F.col("minute").cast("long") * 60_000_000)
    return met.join(fresh, "cell").select("icao24", "cell", at.alias("at"), "weather_ts", "label")
