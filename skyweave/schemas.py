"""Schemas of the stored tables and landed responses."""

from pyspark.sql import types as T

CITY_DOCS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ])),
])

CITY_ROWS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cell", T.StringType()),
])

TILE_BOXES = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("bbox_id", T.StringType()),
    T.StructField("lamin", T.DoubleType()),
    T.StructField("lomin", T.DoubleType()),
    T.StructField("lamax", T.DoubleType()),
    T.StructField("lomax", T.DoubleType()),
])

STATE_SNAPSHOTS = T.StructType([
    T.StructField("bbox_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("time", T.LongType()),
    T.StructField("states", T.ArrayType(T.ArrayType(T.StringType()))),
])

KEYED_STATE = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
])

KEYED_SNAPSHOTS = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("t", T.TimestampType()),
    T.StructField("states", T.ArrayType(KEYED_STATE)),
])

FLIGHT_STATES = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cell", T.StringType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("vert_rate", T.DoubleType()),
    T.StructField("geo_altitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
])

WEATHER_OBS = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("units", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

CELL_WEATHER = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("weather", T.StringType()),
])

CELL_HISTORY = T.StructType([
    T.StructField("cell", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("weather", T.StringType()),
])

FLIGHT_HITS = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("cell", T.StringType()),
    T.StructField("weather_ts", T.TimestampType()),
    T.StructField("weather", T.StringType()),
    T.StructField("weather_kind", T.StringType()),
    T.StructField("weather_temp_k", T.DoubleType()),
])

# Stored table name -> schema, for the tables folder a job reads.
TABLES = {
    "tile_boxes": TILE_BOXES,
    "city_docs": CITY_DOCS,
    "city_rows": CITY_ROWS,
    "state_snapshots": STATE_SNAPSHOTS,
    "keyed_snapshots": KEYED_SNAPSHOTS,
    "flight_states": FLIGHT_STATES,
    "weather_obs": WEATHER_OBS,
    "cell_weather": CELL_WEATHER,
    "cell_history": CELL_HISTORY,
    "flight_hits": FLIGHT_HITS,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
