"""Scalar helpers: callsigns, labels, percentages, UTC partitions."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from skyweave.functions import columns as C
from skyweave.operators.reports import pct_half_even


def test_clean_callsign(spark):
    rows = [("AAL1133 ",), ("  ",), (None,), ("\tAB C\n",), ("\x0bX\x0c\r",), ("",), ("ab",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(C.clean_callsign("c")).collect()]
    assert got == ["AAL1133", None, None, "AB C", "X", None, "ab"]


# Payloads made up for the test, including deliberately truncated and trailing-text ones.
PAYLOADS = [
    ('{"weather":[{"main":"Rain"}],"main":{"temp":280.5}}', "Rain", "Rain", 280.5),
    ('{"weather":[{"main":7}]}', "Unknown", "7", None),
    ('{"weather":[{"main":""}],"main":{"temp":"281"}}', "Unknown", "", None),
    ('{"weather":[]}', "Unknown", None, None),
    ('{"weather":[null]}', "Unknown", None, None),
    ('{"main":{"temp":270}}', "Unknown", None, 270.0),
    ('{"weather":[{"main":"Snow"},{"main":"Mist"}]}', "Snow", "Snow", None),
    ('{"weather":[{"main":"Rain"}]', "Unknown", None, None),
    ('{"weather":[{"main":"Rain"}]} trailing', "Unknown", None, None),
    ("", "Unknown", None, None),
    (None, "Unknown", None, None),
    ('{"weather":[{"main":"Clear"}]}', "Clear", "Clear", None),
    ('{"weather":{"main":"Fog"}}', "Unknown", None, None),
]


def test_weather_labels(spark):
    df = spark.createDataFrame([(p[0],) for p in PAYLOADS], "p string")
    got = df.select(C.label_report("p"), C.label_counts("p"), C.label_hits("p"),
                    C.temp_kelvin("p")).collect()
    for (payload, report, counts, temp), row in zip(PAYLOADS, got):
        assert (row[0], row[1], row[2], row[3]) == (report, counts, counts, temp), payload


def test_json_validity_needs_one_whole_value(spark):
    # Broken JSON texts made up for the test.
    rows = ['{"a":1}', '{"a":1} x', '[1]\n[2]', "", None, '{"a":1', "null", '"t"']
    df = spark.createDataFrame([(r,) for r in rows], "p string")
    assert [r[0] for r in df.select(C.is_valid_json("p")).collect()] == \
        [True, False, False, False, False, False, True, True]


def test_pct_rounds_exact_ties_to_even(spark):
    rows = [(1, 8), (3, 8), (1, 3), (2, 3), (1, 400), (3, 400), (0, 5), (5, 5)]
    df = spark.createDataFrame(rows, "n long, total long")
    got = [r[0] for r in df.select(pct_half_even(F.col("n"), F.col("total"))).collect()]
    assert got == [12.5, 37.5, 33.3, 66.7, 0.2, 0.8, 0.0, 100.0]


def test_partitions_ignore_the_session_time_zone(spark):
    ts = datetime(2026, 2, 9, 23, 30, tzinfo=timezone.utc)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.range(1).select(C.ts_lit(ts).alias("ts"))
        row = df.select(C.utc_date_text("ts"), C.hour_text("ts"), C.utc_date("ts"),
                        C.utc_hour("ts")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row[0], row[1], str(row[2]), row[3]) == ("2026-02-09", "23", "2026-02-09", 23)


def test_epoch_seconds(spark):
    df = spark.createDataFrame([(1770681600,), (None,)], "t long")
    got = df.select(F.unix_micros(C.epoch_to_timestamp("t"))).collect()
    assert [r[0] for r in got] == [1770681600 * 1_000_000, None]


def test_repeated_keys_are_still_json(spark):
    # A payload with repeated keys, made up for the test.
    df = spark.createDataFrame([('{"weather":[{"main":"Rain","main":"Snow"}],"a":1,"a":2}',)], "p string")
    row = df.select(C.is_valid_json("p"), C.label_counts("p"), C.label_report("p")).first()
    assert row[0] is True and row[1] in {"Rain", "Snow"} and row[2] in {"Rain", "Snow"}
