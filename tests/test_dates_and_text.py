"""Date parsing and text predicates on hand-written values.

All addresses, texts and identifiers written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracefold.functions.dates import hour_floor, parse_export_datetime, seconds_between
from tracefold.functions.text import is_email, is_marker, is_uuid, text_length

CASES = [
    ("10/10/19 4:10:12 PM", dt.datetime(2019, 10, 10, 16, 10, 12)),
    ("01/02/03 01:02:03 am", dt.datetime(2003, 1, 2, 1, 2, 3)),
    ("1/2/69 12:00:00 AM", dt.datetime(1969, 1, 2, 0, 0, 0)),
    ("12/31/68 12:59:59 PM", dt.datetime(2068, 12, 31, 12, 59, 59)),
    ("2/29/00 1:00:00 pm", dt.datetime(2000, 2, 29, 13, 0, 0)),
    ("3/4/99  5:06:07  Pm", dt.datetime(1999, 3, 4, 17, 6, 7)),
    ("2/30/19 1:00:00 PM", None),
    ("2/29/19 1:00:00 PM", None),
    ("13/1/19 1:00:00 PM", None),
    ("1/1/19 0:00:00 AM", None),
    ("1/1/19 13:00:00 PM", None),
    ("1/1/19 1:60:00 PM", None),
    ("1/1/19 1:00:60 PM", None),
    ("2019-10-10 16:10:12", None),
    ("unknown", None),
    (" 1/1/19 1:00:00 PM", None),
    ("1/1/19 1:00:00 PM ", None),
    ("1/1/2019 1:00:00 PM", None),
    ("on 1/1/19 1:00:00 PM", None),
    (None, None),
]


def test_parse_export_datetime(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CASES)], "i int, raw string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_export_datetime(F.col("raw")).alias("t")).collect()}
    assert [got[i] for i in range(len(CASES))] == [want for _, want in CASES]


def test_time_helpers_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql(
            "SELECT timestamp_ntz'2021-03-14 01:30:00' a, timestamp_ntz'2021-03-14 02:30:00.5' b"
        ).select(
            seconds_between(F.col("a"), F.col("b")).alias("gap"),
            hour_floor(F.col("b")).alias("hour"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["gap"] == 3600.5
    assert row["hour"] == dt.datetime(2021, 3, 14, 2, 0, 0)


@pytest.mark.parametrize(
    "value, marker, email, uuid",
    [
        ("APD12", True, False, False),
        ("APD١٢", True, False, False),
        ("APD12 ", False, False, False),
        ("apd12", False, False, False),
        ("APD12\n", False, False, False),
        ("a.b+c@x-y.example.org", False, True, False),
        ("a@b.c", False, False, False),
        ("Name <a@b.com>", False, False, False),
        ("a@b.com\n", False, False, False),
        ("123E4567-E89B-12D3-A456-426614174000", False, False, True),
        (" 123e4567-e89b-12d3-a456-426614174000", False, False, False),
        ("123e4567-e89b-12d3-a456-42661417400", False, False, False),
        (None, False, False, False),
    ],
)
def test_predicates(spark, value, marker, email, uuid):
    df = spark.createDataFrame([(value,)], "v string")
    row = df.select(
        is_marker(F.col("v")).alias("m"), is_email(F.col("v")).alias("e"), is_uuid(F.col("v")).alias("u")
    ).first()
    assert (row["m"], row["e"], row["u"]) == (marker, email, uuid)


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("a\r\nb",), ("👍🏽",), ("",), ("[Deleted Message]",)], "v string")
    assert [r[0] for r in df.select(text_length(F.col("v"))).collect()] == [4, 2, 0, 17]


def test_epoch_round_trip(spark):
    from tracefold.functions.dates import epoch_micros, ntz_from_epoch_micros

    df = spark.sql(
        "SELECT * FROM VALUES (timestamp_ntz'1969-12-31 23:59:59.999999'), "
        "(timestamp_ntz'2022-06-01 12:34:56.789012'), (timestamp_ntz'2068-12-31 23:00:00') AS t(ts)"
    )
    rows = df.select("ts", ntz_from_epoch_micros(epoch_micros(F.col("ts"))).alias("back")).collect()
    assert all(r["ts"] == r["back"] for r in rows)
