"""Edge cases of the column functions, on small made-up rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions import (
    airline_icao,
    clean_airport_name,
    epoch_to_local,
    local_to_epoch,
    month_number,
    normalize_dash,
    offer_id_suffix,
    parse_offset_timestamp,
    split_period,
    strip_digits,
    trim_callsign,
)


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def zone(spark, request):
    """Results must not depend on the session time zone."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_callsign_trim_and_airline(spark):
    df = spark.createDataFrame([("CXA888  ",), ("        ",), (None,), ("AB",)], "c string")
    got = [(r.t, r.a) for r in df.select(trim_callsign("c").alias("t"), airline_icao("c").alias("a")).collect()]
    assert got == [("CXA888", "CXA"), ("", ""), (None, None), ("AB", "AB")]


def test_epoch_to_local_known_answers(spark, zone):
    # Known answers at UTC-3.
    df = spark.createDataFrame([(1655783172,), (1655783027,), (None,)], "e bigint")
    got = [r[0] for r in df.select(epoch_to_local("e", "America/Sao_Paulo")).collect()]
    assert got == ["2022-06-21 00:46:12", "2022-06-21 00:43:47", None]
    got_utc = [r[0] for r in df.select(epoch_to_local("e")).collect()]
    assert got_utc[0] == "2022-06-21 03:46:12"


def test_local_to_epoch_known_answer(spark, zone):
    df = spark.createDataFrame([(dt.datetime(2022, 6, 30, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    row = df.select(local_to_epoch("t", "America/Sao_Paulo").alias("a"), local_to_epoch("t").alias("b")).first()
    assert row.a == 1656558000
    assert row.b == 1656547200


def test_offer_id_suffix(spark):
    df = spark.createDataFrame([("a!1!2",), ("abc",), (None,), ("prsx!ROUTE!3",)], "c string")
    assert [r[0] for r in df.select(offer_id_suffix("c")).collect()] == ["!1!2", "", None, "!ROUTE!3"]


def test_parse_offset_timestamp(spark, zone):
    df = spark.createDataFrame(
        [("2022-11-30T23:10:00-03:00",), ("2022-11-30T23:10:00Z",), ("2022-11-30T23:10:00",),
         ("2022-11-30T23:10:00.000+03:00",), ("2022-11-30T23:10:00+0330",), (None,), ("garbage",)],
        "c string",
    )
    got = [r[0] for r in df.select(F.unix_seconds(parse_offset_timestamp("c"))).collect()]
    assert got == [1669860600, 1669849800, None, None, None, None, None]


def test_airport_name_and_periods(spark):
    df = spark.createDataFrame(
        [("Field[1]", "Mar–Oct"), ("Field[12]", "Oct-Apr1"), ("Terminal 1 Field", "Mar"),
         ("X", "Mar-Oct[1]"), ("Y", "Sept–Mar"), ("Z", None), ("W", " Oct-mar")],
        "n string, p string",
    )
    period = normalize_dash("p")
    start, end = split_period(period)
    got = df.select(
        clean_airport_name("n").alias("n"),
        month_number(start).alias("s"),
        month_number(strip_digits(end)).alias("e"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Field", "03", "10"), ("Field2", "10", "04"), ("Terminal  Field", "03", None),
        ("X", "03", None), ("Y", None, "03"), ("Z", None, None), ("W", None, None),
    ]


def test_ansi_off_gives_same_answers(spark):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = spark.createDataFrame([("Mar",), ("bogus",)], "p string")
        start, end = split_period("p")
        got = [tuple(r) for r in df.select(month_number(start), month_number(end)).collect()]
        assert got == [("03", None), (None, None)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_opt_in_corrections(spark):
    from contrail.operators.codelists import drop_header_rows

    df = spark.createDataFrame([("Terminal 1 Field[12]",)], "n string")
    assert df.select(clean_airport_name("n", footnotes_only=True)).first()[0] == "Terminal 1 Field"
    dim = spark.createDataFrame([("IATA", "ICAO"), (None, "XYZ"), ("AB", "ABC")], "iata string, icao string")
    assert drop_header_rows(dim).count() == 1
    assert drop_header_rows(dim, keep_null_key=True).count() == 2
