"""Value tests for the text, money, integer, flag and date cleaners."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart.functions import cleaning, dates, zones


def _eval(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    out = fn(F.col("v"))
    cols = [c.alias(f"c{k}") for k, c in enumerate(out)] if isinstance(out, tuple) else [out.alias("c0")]
    rows = df.select("i", *cols).orderBy("i").collect()
    if isinstance(out, tuple):
        return [tuple(r[1:]) for r in rows]
    return [r["c0"] for r in rows]


def T(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_fill_blank_and_category(spark):
    assert _eval(spark, ["", None, " ", "Canada"], cleaning.fill_blank) == ["N/A", "N/A", " ", "Canada"]
    assert _eval(spark, ["chat ", "", "Web"], cleaning.normalize_category) == ["CHAT ", "N/A", "WEB"]


def test_money(spark):
    got = _eval(
        spark,
        ["$1,234.50", "1 234.50", "-$5", "12,50", "$", "(5.00)", "USD 12", "NaN", "1.234,50", None, "", ".5", "5."],
        cleaning.money,
    )
    assert got == [
        (Decimal("1234.5000"), False),
        (Decimal("1234.5000"), False),
        (Decimal("-5.0000"), False),
        (Decimal("1250.0000"), False),
        (None, False),
        (None, True),
        (None, True),
        (None, True),
        (Decimal("1.2345"), False),
        (None, False),
        (None, False),
        (Decimal("0.5000"), False),
        (Decimal("5.0000"), False),
    ]


def test_money_any_space_removes_no_break_space(spark):
    # The value below holds a no-break space (U+00A0) as a thousands separator.
    got = _eval(spark, ["1 234.50", "1\t234", "$"], cleaning.money_any_space)
    assert got == [(Decimal("1234.5000"), False), (Decimal("1234.0000"), False), (None, False)]
    assert _eval(spark, ["1 234.50"], cleaning.money) == [(None, True)]


def test_integer(spark):
    got = _eval(spark, ["3", " 12 ", "-1", "3.0", "twelve", "", None, "99999999999", "  "], cleaning.integer)
    assert got == [
        (3, False),
        (12, False),
        (-1, False),
        (None, True),
        (None, True),
        (None, False),
        (None, False),
        (None, True),
        (None, True),
    ]


def test_flags(spark):
    got = _eval(spark, ["YES", "f", " yes", "", None, "maybe", "да", "no ", "TRUE", "0"], cleaning.flag)
    assert got == [True, False, None, None, None, None, None, None, True, False]


DATE_CASES = [
    # (text, russian allowed, expected shape, expected value or None)
    ("Январь 26, 2022, 8:11 PM", True, "ru", T("2022-01-26 20:11:00")),
    ("мая 3, 2022, 12:05:09 am", True, "ru", T("2022-05-03 00:05:09")),
    ("марта 5, 2022, 1:00 PM", True, "ru", T("2022-03-05 13:00:00")),
    ("июнь 7, 2022", True, "ru", T("2022-06-07 00:00:00")),
    ("июнь 7, 2022", False, "unmatched", None),
    ("январь 26, 2022, 13:11 PM", True, "ru", None),
    ("26 января 2022", True, "unmatched", None),
    ("2022-01-26T18:11:00+00:00", False, "iso_offset", T("2022-01-26 20:11:00")),
    ("2022-01-26 21:11+03", False, "iso_offset", T("2022-01-26 20:11:00")),
    ("2022-07-01 12:00:00-05:00", False, "iso_offset", T("2022-07-01 20:00:00")),
    ("2022-01-26 20:11", False, "iso_local", T("2022-01-26 20:11:00")),
    ("  2022-01-26  20:11  ", False, "iso_local", T("2022-01-26 20:11:00")),
    ("2022-01-26", False, "iso_local", T("2022-01-26 00:00:00")),
    ("2022-01-26T18:11Z", False, "iso_z", T("2022-01-26 18:11:00")),
    ("1/26/2022 12:11:05PM", False, "us_seconds", T("2022-01-26 12:11:05")),
    ("1/26/2022 8:11 PM", False, "us_minutes", T("2022-01-26 20:11:00")),
    ("1/5/2022", False, "us_date", T("2022-01-05 00:00:00")),
    ("05.01.2022", False, "eu", T("2022-01-05 00:00:00")),
    ("05.01.2022 23:59:59", False, "eu", T("2022-01-05 23:59:59")),
    ("2022-01-26T20:11:00", False, "unmatched", None),
    ("2022-01-26 20:11:00.5", False, "unmatched", None),
    ("5.1.2022", False, "unmatched", None),
    ("1/26/2022 20:11", False, "unmatched", None),
    ("1/26/2022 8:11 pm", False, "unmatched", None),
    ("2022-01-26 21:11+0300", False, "unmatched", None),
    ("\t2022-01-26", False, "unmatched", None),
    ("", False, "empty", None),
    (None, False, "empty", None),
    ("   ", False, "empty", None),
    ("2022-02-30", False, "iso_local", None),
    ("13/1/2022", False, "us_date", None),
    ("2022-01-01 24:00", False, "iso_local", None),
    ("31.04.2022", False, "eu", None),
    ("1/26/2022 0:11 AM", False, "us_minutes", None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_date_shapes_and_values(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        for russian in (True, False):
            cases = [c for c in DATE_CASES if c[1] == russian]
            got = _eval(spark, [c[0] for c in cases], lambda c: dates.parse_date("v", russian=russian))
            for case, (shape, ts, malformed) in zip(cases, got):
                text, _, want_shape, want_ts = case
                assert shape == want_shape, text
                assert ts == want_ts, text
                assert malformed == (want_shape not in ("empty", "unmatched") and want_ts is None), text
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_plain_timestamps(spark):
    got = _eval(
        spark,
        [" 2022-01-26 20:11:00.5 ", "2022-01-26T20:11", "2022-01-26", "2022-01-26 20:11+03", "2022-02-30", "x"],
        dates.parse_plain_timestamp,
    )
    assert got == [
        (T("2022-01-26 20:11:00.500000"), False),
        (T("2022-01-26 20:11:00"), False),
        (T("2022-01-26 00:00:00"), False),
        (None, True),
        (None, True),
        (None, True),
    ]


ZONE_CASES = [
    # Kyiv, UTC, New York, as written UTC, as written New York
    ("2022-01-26 20:11", "2022-01-26 18:11", "2022-01-26 13:11", "2022-01-26 22:11", "2022-01-27 03:11"),
    ("2022-07-01 12:00", "2022-07-01 09:00", "2022-07-01 05:00", "2022-07-01 15:00", "2022-07-01 19:00"),
    ("2022-03-20 12:00", "2022-03-20 10:00", "2022-03-20 06:00", "2022-03-20 14:00", "2022-03-20 18:00"),
    ("2022-03-27 03:30", "2022-03-27 01:30", "2022-03-26 21:30", "2022-03-27 06:30", "2022-03-27 10:30"),
    ("2022-10-30 03:30", "2022-10-30 01:30", "2022-10-29 21:30", "2022-10-30 05:30", "2022-10-30 09:30"),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Europe/Kyiv"])
def test_zone_conversions(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(T(c[0]),) for c in ZONE_CASES], "k timestamp_ntz")
        rows = df.select(
            zones.kyiv_to_utc(F.col("k")),
            zones.kyiv_to_new_york(F.col("k")),
            zones.kyiv_to_utc_as_written(F.col("k")),
            zones.kyiv_to_new_york_as_written(F.col("k")),
        ).collect()
        for case, row in zip(ZONE_CASES, rows):
            assert tuple(row) == tuple(T(x) for x in case[1:]), case[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_days(spark):
    pairs = [
        ("2022-01-01 23:00", "2022-01-02 01:00", 0),
        ("2022-01-02 12:00", "2022-01-01 00:00", -1),
        ("2022-01-01 02:00", "2022-03-15 01:00", 72),
        ("2022-02-10 23:00", "2022-02-12 01:00", 1),
    ]
    df = spark.createDataFrame([(T(a), T(b)) for a, b, _ in pairs] + [(None, T("2022-01-01"))], "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(zones.whole_days(F.col("a"), F.col("b"))).collect()]
    assert got == [p[2] for p in pairs] + [None]


def test_all_date_columns_share_one_parser(spark):
    cells = {"a": "1/26/2022 8:11 PM", "b": "26.01.2022  20:11", "c": "2022-01-26T18:11+00:00", "d": "2022-01-26T20:11:00Z", "e": "Января 26, 2022, 8:11 pm"}
    raw = spark.createDataFrame([tuple(cells.values())], list(cells))
    parsed = dates.with_parsed_dates(raw, {c: f"{c}_ts" for c in cells}, russian={"e"})
    assert parsed.select(*[f"{c}_ts" for c in cells]).first() == (T("2022-01-26 20:11"),) * len(cells)
    # With a parser for each column, the code grows too long to be compiled.
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("convert_timezone") == 1


def test_dates_are_parsed_without_their_shapes(spark):
    raw = spark.createDataFrame([("1/26/2022 8:11 PM", "мая 3, 2022, 12:05 am"), ("2022-01-26 21:11+03", "2022-01-26T20:11:00")], ["a", "b"])
    parsed = dates.with_parsed_dates(raw, {"a": "a_ts", "b": "b_ts"}, russian={"b"}).select("a_ts", "b_ts")
    assert parsed.collect() == [(T("2022-01-26 20:11"), T("2022-05-03 00:05")), (T("2022-01-26 20:11"), None)]
    # Telling the shapes apart takes up to three more regular expressions for each cell.
    assert "us_minutes" not in parsed._jdf.queryExecution().optimizedPlan().toString()
