"""Tests for column expressions against hand-computed values and Python's standard parsers."""

import csv
import io
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from riskloom.functions import csv_fields
from riskloom.functions.times import (
    days_between,
    timestamp_ntz_literal,
    start_of_hour,
    utc_clock,
    wall_clock,
)
from riskloom.schema import DEFAULT_SNAPSHOT


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
    return dict(df.select("x", expression(F.col("x"))).collect())


def test_wall_clock_drops_offset_without_converting(spark):
    expected = {
        "2019-01-01T10:00:00+03:00": datetime(2019, 1, 1, 10),
        " 2019-01-01 10:00:00.25Z ": datetime(2019, 1, 1, 10, 0, 0, 250_000),
        "2019-03-10T02:30:00": datetime(2019, 3, 10, 2, 30),
        "2020-02-29T23:59:59-18:00": datetime(2020, 2, 29, 23, 59, 59),
    }
    assert evaluate(spark, wall_clock, expected) == expected


def test_invalid_timestamps_parse_to_null(spark):
    # Synthetic malformed timestamps, several of which a plain cast would accept.
    invalid = [
        None,
        "",
        "now",
        "2019",
        "2019-01-01",
        "2019-1-1 1:2:3",
        "2019-02-29T00:00:00",
        "0000-01-01 00:00:00",
    ]
    invalid += [
        "2019-01-01T10:00",
        "2019-01-01T10:00:00+18:30",
        "2019-01-01T10:00:00 UTC",
        "\t2019-01-01T10:00:00",
    ]
    invalid += [
        "2019-01-01T24:00:00",
        "2019-01-01T10:60:00",
        "2019-01-01T10:00:60",
        "2019-01-01T10:00:00+05:60",
    ]
    assert (
        evaluate(spark, wall_clock, invalid)
        == evaluate(spark, utc_clock, invalid)
        == dict.fromkeys(invalid)
    )


def test_utc_clock_applies_offset(spark):
    expected = {
        "2019-01-01T10:00:00+03:00": datetime(2019, 1, 1, 7),
        "2018-12-31T23:45:00-00:30": datetime(2019, 1, 1, 0, 15),
        "2019-03-10 02:30:00": datetime(2019, 3, 10, 2, 30),
    }
    assert evaluate(spark, utc_clock, expected) == expected


def test_days_between_floors_elapsed_time(spark):
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    day = timedelta(days=1)
    timestamps = [
        DEFAULT_SNAPSHOT + offset
        for offset in (
            0 * day,
            -hour,
            hour,
            microsecond,
            -day,
            microsecond - day,
            day,
            day + microsecond,
            -9999 * day,
        )
    ]
    days = evaluate(
        spark,
        lambda x: days_between(x, timestamp_ntz_literal(DEFAULT_SNAPSHOT)),
        timestamps,
        "timestamp_ntz",
    )
    assert days == {ts: (DEFAULT_SNAPSHOT - ts).days for ts in timestamps}


def test_start_of_hour_preserves_hour_in_dst_gap(spark):
    dst_gap_ts = datetime(2019, 3, 10, 2, 59, 59, 999_999)
    assert evaluate(spark, start_of_hour, [dst_gap_ts], "timestamp_ntz") == {
        dst_gap_ts: datetime(2019, 3, 10, 2)
    }


def _split(line):
    return F.when(csv_fields.field_count(line) > 0, csv_fields.fields(line))


def test_csv_split_matches_strict_parser_on_all_short_lines(spark):
    def parse(line):
        try:
            return next(csv.reader([line], strict=True)) if line.strip() else None
        except csv.Error:
            return None

    lines = [
        "".join(chars)
        for length in range(7)
        for chars in product('a, "', repeat=length)
    ]
    assert evaluate(spark, _split, lines) == {line: parse(line) for line in lines}


def test_csv_split_round_trips_very_long_lines(spark):
    fields = ['x"y,' * 50_000, "雑貨😀", *["a,b"] * 20_000]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    assert list(evaluate(spark, _split, [buffer.getvalue()]).values()) == [fields]


def test_numeric_parsing_rejects_invalid_formats_and_overflow(spark):
    integers = {
        " +7 ": 7,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "7.0": None,
        "٧": None,
    }
    decimals = {
        "5.": 5.0,
        "-.5e1": -5.0,
        "1e999": None,
        "inf": None,
        "5d": None,
        "0x1p3": None,
        "1,250.00": None,
    }
    assert evaluate(spark, csv_fields.integer_value, integers) == integers
    assert evaluate(spark, csv_fields.decimal_value, decimals) == decimals
