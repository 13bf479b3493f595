"""Unit tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform
from pyspark.sql.types import DoubleType, IntegerType

from blotter.functions import cases, codes, csv_fields, dates, geo, numbers
from tests.compare import collect_rows
from tests.tables import make_df, source_time

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, column_fn, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(column_fn(col("value"))))]


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected, data_type))) == expected
    )


def test_event_time_parses_only_valid_zero_padded_12_hour_timestamps(spark):
    invalid = [
        None,
        "",
        "1/2/2020 1:00:00 AM",
        "02/29/2021 01:00:00 AM",
        "01/02/2020 13:00:00 PM",
        "01/02/2020 00:10:00 AM",
        "01/02/2020 01:00:60 AM",
        " 01/02/2020 01:00:00 AM",
        "01/02/+20201 01:00:00 AM",
        "01/02/0000 01:00:00 AM",
    ]
    valid = {
        "02/29/2020 12:00:00 AM": datetime(2020, 2, 29),
        "02/29/2020 12:00:00 pm": datetime(2020, 2, 29, 12),
        "03/08/2020 02:30:00 AM": datetime(2020, 3, 8, 2, 30),
    }
    assert_maps(spark, dates.event_time, dict.fromkeys(invalid) | valid)


@few_examples
@given(st.lists(st.datetimes(datetime(1600, 1, 1), datetime(2400, 1, 1)), min_size=20))
def test_date_parts_use_utc(spark, timestamps):
    def extract_date_parts(text):
        return struct(
            dates.event_day(text).alias("day"),
            dates.event_month(text).alias("month"),
            dates.hour_of_week(dates.event_time(text)).alias("hour"),
        )

    assert evaluate(spark, extract_date_parts, map(source_time, timestamps)) == [
        {
            "day": t.date(),
            "month": date(t.year, t.month, 1),
            "hour": t.weekday() * 24 + t.hour,
        }
        for t in timestamps
    ]


def test_clean_currency_returns_number_or_null(spark):
    amounts = {
        "$52,300.50": 52300.5,
        " $1,000 ": 1000.0,
        "7": 7.0,
        "$0": 0.0,
        "-$5": -5.0,
    }
    invalid = [None, "", "---", "n/a", "$200,000+", "NaN", "Infinity", "12d", "1 000"]
    assert_maps(spark, numbers.clean_currency, amounts | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            IntegerType(),
            {"07": 7, "+7": 7, "-7": -7, " 7": None, "7.0": None, "2147483648": None},
        ),
        (
            DoubleType(),
            {"1e2": 100.0, ".5": 0.5, "5.": 5.0, ".": None, "inf": None, "1f": None},
        ),
    ],
)
def test_parse_strict_accepts_only_values_valid_for_type(spark, data_type, expected):
    assert_maps(spark, lambda text: numbers.parse_strict(text, data_type), expected)


def test_age_group_bounds_are_inclusive(spark):
    known = {
        1: "Kids",
        17: "Kids",
        18: "Young Adults",
        24: "Young Adults",
        25: "Adults",
    }
    known |= {64: "Adults", 65: "Elderly", 999: "Elderly"}
    assert_maps(
        spark, cases.age_group, known | dict.fromkeys([None, 0, -1], "Unknown"), "int"
    )


def test_open_statuses_require_exact_match(spark):
    expected = {
        "UNK": False,
        "Invest Cont": False,
        "unk": True,
        "Invest Cont ": True,
        "": True,
    }
    assert_maps(spark, cases.is_closed, expected | {None: True})
    assert_maps(
        spark, lambda s: cases.is_closed(s, if_missing=False), expected | {None: False}
    )


def test_address_case_and_spaces_are_normalized(spark):
    expected = {" 1  cañada   st ": "1 CAÑADA ST", "a\tb": "A\tB"}
    assert_maps(
        spark, cases.normal_address, expected | dict.fromkeys(["   ", "", None])
    )


def test_empty_and_duplicate_codes_are_kept_by_code_pieces_and_dropped_by_code_set(
    spark,
):
    tokens = ["2", "", "1", "2", ""]
    assert_maps(spark, codes.code_pieces, {"2  1 2 ": tokens, "": [""], None: None})
    assert_maps(spark, codes.code_set, {"2  1 2 ": ["1", "2"], "": [], None: None})


def test_keyword_matching_is_literal_and_case_insensitive(spark):
    expected = {
        "had BEGUN": True,
        "a .22 (rifle)": True,
        "a 122 rifle": False,
        None: False,
    }
    assert_maps(
        spark,
        lambda text: codes.contains_any_keyword(text, ["gun", ".22 (RIFLE)"]),
        expected,
    )
    assert_maps(
        spark, lambda text: codes.contains_any_keyword(text, []), {"gun": False}
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\é', max_size=6), min_size=1, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)

    def parse_fields(line):
        return transform(
            csv_fields.raw_fields(line), lambda raw: csv_fields.unquote_field(raw)
        )

    expected = [[value or None for value in record] for record in records]
    assert evaluate(spark, parse_fields, buffer.getvalue().splitlines()) == expected


def test_unclosed_quote_extends_to_end_of_line_regardless_of_length(spark):
    long_field = '"' + 'x,"" ' * 50_000
    assert_maps(spark, csv_fields.raw_fields, {"a," + long_field: ["a", long_field]})
    assert_maps(
        spark,
        lambda line: csv_fields.has_unclosed_quote(csv_fields.raw_fields(line)),
        {
            long_field: True,
            long_field + '"': False,
            'a,"b""': True,
            'a,b"': False,
            'a,""': False,
        },
    )


def compute_distances(spark, pairs):
    return evaluate(
        spark,
        lambda coords: geo.haversine_km(coords[0], coords[1], coords[2], coords[3]),
        pairs,
        "array<double>",
    )


def test_distance_between_antipodal_points_is_half_the_circumference(spark):
    antipodes = [[lat / 100, 0.0, -lat / 100, 180.0] for lat in range(9000)]
    assert compute_distances(spark, antipodes) == pytest.approx(
        [math.pi * 6371] * 9000, abs=1e-3
    )


def test_distance_is_null_if_any_coordinate_is_null(spark):
    incomplete = [
        [None if i == missing else 1.0 for i in range(4)] for missing in range(4)
    ]
    assert compute_distances(spark, incomplete) == [None] * 4


@few_examples
@given(st.lists(st.lists(st.floats(-400, 400), min_size=4, max_size=4), min_size=20))
def test_distance_is_bounded_symmetric_and_zero_for_identical_points(spark, pairs):
    distances = compute_distances(spark, pairs)
    assert all(0 <= km <= math.pi * 6371 for km in distances)
    assert compute_distances(
        spark, [pair[2:] + pair[:2] for pair in pairs]
    ) == pytest.approx(distances)
    assert set(compute_distances(spark, [pair[:2] * 2 for pair in pairs])) == {0.0}


def test_event_day_matches_event_time_date_for_valid_and_malformed_input(spark):
    days = [
        f"{month:02}/{day:02}"
        for month in range(14)
        for day in (0, 1, 10, 28, 29, 30, 31, 32)
    ]
    years = (
        "0000",
        "0001",
        "1582",
        "1900",
        "2000",
        "2023",
        "2024",
        "9999",
        "-001",
        "+202",
        " 202",
    )
    times = [
        f"{hour:02}:{min_sec}"
        for hour in range(25)
        for min_sec in ("00:00", "59:60", "60:59")
    ]
    am_pm_markers = ("AM", "PM", "am", "pM", "XM", "A", "AM ", "AM\n")
    valid = "12/31/2020 11:59:59 PM"
    texts = [None, "", *(f"{day}/{year} 11:59:59 PM" for day in days for year in years)]
    texts += [
        f"12/31/2020 {time} {marker}" for time in times for marker in am_pm_markers
    ]
    texts += [valid[:i] + char + valid[i + 1 :] for i in range(22) for char in " -+T٣0"]
    text = col("text")
    days = spark.createDataFrame(zip(texts), "text string").select(
        text, dates.event_day(text), dates.to_utc_date(dates.event_time(text))
    )
    comparison_df = days.toDF("text", "direct", "parsed")
    assert comparison_df.filter("NOT direct <=> parsed").select("text").collect() == []
    assert comparison_df.filter("direct IS NOT NULL").count() > 400
