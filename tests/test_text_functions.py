"""Tests for parsing numbers, flags, timestamps, CSV fields and headers from strings."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from gatewatch.functions import csv_text, parsing
from tests.tables import make_df


def apply_to_texts(spark, function, texts) -> list:
    result_df = make_df(spark, "text string", zip(texts)).select(function(col("text")))
    return [value for (value,) in result_df.collect()]


def check(spark, function, cases: dict) -> None:
    assert dict(zip(cases, apply_to_texts(spark, function, cases))) == cases


def fields(line):
    return transform(csv_text.split_line(line), csv_text.unquote)


def test_as_number_accepts_only_finite_decimal_literals(spark):
    rejected = [
        "",
        "1f",
        "12D",
        "1,5",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        ".",
        "1 2",
        "١",
        None,
    ]
    accepted = {"3": 3.0, " -1\t": -1.0, "+.5": 0.5, "2.": 2.0, "1.5E1\n": 15.0}
    check(spark, parsing.as_number, {**accepted, **dict.fromkeys(rejected)})


def test_as_whole_number_preserves_precision(spark):
    accepted = {
        "0101": 101,
        "101.0": 101,
        " 1e2": 100,
        "9007199254740993": 9007199254740993,
    }
    rejected = ["101.5", "1e30", "9" * 30, "12D"]
    check(spark, parsing.as_whole_number, {**accepted, **dict.fromkeys(rejected)})


def test_as_amount_parses_numbers_and_boolean_flags(spark):
    numeric_cases = {"3": 3.0, "0.5": 0.5, "-1": -1.0}
    truthy_cases = dict.fromkeys(["Y", " Yes ", "TRUE", "t\t", "1"], 1.0)
    zero_cases = dict.fromkeys(["N", "no", "1f", "NaN", "Ｙ", "yess", "", None], 0.0)
    check(spark, parsing.as_amount, numeric_cases | truthy_cases | zero_cases)


def test_as_amount_treats_flags_as_zero_in_numeric_column(spark):
    check(
        spark,
        lambda text: parsing.as_amount(text, words_count=False),
        {"t": 0.0, "2": 2.0},
    )


def test_as_wall_clock_preserves_local_time_in_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    accepted = {
        "2025-03-09": datetime(2025, 3, 9),
        "3/9/2025 02:30": dst_gap_time,
        " 2025-03-09T02:30:00Z ": dst_gap_time,
        "2025-03-09 02:30-07:00": dst_gap_time,
        "2/29/2024": datetime(2024, 2, 29),
    }
    rejected = [
        "1234",
        "2025-02-30",
        "2/29/2025",
        "2025-03-12 25:61",
        "0000-01-01",
        "2025-3-9",
    ]
    check(spark, parsing.as_wall_clock, {**accepted, **dict.fromkeys(rejected)})


def test_parses_utc_offset_minutes(spark):
    cases = {
        "2025-03-04T08:05Z": 0,
        "3/4/2025 08:05-07:00": -420,
        "2025-03-04 08:05+05:30 ": 330,
    }
    check(
        spark,
        parsing.utc_offset_minutes,
        cases | {"2025-03-04": None, "3/4/2025 08:05": None},
    )


def test_parses_clock_times_to_minutes(spark):
    accepted = {"930": 570, " 09:30 ": 570, "5": 5, "2400": 1440, "12345": 1065}
    rejected = [
        "930.0",
        "09:30:00",
        "noon",
        "",
        " ",
        ":30",
        "9" * 30,
        "9" * 18 + ":00",
        None,
    ]
    check(spark, parsing.as_clock_minutes, {**accepted, **dict.fromkeys(rejected)})


def test_lines_split_on_commas_outside_quotes(spark):
    accepted = {
        "a, b ,": ["a", " b ", None],
        '"1,5","",x': ["1,5", None, "x"],
        '"say ""hi""",""""': ['say "hi"', '"'],
    }
    rejected = ['"open,x', 'a"b', '"a"b', ' "a"', '"a""']
    check(spark, fields, {**accepted, **dict.fromkeys(rejected)})


def test_very_long_lines_do_not_overflow_the_stack(spark):
    many_quotes = '"' + 'x""' * 200_000 + '"'
    many_fields = '"a",' * 200_000
    first, second = apply_to_texts(spark, fields, [many_quotes, many_fields])
    assert first == ['x"' * 200_000] and second == ["a"] * 200_000 + [None]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a", \t\\é'), min_size=1, max_size=5), min_size=20, max_size=40
    )
)
def test_split_line_round_trips_csv_writer_output(spark, records):
    def to_csv_line(record: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(record)
        return buffer.getvalue()

    expected = [[value or None for value in record] for record in records]
    assert apply_to_texts(spark, fields, map(to_csv_line, records)) == expected


@pytest.mark.parametrize(
    ("header", "keep_acronyms", "names"),
    [
        ("Flight Number,depDate", False, ["flight_number", "dep_date"]),
        ("PNR,Créé le", False, ["p_n_r", "cr_le"]),
        ('a b,x,a+b,"A, B"', False, ["a_b_0", "x", "a_b_1", "a_b_2"]),
        ("COMPANY_ID,PNRCount", True, ["company_id", "pnr_count"]),
        ('"unclosed,x', False, []),
    ],
)
def test_normalizes_header_names(spark, header, keep_acronyms, names):
    files_df = make_df(spark, "header string", [(header,)])
    assert (
        csv_text.with_header_names(files_df, "header", keep_acronyms)
        .first()
        .column_names
        == names
    )


def test_replaces_empty_and_duplicate_column_names(spark):
    names = csv_text.deduplicate_column_names(lit(["a_0", "", "a_0", "day"]))
    assert spark.range(1).select(names).first()[0] == [
        "a_0",
        "column__2",
        "column__3",
        "day",
    ]
