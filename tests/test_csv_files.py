"""Tests for CSV ingestion. All data is synthetic, and malformed lines are intentional."""

import csv
import random
import re
from datetime import datetime
from itertools import product

import pyarrow.csv
import pytest

from gatewatch import build_feature_table, load_csv_folder, load_inputs, train_and_score
from gatewatch.plans.runs import train_score_export_run
from gatewatch.plans.definitions import load_sql_definition
from gatewatch.schemas import ACTUAL_TIME, FLIGHT_IDENTITY, INPUT_TABLES, SCHEDULED_TIME
from gatewatch.session import halved_tasks
from gatewatch.sources.csv_files import (
    infer_types,
    parse_as,
    read_csv_table,
    read_csv_text,
)
from gatewatch.sources.inputs import EXTRACT_FILE_NAMES
from tests.comparing import assert_matches_sql
from tests.metrics import records_moved
from tests.tables import make_df, read, read_text_parts, settings

METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_csv_inputs_give_the_same_features_as_parquet(spark, small_dir, tmp_path):
    for name, file_name in EXTRACT_FILE_NAMES.items():
        pyarrow.csv.write_csv(read(small_dir, name), tmp_path / file_name)
    features = build_feature_table(
        **load_inputs(spark, tmp_path, required=INPUT_TABLES)
    )
    assert_matches_sql(features, load_sql_definition("feature_table"), small_dir)


def test_strict_load_reports_missing_files(spark, tmp_path):
    (tmp_path / "flights.csv").write_text("flight_date\n")
    with pytest.raises(
        FileNotFoundError, match="pnr_flight, pnr_remarks, bag_records, airports"
    ):
        load_inputs(spark, tmp_path, required=INPUT_TABLES)


def test_preserves_utc_offsets_and_rejects_only_the_row_with_an_unclosed_quote(
    spark, tmp_path
):
    times = "2025-03-09 01:50-07:00,2025-03-09 03:10:30.5-06:00"
    (tmp_path / "flights.csv").write_text(
        f'{SCHEDULED_TIME},{ACTUAL_TIME}\n"{times}\n{times}\n'
    )
    (tmp_path / "airports.csv").write_text("")
    features = build_feature_table(**load_inputs(spark, tmp_path))
    assert features.select("dep_hour", "dep_delay_min").collect() == [(1, 1230.5 / 60)]


@pytest.mark.parametrize("block_size", ["100", "128m"])
def test_row_numbers_follow_input_order_regardless_of_partition_size(
    spark, tmp_path, block_size
):
    (tmp_path / "flights.csv").mkdir()
    for name, numbers in (("a.csv", range(1, 20)), ("b.csv", range(20, 301))):
        lines = ["flight_number", *map(str, numbers)]
        (tmp_path / "flights.csv" / name).write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_size}):
        flights = load_inputs(spark, tmp_path)["flights"]
    assert sorted(flights.collect()) == [(number, number) for number in range(1, 301)]


def test_infers_column_types_from_all_rows(spark, tmp_path):
    lines = [
        "x,X,When",
        "1,1,1/2/2024",
        "2,2,1/2/2024",
        "3,3,1/2/2024",
        "4.5,x,1/2/2024",
        "t",
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    df = read_csv_table(spark, tmp_path / "a.csv").rows
    assert df.dtypes == [
        ("x_0", "double"),
        ("x_1", "string"),
        ("when", "timestamp_ntz"),
    ]
    assert df.collect()[-1] == (None, None, None)


def test_reads_multiline_records_across_file_splits(spark, tmp_path, many_tasks):
    rng = random.Random(1)
    rows = [
        (str(n), "".join(rng.choices('ab ,"\n\r', k=1 + n % 40)), "end")
        for n in range(600)
    ]
    for part in (0, 1):
        with open(tmp_path / f"part-{part}.csv", "w", newline="") as file:
            csv.writer(file).writerows([("id", "note", "last"), *rows[part::2]])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_csv_text(spark, tmp_path).rows
    assert sorted(df.collect()) == sorted(rows)


def parse_with_reference_reader(
    lines: list[str], num_columns: int
) -> tuple[list[tuple], list[str]]:
    """Parse lines with Python's strict CSV reader and return the valid rows and rejected records.

    After a parse error, reading resumes after the first line of the malformed record.
    """
    rows, rejected = [], []
    while lines:
        reader = csv.reader((line + "\n" for line in lines), strict=True)
        try:
            fields, lines_consumed = next(reader), reader.line_num
        except csv.Error:
            fields, lines_consumed = None, 1
        if fields is None or len(fields) > num_columns:
            rejected.append("\n".join(lines[:lines_consumed]))
        elif fields:
            rows.append(
                tuple(
                    field or None
                    for field in fields + [""] * (num_columns - len(fields))
                )
            )
        lines = lines[lines_consumed:]
    return rows, rejected


def test_random_quoting_matches_sequential_reference_reader(
    spark, tmp_path, many_tasks
):
    rng = random.Random(2)
    lines = ["".join(rng.choices('aab,,"', k=rng.randrange(7))) for _ in range(1_500)]
    (tmp_path / "a.csv").write_text("\n".join(["x,y,z", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        table = read_csv_text(spark, tmp_path / "a.csv")
    rows, rejected = parse_with_reference_reader(lines, 3)
    assert sorted(map(tuple, table.rows.collect()), key=repr) == sorted(rows, key=repr)
    assert sorted(row.record for row in table.rejected.collect()) == sorted(rejected)


def test_splits_file_into_partitions_regardless_of_line_ending(spark, tmp_path):
    for name, line_ending in (("a.csv", "\r\n"), ("b.csv", "\r")):
        (tmp_path / name).write_bytes(
            line_ending.join(["", "size", *['22" wide'] * 500]).encode()
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            df = read_csv_text(spark, tmp_path / name).rows
            rows = df.selectExpr("size", "spark_partition_id()").collect()
        assert [size for size, _ in rows] == ['22" wide'] * 500
        assert len({partition_id for _, partition_id in rows}) >= 9


def test_parses_common_timestamp_formats(spark):
    morning = datetime(2025, 3, 4, 8, 5)
    night = datetime(2025, 3, 4, 20, 5, 9)
    cases = {
        **dict.fromkeys(["3/4/2025 8:05", "3/4/25 8:05 AM", "2025/3/4 08:05"], morning),
        "Mar 4, 2025, 8:05am": morning,
        **dict.fromkeys(["03-04-2025 8:05:09 PM", "4-Mar-25 20:05:09"], night),
        "2025-3-4T20:05:09Z": night,
        **dict.fromkeys(["3/4/2025 12:00 AM", " 4 March 2025 "], datetime(2025, 3, 4)),
        "3/4/2025 12:30 PM": datetime(2025, 3, 4, 12, 30),
        "3/9/2025 2:30": datetime(2025, 3, 9, 2, 30),
        **dict.fromkeys(
            ["2/30/2025", "13/4/2025", "3/4/2025 25:00", "8:05", "2025", "", None]
        ),
    }
    df = make_df(spark, "text string", zip(cases))
    assert (
        dict(df.select("text", parse_as(df.text, "timestamp_ntz")).collect()) == cases
    )


def test_spreadsheet_timestamp_parsing_ignores_leading_whitespace(spark):
    dates = [
        "3/4/2025",
        "03/09/2025",
        "2/29/2024",
        "2/29/2025",
        "0/1/2025",
        "12/31/9999",
    ]
    times = [
        "",
        " 0:00",
        " 8:05",
        " 02:30:09",
        " 12:30",
        " 13:00",
        " 24:00",
        " 8:60",
        " 8:05:60",
    ]
    raw_values = map("".join, product(dates, times, ["", " AM", " PM"]))
    df = make_df(spark, "text string", zip(raw_values)).selectExpr(
        "text", "' ' || text AS padded"
    )
    unpadded, padded = zip(
        *df.select(*(parse_as(c, "timestamp_ntz") for c in df)).collect()
    )
    assert unpadded == padded
    assert sum(timestamp is not None for timestamp in unpadded) == 4 * (1 + 5 * 3)


def test_type_inference_weights_values_by_row_count(spark):
    columns = {
        "flags": (["1"] * 4 + ["x"], "bigint"),
        "words": (["1", "2", "3", "none at all", "none at all"], "string"),
        "ids": ([str(2**63 - 1), " 00012", "12345.0", "1.5e3", None], "bigint"),
        "too_long": ([str(2**63), "1", "1", "1", "1"], "double"),
        "amounts": (["-1234.5", None, None, None, None], "double"),
        "days": (
            ["3/4/25", "3/4/25", "Mar 4, 2025", "2025.3.4 8:05", "12345"],
            "timestamp_ntz",
        ),
        "no_days": (["3/4/2025"] * 3 + ["2/30/2025"] * 2, "string"),
        "gaps": ([None] * 5, "string"),
    }
    schema = ", ".join(f"{name} string" for name in columns)
    raw_df = make_df(spark, schema, zip(*(values for values, _ in columns.values())))
    assert infer_types(raw_df) == {name: dtype for name, (_, dtype) in columns.items()}


def test_typed_read_codegen_stays_within_jit_method_size_limit(spark, tmp_path, capsys):
    types = {
        f"c{n}": dtype
        for n, dtype in enumerate(["string", "bigint", "timestamp_ntz"] * 4)
    }
    (tmp_path / "a.csv").write_text(
        ",".join(types) + "\n" + ",".join(["a,1,3/4/2025"] * 4)
    )
    with settings(
        spark, {METHOD_LIMIT_KEY: "65535", "spark.sql.adaptive.enabled": "false"}
    ):
        df = read_csv_table(spark, tmp_path / "a.csv", types).rows
        df.explain("codegen")
        assert df.collect() == [("a", 1, datetime(2025, 3, 4)) * 4]
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def write_csv_inputs(input_dir, num_remarks: int) -> None:
    """Write CSV inputs for 60 valid flights and their side tables.

    Each table has a quoted line break and a part file with the columns in reverse order.
    """
    key_columns = ["company_id", "flight_number", "flight_day"]
    day = "3/4/2025"
    tables = {
        "flights": (
            [
                *FLIGHT_IDENTITY,
                SCHEDULED_TIME,
                ACTUAL_TIME,
                "scheduled_turn_minutes",
                "capacity",
            ],
            [
                [
                    "AX",
                    n,
                    "AAA",
                    "BBB",
                    f"{day} 8:05",
                    f"{day} 8:{n * 7 % 40:02} AM",
                    60 + n,
                    0,
                ]
                for n in range(60)
            ]
            + [["AX", 99, "AAA", "BBB", "soon", "", 0, 0]],
        ),
        "pnr_flight": (key_columns, [["AX", n // 2, day] for n in range(120)]),
        "pnr_remarks": (
            key_columns,
            [["AX", n % 50, day] for n in range(num_remarks - 1)],
        ),
        "bag_records": (
            [*key_columns, "bags", "transfer_bags"],
            [["AX", n, day, 4, 1] for n in range(60)],
        ),
        "airports": (["iata", "country"], [["BBB", "FR"], ["CCC", "US"]]),
    }
    for name, (header, rows) in tables.items():
        (input_dir / f"{name}.csv").mkdir()
        with open(input_dir / f"{name}.csv/a.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [[*header, "note"][::-1], [*rows[0], "two\nlines"][::-1]]
            )
        lines = [",".join(map(str, row)) for row in [[*header, "note"], *rows[1:]]]
        if name == "pnr_remarks":
            lines[10:10] = [
                f'AX,49,{day},22" wheelchair',
                f'AX,1,{day},"open',
                "1,2,3,4,5",
            ]
        (input_dir / f"{name}.csv/b.csv").write_text("\n".join(lines))


@pytest.mark.parametrize("remarks", [1_000, 150_000])
def test_full_run_keeps_valid_records_and_reports_invalid_ones(
    spark, tmp_path, remarks
):
    write_csv_inputs(tmp_path, remarks)

    ranked_df = train_score_export_run(spark, tmp_path, tmp_path / "out")

    columns = "flight_number sched_turn_slack ssr_rate transfer_bag_ratio is_international".split()
    assert sorted(ranked_df.select(*columns).collect()) == [
        (n, 60 + n, remarks / 100 if n < 50 else 0, 0.25, True) for n in range(60)
    ]
    run_dir = tmp_path / "out/runs/test_departures"
    count_notes = [
        note for note in read_text_parts(run_dir / "notes") if "missing" not in note
    ]
    assert count_notes == [
        "flights: undated rows: 1",
        "pnr_remarks: malformed records: 2",
    ]
    rejected = read(run_dir, "rejected_records").sort_by("reason").to_pydict()
    assert rejected["record"] == ['AX,1,3/4/2025,"open', "1,2,3,4,5"]
    assert all(file.endswith("pnr_remarks.csv/b.csv") for file in rejected["file"])


def test_reports_missing_key_columns(spark, tmp_path):
    (tmp_path / "flights.csv").write_text("COMPANY_ID,flight_date\nAX,3/4/2025\n")
    with pytest.raises(ValueError, match="columns flight_number, sched"):
        train_and_score(spark, tmp_path, tmp_path / "out", "a", keep_acronyms=True)
    notes = read_text_parts(tmp_path / "out/runs/test_a/notes")
    assert f"flights: missing key columns: {', '.join(FLIGHT_IDENTITY[1:])}" in notes


def test_folder_load_preserves_integer_precision_and_profiles_columns(spark, tmp_path):
    lines = [
        "Tag,Rare,Flight Date,Note",
        f'{2**53 + 1},,1/2/1970,"a,b"',
        f"-{2**53},.5",
    ]
    (tmp_path / "flights.csv").write_text("\n".join(lines))
    (tmp_path / "airports.csv").write_text("")

    report = (
        load_csv_folder(spark, tmp_path, tmp_path / "out").drop("table_name").collect()
    )

    assert read(tmp_path / "out", "flights")["tag"].to_pylist() == [2**53 + 1, -(2**53)]
    assert {
        row.column_name: row[1:] for row in report if row.column_type != "added"
    } == {
        "tag": ("integer", 2, 2, 2, 0),
        "rare": ("number", 2, 1, 1, 0.5),
        "flight_date": ("text", 2, 1, 1, 8),
        "note": ("text", 2, 1, 1, 3),
    }
    assert [row[2:] for row in report if row.column_type == "added"] == [
        (2, 0, 0, 0)
    ] * 5
    assert "pnr_flight: no file" in read_text_parts(tmp_path / "out/notes")


def test_totals_include_duplicates_and_session_config_is_preserved(spark, tmp_path):
    lines = [
        "load,day,note,gap",
        *["1.5,1/2/1970,né,"] * 2,
        "0.0,1/2/1970 0:00,,",
        "-0.0,1/1/1970",
    ]
    (tmp_path / "flights.csv").write_text("\n".join(lines), encoding="utf-8")
    with settings(spark, {METHOD_LIMIT_KEY: "65535"}):
        report = (
            load_csv_folder(spark, tmp_path, tmp_path / "out")
            .drop("table_name")
            .collect()
        )
        assert spark.conf.get(METHOD_LIMIT_KEY) == "65535"
    assert {
        row.column_name: row[1:] for row in report if row.column_type != "added"
    } == {
        "load": ("number", 4, 4, 2, 3),
        "day": ("timestamp", 4, 4, 2, 3 * 86_400),
        "note": ("text", 4, 2, 1, 4),
        "gap": ("text", 4, 0, 0, 0),
    }


def test_stored_table_is_scanned_once_for_report_and_notes(spark, tmp_path):
    rows = [f"{n},{n}.5,{'3/4/2025' if n % 10 else ''},note {n}" for n in range(2_000)]
    (tmp_path / "flights.csv").write_text(
        "\n".join(["id,load,flight_date,note", *rows])
    )
    with records_moved(spark) as record_counts:
        report = load_csv_folder(spark, tmp_path, tmp_path / "out").collect()
    assert {row.row_count for row in report} == {2_000}
    assert "flights: undated rows: 200" in read_text_parts(tmp_path / "out/notes")
    # The CSV is scanned three times: for headers, for type inference and for the write.
    assert record_counts["read"] < (3 + 1) * 2_000 + 10


def test_report_distinguishes_close_values_and_handles_extreme_values(spark, tmp_path):
    max_timestamp = "9999-12-31 23:59:59"
    columns = {
        "id": [2**63 - 1, 2**63 - 2, -(2**63), -(2**63)],
        "amount": [0.3, 0.1 + 0.2, 5e-324, "3e-1"],
        "huge": [1e308, 1e308, -1e308, -1e308],
        "late": [
            f"{max_timestamp}.000001",
            f"{max_timestamp}.000002",
            *[max_timestamp] * 2,
        ],
        "skipped_hour": ["3/9/2025 2:30", "3/9/2025 3:30", "0001-01-01", "1582-10-10"],
        "note": ["a", "A", " a", "1.0"],
    }
    with open(tmp_path / "flights.csv", "w", newline="") as file:
        csv.writer(file).writerows([columns, *zip(*columns.values())])

    def approx_epoch_sum(*timestamps: str):
        deltas = (
            datetime.fromisoformat(ts) - datetime(1970, 1, 1) for ts in timestamps
        )
        return pytest.approx(sum(delta.total_seconds() for delta in deltas), abs=0.01)

    report = load_csv_folder(spark, tmp_path, tmp_path / "out").filter(
        "column_type != 'added'"
    )
    edge_case_sum = approx_epoch_sum(
        "2025-03-09 02:30", "2025-03-09 03:30", "0001-01-01", "1582-10-10"
    )
    assert {row.column_name: row[2:] for row in report.collect()} == {
        "id": ("integer", 4, 4, 3, 0),
        "amount": ("number", 4, 4, 3, pytest.approx(0.9)),
        "huge": ("number", 4, 4, 2, 0),
        "late": ("timestamp", 4, 4, 3, approx_epoch_sum(*columns["late"])),
        "skipped_hour": ("timestamp", 4, 4, 4, edge_case_sum),
        "note": ("text", 4, 4, 4, 7),
    }


def test_counts_empty_duplicate_and_undated_rows(spark, tmp_path):
    files = {
        "flights": [
            "flight_number,flight_date",
            "1,3/4/2025",
            "1,3/4/2025",
            ",",
            "2,soon",
        ],
        "pnr_flight": ["flight_day,dep_date", ",3/4/2025", ",", ",", ","],
        "pnr_remarks": ["flight_number,flight_day"],
        "bag_records": ["flight_number,bags", ",", "1,2,3"],
        "airports": ["iata,country", ","],
    }
    for name, lines in files.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))

    report = load_csv_folder(spark, tmp_path, tmp_path / "out").collect()

    assert {(row.table_name, row.row_count) for row in report} == set(
        zip(files, [4, 4, 0, 1, 1])
    )
    assert {row[:2]: row[4:] for row in report if row[4:] != (0, 0, 0)} == {
        ("flights", "flight_number"): (3, 2, 4),
        ("flights", "flight_date"): (3, 2, 20),
        ("pnr_flight", "dep_date"): (1, 1, 8),
    }
    assert [
        note
        for note in read_text_parts(tmp_path / "out/notes")
        if "missing" not in note
    ] == [
        "bag_records: malformed records: 1",
        "bag_records: undated rows: 1",
        "flights: undated rows: 2",
        "pnr_flight: undated rows: 3",
    ]


def test_halved_tasks_restores_config_after_failure(spark):
    original_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "600b",
        "spark.sql.shuffle.partitions": "5",
    }
    with settings(spark, original_conf):
        with pytest.raises(RuntimeError), halved_tasks(spark):
            assert [spark.conf.get(key) for key in original_conf] == [
                "1024",
                "300",
                "10",
            ]
            raise RuntimeError
        assert {key: spark.conf.get(key) for key in original_conf} == original_conf
        assert spark.conf.get("spark.sql.files.minPartitionNum") is None
