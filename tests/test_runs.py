"""End-to-end tests for the scoring pipelines and the CLI, from input files to written outputs."""

import os
from pathlib import Path

import pytest

from gatewatch import (
    RiskModel,
    check_latest_in_folder,
    read_export,
    score_with_saved_model,
    train_and_score,
    write_export,
)
from gatewatch.cli import main
from gatewatch.jobs import daily_export
from gatewatch.plans import runs
from gatewatch.plans.definitions import load_sql_definition
from gatewatch.schemas import EXPORT_COLUMNS, ORIGIN
from gatewatch.sources.exports import export_name
from gatewatch.sources.notes import NO_FINDINGS_NOTE
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import (
    MONDAY,
    flight,
    make_fold_parameters,
    append_table_file,
    read,
    read_csv_parts,
    read_text_parts,
    make_standard_table,
)


def write_inputs(folder: Path, flights: list[dict]) -> Path:
    """Write only the flights table and a saved model that scores by scheduled turn slack."""
    append_table_file(folder, "flights", flights)
    append_table_file(
        folder,
        "saved_model",
        [{"fold_id": 0, **make_fold_parameters(weight_sched_turn_slack=-0.01)}],
    )
    return folder


def make_varied_flights(count: int) -> list[dict]:
    # Synthetic station codes that exercise CSV whitespace handling, quoting and escaping.
    codes = [
        " padded\t",
        'quote"d',
        "com,ma",
        "two\nlines",
        "back\\slash",
        "#hash",
        "é",
    ]
    return [
        flight(
            n,
            n,
            day=n % 3,
            scheduled_ground_time_minutes=n / 7,
            **{ORIGIN: codes[n % 7]},
        )
        for n in range(count)
    ]


def test_train_and_score_end_to_end(spark, small_dir, tmp_path):
    result = train_and_score(spark, small_dir, tmp_path, "Night Shift")

    scored_pdf = result.flights.toPandas()
    assert result.export_path == f"{tmp_path}/test_night_shift"
    assert scored_pdf.risk_score.mean() == pytest.approx(
        scored_pdf.is_high_delay.mean(), abs=0.01
    )
    assert brute_force.roc_auc(scored_pdf.risk_score, scored_pdf.is_high_delay) > 0.6
    rescored_df = RiskModel.load(spark, tmp_path).score(result.flights, "again")
    assert rescored_df.where("again != risk_score").isEmpty()
    scheduled_times = read(small_dir, "flights")[
        "scheduled_departure_datetime_local"
    ].drop_null()
    assert len(scored_pdf) + len(read(result.run_dir, "set_aside")) == len(
        scheduled_times
    )
    assert (
        len(read(tmp_path, "eda_summary")) == 1
        and len(read(tmp_path, "delay_histogram")) == 40
    )
    assert len(read_csv_parts(tmp_path / "feature_importance")) == 9
    date_columns = {
        "bag_records": "scheduled_departure_date_local",
        "flights": "scheduled_departure_datetime_local",
        "pnr_flight": "scheduled_departure_date_local",
        "pnr_remarks": "flight_day",
    }
    null_date_counts = {
        name: read(small_dir, name)[column].null_count
        for name, column in date_columns.items()
    }
    assert read_text_parts(Path(result.run_dir, "notes")) == [
        NO_FINDINGS_NOTE,
        *(
            f"{name}: undated rows: {count}"
            for name, count in null_date_counts.items()
            if count
        ),
    ]
    assert check_latest_in_folder(spark, tmp_path).first().verdict == "PASS"


def test_run_on_single_csv_reports_missing_files_and_columns(spark, tmp_path, capsys):
    header = (
        "Company Id,Flight Number,Scheduled Departure Station Code,Scheduled Arrival Station Code,"
        "flightDate,Actual Departure Datetime (Local),Scheduled Turn Minutes"
    )
    lines = [
        f"AX,{n},AAA,BBB,1/2/2024 08:00,1/2/2024 08:{n * 7 % 40:02},{n}"
        for n in range(60)
    ]
    (tmp_path / "flights.csv").write_text("\n".join([header, *lines]))
    cli_args = ["--data-dir", tmp_path, "--out-dir", tmp_path / "out", "--name", "a"]

    assert main(["run", *map(str, cli_args), "--quantiles", "0.1", "0.5"], spark) == 0

    assert capsys.readouterr().out.endswith("PASS\n")
    class_counts = read_csv_parts(tmp_path / "out/test_a").daily_class.value_counts()
    assert class_counts.to_dict() == {"Difficult": 6, "Medium": 24, "Easy": 30}
    assert read_text_parts(tmp_path / "out/runs/test_a/notes") == [
        "airports: no file",
        "bag_records: no file",
        "flights: missing columns: minimum_turn_minutes, scheduled_departure_datetime_local, "
        "scheduled_ground_time_minutes, total_seats",
        "pnr_flight: no file",
        "pnr_remarks: no file",
    ]


def test_export_round_trips_and_is_overwritten_on_rerun(spark, tmp_path, many_tasks):
    out_dir = tmp_path / "out"
    previous_data_dir = write_inputs(tmp_path / "earlier", make_varied_flights(80))
    score_with_saved_model(spark, previous_data_dir, previous_data_dir, out_dir, "a")
    data_dir = write_inputs(
        tmp_path / "data", [*make_varied_flights(50), flight(99, None)]
    )

    result = score_with_saved_model(spark, data_dir, data_dir, out_dir, "a")

    expected = result.flights.drop("flight_row").collect()
    assert_same_rows(
        read_export(spark, result.export_path).collect(), expected, tolerance=0
    )
    export_pdf = read_csv_parts(result.export_path)
    sort_keys = list(zip(export_pdf.dep_date, export_pdf.daily_rank.astype(int)))
    assert (
        tuple(export_pdf.columns) == EXPORT_COLUMNS
        and len(sort_keys) == 50
        and sort_keys == sorted(sort_keys)
    )
    assert read(result.run_dir, "set_aside")["flight_row"].to_pylist() == [99]


def test_export_partitions_are_sorted_regardless_of_input_order(
    spark, tmp_path, many_tasks
):
    rows = [
        {"export_name": "ab"[n % 2], "dep_date": MONDAY, "daily_rank": n * 37 % 400}
        for n in range(400)
    ]
    path = write_export(
        make_standard_table(spark, "score_exports", rows),
        tmp_path,
        "x",
        by=["export_name"],
    )
    ranks = read_csv_parts(Path(path, "export_name=a")).daily_rank.astype(int)
    assert ranks.tolist() == list(range(0, 400, 2))


def test_failed_validation_is_reported_and_blocks_export(spark, tmp_path, capsys):
    data_dir = write_inputs(tmp_path, [flight(n) for n in range(20)])
    out_dir = tmp_path / "out"
    cli_args = [
        "--data-dir",
        data_dir,
        "--model-dir",
        data_dir,
        "--out-dir",
        out_dir,
        "--name",
        "a",
    ]
    assert main(["score", *map(str, cli_args)], spark) == 1
    assert capsys.readouterr().out.endswith("FAIL\n")
    assert read(out_dir / "runs/test_a", "validation")["first_failure"].to_pylist() == [
        "shares"
    ]
    assert not (out_dir / "test_a").exists()


def test_failed_rerun_marks_previous_export_as_stale(spark, tmp_path):
    valid_dir = write_inputs(
        tmp_path / "good", [*make_varied_flights(50), flight(98, None)]
    )
    invalid_dir = write_inputs(
        tmp_path / "bad", [*map(flight, range(20)), flight(99, None)]
    )
    out_dir = tmp_path / "out"
    passed_run = score_with_saved_model(spark, valid_dir, valid_dir, out_dir, "a")
    other_run = score_with_saved_model(spark, invalid_dir, invalid_dir, out_dir, "b")
    assert not check_latest_in_folder(spark, out_dir).first().stale
    rejected_ids = [
        read(run.run_dir, "set_aside")["flight_row"][0].as_py()
        for run in (passed_run, other_run)
    ]
    assert rejected_ids == [98, 99] and other_run.validation.export_run_id is None

    score_with_saved_model(spark, invalid_dir, invalid_dir, out_dir, "a")

    (rerun_report,) = read(passed_run.run_dir, "validation").to_pylist()
    assert (
        rerun_report["run_id"]
        != rerun_report["export_run_id"]
        == passed_run.validation.run_id
    )
    check_result = check_latest_in_folder(spark, out_dir).first()
    assert (rerun_report["verdict"], check_result.verdict, check_result.stale) == (
        "FAIL",
        "PASS",
        True,
    )


def test_runs_fail_fast_without_flights_or_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flights"):
        train_and_score(spark, tmp_path, tmp_path / "out", "a")
    with pytest.raises(FileNotFoundError, match="model"):
        score_with_saved_model(spark, tmp_path, tmp_path, tmp_path / "out", "a")
    assert not (tmp_path / "out").exists()


def test_export_name_prevents_path_traversal():
    assert [export_name(name) for name in ("../A b", "?")] == [
        "test_a_b",
        "test_output",
    ]


def test_check_selects_latest_committed_export(spark, tmp_path, capsys):
    def get_first_failure():
        check_result = check_latest_in_folder(spark, tmp_path).first()
        return check_result.export_name, check_result.first_failure

    def write_file(name: str, text: str, mtime: int) -> None:
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))

    (tmp_path / "test_half_written").mkdir()
    write_file("copy_of_test_z.csv", "dow\n1\n", 900)
    assert get_first_failure() == (None, "no_export")
    write_file("test_z.csv", "dow\n1\n", 100)
    assert get_first_failure() == ("test_z.csv", "completeness")
    write_file("test_m.csv", ",".join(EXPORT_COLUMNS), 200)
    assert get_first_failure() == ("test_m.csv", "empty")
    write_file("test_a.csv", "", 300)
    assert get_first_failure() == ("test_a.csv", "empty")
    assert main(["check", "--out-dir", str(tmp_path)], spark) == 1
    assert capsys.readouterr().out.endswith("FAIL\n")


def test_cli_rejects_invalid_quantiles(spark, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        main(["check", "--out-dir", str(tmp_path), "--quantiles", "0.5", "0.5"], spark)
    assert exc_info.value.code == 2


def test_cli_lists_and_runs_named_queries(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "tight_turns_by_day" in capsys.readouterr().out
    cli_args = ["--data-dir", str(tiny_dir), "--out-dir", str(tmp_path)]
    assert main(["query", "delay_histogram", *cli_args], spark) == 0
    assert len(read(tmp_path / "results", "delay_histogram")) == 40
    assert main(["query", "feature_table", *cli_args], spark) == 0
    assert (
        len(read(tmp_path / "results", "feature_table"))
        == len(read(tmp_path, "features"))
        > 20
    )


def test_top_difficult_summary_is_written_for_every_day(spark, tmp_path):
    flights = [
        flight(n, n, day=n % 60, scheduled_ground_time_minutes=n) for n in range(1_500)
    ]
    data_dir = write_inputs(tmp_path, flights)
    out_dir = tmp_path / "out"
    cli_args = [
        "--data-dir",
        data_dir,
        "--model-dir",
        data_dir,
        "--out-dir",
        out_dir,
        "--name",
        "a",
    ]
    assert main(["score", *map(str, cli_args)], spark) == 0
    assert len(read(tmp_path / "out/runs/test_a", "top_difficult")) == 60 * 5


def test_daily_export_resumes_after_interruption(
    spark, tmp_path, monkeypatch, many_tasks
):
    data_dir = write_inputs(tmp_path, make_varied_flights(60))
    out_dir = tmp_path / "out"
    original_mark_finished = daily_export.mark_finished

    def fail_on_second_day(session, folder):
        if folder.endswith("2024-01-02"):
            raise InterruptedError
        original_mark_finished(session, folder)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_export, "mark_finished", fail_on_second_day)
        daily_export.publish_daily_exports(
            spark, data_dir, data_dir, out_dir, days_per_commit=2
        )
    assert daily_export.list_published_days(spark, out_dir) == ["2024-01-01"]
    first_day_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (out_dir / "daily/day=2024-01-01").iterdir()
    }
    # Simulate a truncated part file left by an interrupted writer.
    (out_dir / "daily/day=2024-01-02/part-99999.csv").write_text(
        "company_id\nAX,half a ro"
    )

    summary_df = runs.resumable_daily_export(spark, data_dir, out_dir)

    assert_matches_sql(
        summary_df, load_sql_definition("resumable_daily_export"), data_dir
    )
    assert first_day_mtimes == {
        path: path.stat().st_mtime_ns for path in first_day_mtimes
    }
    ranks = read_csv_parts(out_dir / "daily/day=2024-01-02").daily_rank.astype(int)
    assert ranks.tolist() == list(range(1, 21))
    assert daily_export.publish_daily_exports(spark, data_dir, data_dir, out_dir) == []
