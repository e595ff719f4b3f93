"""Command-line interface. Commands that run validation print PASS (exit 0) or FAIL (exit 1)."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from gatewatch.folders import join_path
from gatewatch.jobs.checking import check_latest_in_folder
from gatewatch.jobs.csv_loading import load_csv_folder
from gatewatch.jobs.scoring import RunResult, score_with_saved_model, train_and_score
from gatewatch.model.matrix import DEFAULT_SEED
from gatewatch.plans import named_queries
from gatewatch.session import build_session
from gatewatch.sources.tables import table_path, write_table
from gatewatch.triage.bands import EXPORT_RULE, BandRule


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gatewatch").setLevel(options.log_level)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0
    if "quantiles" in options:
        try:
            # Class shares don't depend on the order in which the quantiles are given.
            quantiles = (
                sorted(options.quantiles)
                if options.action is _check_command
                else options.quantiles
            )
            options.rule = BandRule(*quantiles, options.riskiest_first)
        except ValueError as error:
            parser.error(str(error))
    return options.action(spark or build_session(), options)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    result = train_and_score(
        spark,
        options.data_dir,
        options.out_dir,
        options.name,
        seed=options.seed,
        rule=options.rule,
        daily_cuts=options.daily_cuts,
        keep_acronyms=options.keep_acronyms,
    )
    spark.read.parquet(table_path(options.out_dir, "eda_summary")).show(vertical=True)
    return _print_run_summary(result)


def _score_command(spark: SparkSession, options: argparse.Namespace) -> int:
    result = score_with_saved_model(
        spark,
        options.data_dir,
        options.model_dir,
        options.out_dir,
        options.name,
        rule=options.rule,
        daily_cuts=options.daily_cuts,
        keep_acronyms=options.keep_acronyms,
    )
    return _print_run_summary(result)


def _check_command(spark: SparkSession, options: argparse.Namespace) -> int:
    return _report_validation(
        check_latest_in_folder(spark, options.out_dir, options.rule).first()
    )


def _query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    query = named_queries()[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data_dir, *([options.out_dir] if accepts_out_dir else [])
    )
    # Write to a separate directory so the result cannot overwrite one of its source tables.
    return _write_result(result_df, join_path(options.out_dir, "results"), options.name)


def _load_command(spark: SparkSession, options: argparse.Namespace) -> int:
    report_df = load_csv_folder(
        spark, options.data_dir, options.out_dir, options.keep_acronyms
    )
    return _write_result(report_df, options.out_dir, "load_report")


def _write_result(result_df: DataFrame, out_dir: str, table_name: str) -> int:
    write_table(result_df, out_dir, table_name).show(truncate=False)
    print(f"All rows are in {table_path(out_dir, table_name)}")
    return 0


def _print_run_summary(result: RunResult) -> int:
    reader = result.flights.sparkSession.read
    top_path = table_path(result.run_dir, "top_difficult")
    reader.parquet(table_path(result.run_dir, "class_shares")).show()
    flights = reader.parquet(top_path)
    flights.orderBy(flights.dep_time.cast("date"), "daily_rank").show(truncate=False)
    print(f"All days are in {top_path}")
    return _report_validation(result.validation)


def _report_validation(validation: Row) -> int:
    print(
        *(
            f"{name}={value}"
            for name, value in validation.asDict().items()
            if name != "verdict"
        )
    )
    print(validation.verdict)
    return 0 if validation.verdict == "PASS" else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gatewatch", description="Departure-delay risk on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    run_parser = subparsers.add_parser(
        "run", help="build features, report, train, rank and export"
    )
    score_parser = subparsers.add_parser(
        "score", help="rank and export with a saved model"
    )
    check_parser = subparsers.add_parser(
        "check", help="validate the newest export in a folder"
    )
    for subparser, handler in (
        (run_parser, _run_command),
        (score_parser, _score_command),
        (check_parser, _check_command),
    ):
        subparser.set_defaults(action=handler, riskiest_first=False)
        subparser.add_argument("--out-dir", required=True, help="folder of the exports")
        subparser.add_argument(
            "--quantiles",
            nargs=2,
            type=float,
            default=[EXPORT_RULE.low, EXPORT_RULE.high],
            help="the share that is Difficult, and the share that is not Easy (%(default)s)",
        )
    for subparser in (run_parser, score_parser):
        subparser.add_argument(
            "--data-dir", required=True, help="folder of CSV or Parquet inputs"
        )
        subparser.add_argument(
            "--name", required=True, help="the export is called test_<name>"
        )
        subparser.add_argument(
            "--daily-cuts", action="store_true", help="cut classes per date"
        )
        subparser.add_argument(
            "--riskiest-first",
            action="store_true",
            help="call the highest scores Difficult",
        )
    load_parser = subparsers.add_parser(
        "load", help="turn CSV inputs into typed Parquet tables"
    )
    load_parser.set_defaults(action=_load_command)
    load_parser.add_argument("--data-dir", required=True, help="folder of CSV inputs")
    load_parser.add_argument("--out-dir", required=True, help="folder for the tables")
    for subparser in (run_parser, score_parser, load_parser):
        subparser.add_argument(
            "--keep-acronyms",
            action="store_true",
            help="read the header COMPANY_ID as company_id",
        )
    run_parser.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="shuffles the folds"
    )
    score_parser.add_argument(
        "--model-dir", required=True, help="folder with saved_model.parquet"
    )

    subparsers.add_parser("list", help="list the named queries")
    query_parser = subparsers.add_parser(
        "query", help="run a named query and store its result"
    )
    query_parser.set_defaults(action=_query_command)
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data-dir", required=True, help="folder of standard Parquet tables"
    )
    query_parser.add_argument(
        "--out-dir", required=True, help="folder for the query's outputs"
    )
    return parser
