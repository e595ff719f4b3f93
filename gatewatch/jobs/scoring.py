"""Scoring jobs that turn an input directory into a validated, ranked export."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from gatewatch.features.table import build_feature_table
from gatewatch.folders import FolderPath, join_path
from gatewatch.jobs.reports import write_eda_report, write_feature_importance
from gatewatch.model.matrix import DEFAULT_SEED
from gatewatch.model.risk_model import RiskModel
from gatewatch.model.training import train_model
from gatewatch.operators.frames import create_local_table, run_concurrently
from gatewatch.operators.scratch import checkpoint, staged
from gatewatch.schemas import EXPORT_COLUMNS, FLIGHT_IDENTITY
from gatewatch.sources.exports import export_name, run_folder, read_run_id, write_export
from gatewatch.sources.inputs import Inputs, load_inputs
from gatewatch.sources.notes import write_input_report
from gatewatch.sources.tables import write_table
from gatewatch.triage.bands import EXPORT_RULE, BandRule, class_shares
from gatewatch.triage.checks import run_all_checks
from gatewatch.triage.ranking import (
    DAY_KEY,
    has_flight_identity,
    rank_and_band,
    top_difficult_per_day,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The ranked flights, their validation result, and the export path if validation passed."""

    flights: DataFrame
    validation: Row
    export_path: str | None
    #: Directory containing the run's data quality notes, validation result and summaries.
    run_dir: str


def train_and_score(
    spark: SparkSession,
    data_dir: FolderPath,
    out_dir: FolderPath,
    run_name: str,
    *,
    seed: int = DEFAULT_SEED,
    rule: BandRule = EXPORT_RULE,
    daily_cuts: bool = False,
    keep_acronyms: bool = False,
) -> RunResult:
    """Run the full pipeline: features, EDA report, training, ranking, validation and export.

    Writes the EDA report and all outputs of :func:`score_with_saved_model` to ``out_dir``,
    overwriting them on a rerun. The model and its feature importances are saved only if validation
    passes, so a failed run cannot overwrite a good model. Raises ``ValueError`` if the flights are
    missing a key column or there are too few to train on.
    """
    inputs = load_inputs(spark, data_dir, keep_acronyms=keep_acronyms)
    name = export_name(run_name)
    if missing_keys := [
        key for key in FLIGHT_IDENTITY if key not in inputs["flights"].columns
    ]:
        _log_data_quality_notes(inputs, out_dir, name)
        raise ValueError(
            f"No flight can be identified without the columns {', '.join(missing_keys)}"
        )
    # Most steps read only a few columns, so stage as Parquet to benefit from column pruning.
    with staged(build_feature_table(**inputs)) as features_df:
        log.info("Built features from %s; training and reporting", ", ".join(inputs))
        model, *_ = run_concurrently(
            spark,
            [
                lambda: train_model(features_df.filter(has_flight_identity()), seed),
                lambda: write_eda_report(features_df, out_dir),
                lambda: _log_data_quality_notes(inputs, out_dir, name),
            ],
        )
        result = _score_and_export(features_df, model, out_dir, name, rule, daily_cuts)
    if result.export_path is not None:
        model.save(spark, out_dir)
        write_feature_importance(spark, model, out_dir)
    return result


def score_with_saved_model(
    spark: SparkSession,
    data_dir: FolderPath,
    model_dir: FolderPath,
    out_dir: FolderPath,
    run_name: str,
    *,
    rule: BandRule = EXPORT_RULE,
    daily_cuts: bool = False,
    keep_acronyms: bool = False,
) -> RunResult:
    """Score, rank and export without training. Class cutoffs apply across all dates or per day.

    The export ``test_<run name>`` is overwritten only if validation passes. In either case,
    ``runs/test_<run name>`` receives the ``validation`` result, data quality ``notes``, the
    ``rejected_records`` from CSV files, the ``set_aside`` flights (missing a company, flight number
    or station), the ``class_shares`` and each day's ``top_difficult`` flights. The validation
    result records its own ``run_id`` and the ``export_run_id`` of the current export.
    """
    model = RiskModel.load(spark, model_dir)
    inputs = load_inputs(spark, data_dir, keep_acronyms=keep_acronyms)
    name = export_name(run_name)
    features_df, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(build_feature_table(**inputs)),
            lambda: _log_data_quality_notes(inputs, out_dir, name),
        ],
    )
    return _score_and_export(features_df, model, out_dir, name, rule, daily_cuts)


def score_for_export(features_df: DataFrame, model: RiskModel, *keys: str) -> DataFrame:
    """Score flights that have a complete identity and select ``keys`` plus the export columns."""
    scored_df = model.score(features_df.filter(has_flight_identity()))
    return scored_df.select(
        *keys, *(name for name in EXPORT_COLUMNS if name in scored_df.columns)
    )


def _log_data_quality_notes(inputs: Inputs, out_dir: FolderPath, name: str) -> None:
    for note in write_input_report(inputs, run_folder(out_dir, name)):
        log.info(note)


def _score_and_export(
    features_df: DataFrame,
    model: RiskModel,
    out_dir: FolderPath,
    name: str,
    rule: BandRule,
    daily_cuts: bool,
) -> RunResult:
    spark = features_df.sparkSession
    run_dir = run_folder(out_dir, name)
    run_id = uuid.uuid4().hex
    scored_df = score_for_export(features_df, model, "flight_row")
    ranked_df, _ = run_concurrently(
        spark,
        [
            lambda: rank_and_band(
                scored_df, rule, band_by=DAY_KEY if daily_cuts else ()
            ),
            lambda: write_table(
                features_df.filter(~has_flight_identity()), run_dir, "set_aside"
            ),
        ],
    )
    checks_df = run_all_checks(ranked_df, rule=rule)
    check_result, *_ = run_concurrently(
        spark,
        [
            checks_df.first,
            lambda: write_table(class_shares(ranked_df), run_dir, "class_shares"),
            lambda: write_table(
                top_difficult_per_day(ranked_df), run_dir, "top_difficult"
            ),
        ],
    )
    export_path = None
    if check_result.verdict == "PASS":
        export_path = write_export(ranked_df, out_dir, name, run_id=run_id)
        log.info("Exported %d flights to %s", check_result.row_count, export_path)
    else:
        log.error("Nothing exported, because a check failed: %s", check_result.asDict())
    run_ids = {
        "run_id": run_id,
        "export_run_id": read_run_id(spark, join_path(out_dir, name)),
    }
    validation_df = create_local_table(
        spark, [check_result], checks_df.schema
    ).withColumns(
        {column: lit(value).cast("string") for column, value in run_ids.items()}
    )
    write_table(validation_df, run_dir, "validation")
    return RunResult(ranked_df, validation_df.first(), export_path, run_dir)
