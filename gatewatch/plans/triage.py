"""Queries that rank flights and assign risk bands using the saved model's scores."""

from pyspark.sql import DataFrame, SparkSession

from gatewatch.folders import FolderPath
from gatewatch.jobs.scoring import score_for_export
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.scratch import checkpoint
from gatewatch.plans.common import load_features, load_scored_features
from gatewatch.schemas import DESTINATION, ORIGIN
from gatewatch.triage import bands, playbook, ranking
from gatewatch.triage.bands import EXPORT_RULE, TRIAGE_RULE, with_classes
from gatewatch.triage.ranking import DAY_KEY, TIE_BREAKERS

_SCORE_COLUMNS = ("flight_row", "dep_date", "risk_score")


def daily_zscores(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the z-score of each flight's risk score within its departure date."""
    return ranking.with_zscores(_checkpoint_scores(spark, data_dir))


def daily_ranks(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Rank each day's flights by descending risk score."""
    ranked_df = ranking.with_ranks(
        load_scored_features(spark, data_dir).select(*_SCORE_COLUMNS, *TIE_BREAKERS)
    )
    return ranked_df.drop("company_id", "flight_number")


def risk_bands(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Classify by the export rule: thresholds span all dates; the lowest scores are Difficult."""
    return with_classes(_checkpoint_scores(spark, data_dir), EXPORT_RULE)


def approx_risk_bands(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Classify by the export rule, using approximate quantiles to avoid a sort."""
    return with_classes(
        _checkpoint_scores(spark, data_dir), EXPORT_RULE, approximate=True
    )


def daily_risk_bands(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Classify each day's top 20% of flights by risk as Difficult and the bottom 30% as Easy."""
    return with_classes(_checkpoint_scores(spark, data_dir), TRIAGE_RULE, DAY_KEY)


def class_shares(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report the size and observed late departure rate of each export class."""
    scored_df = _checkpoint_scores(spark, data_dir, "is_high_delay")
    return bands.class_shares(with_classes(scored_df, EXPORT_RULE))


def band_quantile_sweep(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Report how thresholds and class sizes vary with the chosen quantiles."""
    return bands.quantile_sweep(
        checkpoint(load_scored_features(spark, data_dir).select("risk_score"))
    )


def top_difficult_per_day(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Return each day's five top-ranked flights among those the export labels Difficult."""
    model = RiskModel.load(spark, data_dir)
    scored_df = score_for_export(load_features(spark, data_dir), model, "flight_row")
    return ranking.top_difficult_per_day(ranking.rank_and_band(scored_df))


def station_daily_triage(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Rank flights per departure airport and day, labelling the highest-risk ones Difficult."""
    group_keys = (ORIGIN, *DAY_KEY)
    scored_df = load_scored_features(spark, data_dir).select(
        "flight_row", *group_keys, "risk_score", *TIE_BREAKERS
    )
    ranked_df = ranking.rank_and_band(
        scored_df, TRIAGE_RULE, rank_by=group_keys, band_by=group_keys
    )
    return ranked_df.drop(*TIE_BREAKERS)


def flight_action_list(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """List the flights that need extra turnaround time, extra gate support or bag runners."""
    columns = (*_SCORE_COLUMNS, *TIE_BREAKERS, ORIGIN, DESTINATION, "ssr_rate")
    scored_df = load_scored_features(spark, data_dir).select(*columns)
    return playbook.action_list(
        ranking.rank_and_band(scored_df, TRIAGE_RULE, band_by=DAY_KEY)
    )


def ops_playbook_routes(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Summarise Difficult flights, tight turns, transfer bags and service requests by route."""
    metric_columns = ("sched_turn_slack", "transfer_bag_ratio", "ssr_rate")
    scored_df = _checkpoint_scores(
        spark, data_dir, ORIGIN, DESTINATION, *metric_columns
    )
    return playbook.route_summary(with_classes(scored_df, TRIAGE_RULE, DAY_KEY))


def class_driver_profile(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compare the features of Difficult flights with the other classes, by departure hour."""
    metric_columns = (
        "sched_turn_slack",
        "transfer_bag_ratio",
        "load_factor",
        "ssr_rate",
    )
    scored_df = _checkpoint_scores(
        spark, data_dir, "dep_hour", "is_high_delay", *metric_columns
    )
    return playbook.class_profile(with_classes(scored_df, TRIAGE_RULE, DAY_KEY))


def watch_list_capture(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Compute the share of late departures in the top 10%, 20%, ... of each day's ranking."""
    scored_df = load_scored_features(spark, data_dir).select(
        *_SCORE_COLUMNS, *TIE_BREAKERS, "is_high_delay"
    )
    return playbook.watch_list_capture(scored_df)


def _checkpoint_scores(
    spark: SparkSession, data_dir: FolderPath, *columns: str
) -> DataFrame:
    """Checkpoint the scores and the given feature columns so later passes don't recompute them."""
    return checkpoint(
        load_scored_features(spark, data_dir).select(*_SCORE_COLUMNS, *columns)
    )
