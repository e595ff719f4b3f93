"""Rank, standardize and classify flight risk scores within each departure date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    concat,
    desc_nulls_last,
    expr,
    format_string,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from gatewatch.functions.arithmetic import ratio, has_multiple_values
from gatewatch.operators.frames import ensure_columns, named, require_columns
from gatewatch.operators.joins import join_group_summary
from gatewatch.operators.ordering import with_row_number
from gatewatch.operators.quantiles import exact_quantiles, quantiles_from_ranks
from gatewatch.schemas import DESTINATION, FLIGHT_IDENTITY, ORIGIN, SCHEDULED_TIME
from gatewatch.triage.bands import EXPORT_RULE, BandRule

DAY_KEY = ("dep_date",)
LEADERBOARD_SIZE = 5

TIE_BREAKERS = {
    "sched_turn_slack": "double",
    "transfer_bag_ratio": "double",
    "company_id": "string",
    "flight_number": "bigint",
}


def risk_order(row_id: str = "flight_row") -> list[Column]:
    """Return the sort order: highest risk, then least slack, then highest transfer bag ratio."""
    return [
        desc_nulls_last("risk_score"),
        asc_nulls_last("sched_turn_slack"),
        desc_nulls_last("transfer_bag_ratio"),
        asc_nulls_last("company_id"),
        asc_nulls_last("flight_number"),
        asc(row_id),
    ]


def with_ranks(
    scored_df: DataFrame,
    group_cols: Sequence[str] = DAY_KEY,
    row_id: str = "flight_row",
    size: str | None = None,
) -> DataFrame:
    """Add ``daily_rank`` (1 to n per group) and, if ``size`` names a column, the group size n.

    Missing tie-breaker columns are treated as null.
    """
    require_columns(scored_df, [*group_cols, "risk_score", row_id])
    padded_df = ensure_columns(scored_df, TIE_BREAKERS)
    ranked_df = with_row_number(
        padded_df, "daily_rank", risk_order(row_id), group_cols, size
    )
    return ranked_df.drop(*(set(TIE_BREAKERS) - set(scored_df.columns)))


def with_zscores(
    scored_df: DataFrame, group_cols: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Add ``risk_z`` and ``risk_z_population``; both are 0 in a group of equal scores.

    ``scored_df`` is read twice, so checkpoint it if it is expensive to compute.
    """
    df = join_group_summary(
        scored_df, scored_df.groupBy(*group_cols).agg(*named(**_moments())), group_cols
    )
    zscores = named(risk_z=_zscore("_sample"), risk_z_population=_zscore("_population"))
    return df.select(*scored_df.columns, *zscores)


def rank_and_band(
    scored_df: DataFrame,
    rule: BandRule = EXPORT_RULE,
    *,
    rank_by: Sequence[str] = DAY_KEY,
    band_by: Sequence[str] = (),
    row_id: str = "flight_row",
) -> DataFrame:
    """Add ``risk_z`` and ``daily_rank`` within ``rank_by``, and ``daily_class`` within ``band_by``.

    Every flight must have a score. Later steps reuse the checkpoint created during ranking.
    """
    score = col("risk_score")
    scored_df = scored_df.drop("risk_z", "daily_rank", "daily_class")
    df = with_ranks(scored_df, rank_by, row_id, size="_flights")
    aggs = _moments()
    if set(band_by) == set(rank_by):
        # Derive the quantile cutoffs from the existing ranks to avoid a second sort.
        df = df.withColumn("_place", expr("_flights - daily_rank + 1"))
        aggs |= quantiles_from_ranks(
            "risk_score", "_place", "_flights", rule.cut_quantiles
        )
    else:
        df = join_group_summary(
            df, exact_quantiles(df, score, rule.cut_quantiles, band_by), band_by
        )
    return join_group_summary(
        df, df.groupBy(*rank_by).agg(*named(**aggs)), rank_by
    ).select(
        *scored_df.columns,
        _zscore("_sample").alias("risk_z"),
        "daily_rank",
        rule.label(score, col("low_cut"), col("high_cut")).alias("daily_class"),
    )


def _moments() -> dict[str, Column]:
    score = col("risk_score")
    return {
        "_mean": avg(score),
        "_sample": when(has_multiple_values(score), stddev_samp(score)),
        "_population": when(has_multiple_values(score), stddev_pop(score)),
    }


def _zscore(stddev_col: str) -> Column:
    return ratio(col("risk_score") - col("_mean"), col(stddev_col))


def has_flight_identity() -> Column:
    """Check that company, flight number and both stations are non-null, as exports require."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_IDENTITY))


def top_n_per_day(
    df: DataFrame, order_by: Sequence[Column | str], size: int, rank_col: str
) -> DataFrame:
    """Return the first ``size`` rows per date, with their row number in ``rank_col``.

    Spark applies the window group limit in each task before the shuffle, so this window never
    processes all rows of a date.
    """
    row_number = F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy(*order_by))
    top_df = df.withColumn(rank_col, row_number).filter(col(rank_col) <= size)
    return top_df.withColumn(rank_col, col(rank_col).cast("bigint"))


def top_difficult_per_day(
    ranked_df: DataFrame, size: int = LEADERBOARD_SIZE, row_id: str = "flight_row"
) -> DataFrame:
    """Return the top-ranked Difficult flights per date, with their risk features."""
    if SCHEDULED_TIME in ranked_df.columns:
        dep_time = col(SCHEDULED_TIME).cast("string").substr(1, len("YYYY-MM-DD HH:MM"))
    else:
        dep_time = format_string(
            "%s %02d:00", col("dep_date").cast("string"), "dep_hour"
        )
    difficult_df = ranked_df.filter("daily_class = 'Difficult'")
    return top_n_per_day(difficult_df, ["daily_rank"], size, "_place").select(
        row_id,
        dep_time.alias("dep_time"),
        "flight_number",
        concat(ORIGIN, lit("->"), DESTINATION).alias("dep_to_arr"),
        "risk_score",
        "risk_z",
        "daily_rank",
        "sched_turn_slack",
        "transfer_bag_ratio",
        "load_factor",
        "ssr_rate",
    )
