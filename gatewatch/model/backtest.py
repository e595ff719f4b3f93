"""Backtest the model using only the data available a fixed lead time before departure."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    make_dt_interval,
    size,
    sort_array,
    zeroifnull,
)

from gatewatch.features.flights import build_destination_flags, prepare_flights
from gatewatch.features.store import to_ledger_entries
from gatewatch.features.table import build_feature_table, join_features
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.frames import named, stack, sum_columns
from gatewatch.operators.joins import join_null_safe, join_salted
from gatewatch.operators.ordering import with_running_sums
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import COUNT_COLUMNS, FLIGHT_KEY, SCHEDULED_TIME, SIDE_TABLES

LEAD_MINUTES = 120

# Maximum number of cutoffs per key (earliest first) that each event is compared with; enough for
# the legs of a flight number. Later events keep their own timestamp in the running sums, which
# gives the same result.
MAX_INLINE_CUTOFFS = 8


def backtest(
    model: RiskModel, inputs: Mapping[str, DataFrame], lead_minutes: int = LEAD_MINUTES
) -> DataFrame:
    """Return each flight's counts and score as of its cutoff, along with its final score."""
    early_df = model.score(
        build_point_in_time_features(inputs, lead_minutes), "early_score"
    )
    final_df = model.score(build_feature_table(**inputs), "final_score")
    as_of_columns = ("cutoff_at", "total_pax", "ssr_count", "bags_total", "early_score")
    return early_df.join(
        final_df.select("flight_row", "final_score"), "flight_row"
    ).select("flight_row", "dep_date", *as_of_columns, "final_score", "is_high_delay")


def build_point_in_time_features(
    inputs: Mapping[str, DataFrame], lead_minutes: int
) -> DataFrame:
    """Build features from the dated side-table rows received by each flight's ``cutoff_at``."""
    lead_time = make_dt_interval(mins=lit(lead_minutes))
    first_cutoff = col("flight_day").cast("timestamp_ntz") - lead_time

    def with_event_time(df: DataFrame) -> DataFrame:
        """Clamp earlier events to the day's first possible cutoff; drop those after its last."""
        return (
            df.filter(col("received_at") < first_cutoff + expr("INTERVAL 1 DAY"))
            .withColumn("time", greatest("received_at", first_cutoff))
            .drop("received_at")
        )

    def pre_aggregate(df: DataFrame) -> DataFrame:
        count_columns = (name for name in df.columns if name in COUNT_COLUMNS)
        return df.groupBy(*FLIGHT_KEY, "time").agg(*sum_columns(count_columns))

    cutoffs_df = prepare_flights(inputs["flights"], keep=[SCHEDULED_TIME]).withColumns(
        {"flight_day": col("dep_date"), "time": col(SCHEDULED_TIME) - lead_time}
    )
    ledger_entries = to_ledger_entries(inputs)
    events = {name: with_event_time(ledger_entries[name]) for name in SIDE_TABLES}
    # Pre-aggregation costs a shuffle, which is only worthwhile for bookings: a flight has many,
    # mostly made before the flight day. Remarks are few, and bags are checked in on the day with
    # distinct timestamps.
    events["pnr_flight"] = pre_aggregate(events["pnr_flight"])
    join_keys = [*FLIGHT_KEY, "time"]
    totals_df = _totals_as_of(cutoffs_df.select(*join_keys), stack(events.values()))
    as_of_df = join_salted(
        cutoffs_df.filter("flight_row IS NOT NULL"),
        totals_df,
        join_keys,
        ["flight_row"],
    )
    features = join_features(
        as_of_df, None, build_destination_flags(inputs["airports"]), keep=["time"]
    )
    return features.withColumnRenamed("time", "cutoff_at")


def _totals_as_of(cutoffs_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return cumulative event totals for each flight key and ``time`` in ``cutoffs_df``.

    Events are aggregated into one bucket per cutoff, and those after their key's latest cutoff
    are dropped. Running sums are then only needed for keys with multiple cutoffs. This avoids a
    many-to-many join between events and the flights that share their key.
    """
    inline_cutoffs = F.slice(sort_array(collect_set("time")), 1, MAX_INLINE_CUTOFFS)
    schedules_df = cutoffs_df.groupBy(*FLIGHT_KEY).agg(
        *named(listed=inline_cutoffs, latest=F.max("time"))
    )
    timeline_df = stack([cutoffs_df.withColumn("is_cutoff", lit(True)), events_df])
    next_cutoff = array_min(F.filter("listed", lambda cutoff: cutoff >= col("time")))
    bucket_columns = named(
        time=coalesce(next_cutoff, "time"), staggered=size("listed") > 1
    )
    # Use a shuffle hash join with the schedules (one row per key) as the build side, so events
    # need no sort. Adaptive query execution splits a skewed key's events across tasks.
    buckets_df = checkpoint(
        join_null_safe(
            timeline_df, schedules_df.hint("shuffle_hash"), FLIGHT_KEY, "inner"
        )
        .filter("time <= latest")
        .groupBy(*FLIGHT_KEY, *bucket_columns)
        .agg(bool_or("is_cutoff").alias("is_cutoff"), *sum_columns(COUNT_COLUMNS))
    )
    counts = {name: zeroifnull(name) for name in COUNT_COLUMNS}
    running_df = with_running_sums(
        buckets_df.filter("staggered"), counts, ["time"], FLIGHT_KEY
    )
    totals_df = stack(
        [buckets_df.filter("NOT staggered"), running_df.filter("is_cutoff")]
    )
    return totals_df.select(*FLIGHT_KEY, "time", *COUNT_COLUMNS)
