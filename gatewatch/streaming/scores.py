"""Score streaming flights against static side tables, which must already be complete."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from gatewatch.features import by_key
from gatewatch.features.flights import (
    build_destination_flags,
    select_flight_keys,
    prepare_flights,
)
from gatewatch.features.table import join_features, aggregate_side_tables
from gatewatch.folders import FolderPath, join_path
from gatewatch.model.risk_model import RiskModel
from gatewatch.operators.scratch import checkpoint, staged
from gatewatch.schemas import SIDE_TABLES
from gatewatch.sources.batch_table import BatchTable
from gatewatch.sources.inputs import read_input, read_inputs
from gatewatch.sources.tables import empty_table
from gatewatch.streaming.feeds import Feeds
from gatewatch.triage.ranking import LEADERBOARD_SIZE, top_n_per_day, risk_order

SCORE_COLUMNS = (
    "flight_row",
    "company_id",
    "flight_number",
    "dep_date",
    "sched_turn_slack",
    "transfer_bag_ratio",
    "load_factor",
    "ssr_rate",
    "risk_score",
)


def track_scores(feeds: Feeds, model: RiskModel, out_dir: FolderPath) -> DataFrame:
    """Append each incoming flight, with its risk score, to a stored table."""
    table = BatchTable(feeds.spark, join_path(out_dir, "table"))
    with _batch_scorer(feeds, model) as score_batch:

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.apply(batch_id, score_batch(batch_df))

        feeds.run(feeds.read("flights").writeStream.foreachBatch(append_batch), out_dir)
    return _empty_scores(feeds, model) if table.last_batch() is None else table.read()


def track_top_risks(
    feeds: Feeds, model: RiskModel, out_dir: FolderPath, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Maintain a leaderboard of the ``top_n`` highest-risk departures for each date.

    Scores never change, so a flight that drops off the leaderboard cannot re-enter it. The stored
    leaderboard is therefore the only state needed to rank new flights.
    """
    leaderboard = BatchTable(
        feeds.spark, join_path(out_dir, "table"), ["dep_date", "daily_rank"]
    )

    def select_top_risks(scored_df: DataFrame) -> DataFrame:
        return top_n_per_day(scored_df, risk_order(), top_n, "daily_rank")

    with _batch_scorer(feeds, model) as score_batch:

        def upsert_changed_dates(batch_df: DataFrame, batch_id: int) -> None:
            candidates_df = score_batch(batch_df).withColumn("is_new", lit(True))
            if leaderboard.last_batch() is not None:
                existing_df = (
                    leaderboard.read()
                    .drop("daily_rank")
                    .withColumn("is_new", lit(False))
                )
                candidates_df = candidates_df.unionByName(existing_df)
            date_changed = expr("bool_or(is_new) OVER (PARTITION BY dep_date)")
            updates_df = (
                select_top_risks(candidates_df)
                .withColumn("changed", date_changed)
                .filter("changed")
            )
            leaderboard.apply(batch_id, updates_df.drop("is_new", "changed"))

        feeds.run(
            feeds.read("flights").writeStream.foreachBatch(upsert_changed_dates),
            out_dir,
        )
    return (
        select_top_risks(_empty_scores(feeds, model))
        if leaderboard.last_batch() is None
        else leaderboard.read()
    )


@contextmanager
def _batch_scorer(
    feeds: Feeds, model: RiskModel
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a scorer that pre-aggregates the side tables, so micro-batches only do key lookups."""
    airports_df = read_input(feeds.spark, feeds.data_dir, "airports")
    destinations_df = checkpoint(build_destination_flags(airports_df))
    totals_df = by_key.cluster_by_flight_key(
        aggregate_side_tables(**read_inputs(feeds.spark, feeds.data_dir, SIDE_TABLES))
    )
    with staged(
        totals_df, by_key.PARTITION_COLUMN, **by_key.WRITE_OPTIONS
    ) as staged_totals_df:

        def score_batch(batch_df: DataFrame) -> DataFrame:
            flights_df = checkpoint(prepare_flights(batch_df))
            batch_totals_df = by_key.filter_by_batch_keys(
                staged_totals_df, select_flight_keys(flights_df)
            )
            return model.score(
                join_features(flights_df, batch_totals_df, destinations_df)
            ).select(*SCORE_COLUMNS)

        yield score_batch


def _empty_scores(feeds: Feeds, model: RiskModel) -> DataFrame:
    empty_flights_df = prepare_flights(empty_table(feeds.spark, "flights"))
    return model.score(join_features(empty_flights_df, None, None)).select(
        *SCORE_COLUMNS
    )
