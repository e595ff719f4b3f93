"""Streaming versions of the batch aggregations that upsert changed keys.

The state holds one row of sums per key. Each task partially aggregates its rows before they reach
the state store, so a hot flight key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from gatewatch.features.flights import is_tight_turn, prepare_flights
from gatewatch.features.totals import bag_totals, passenger_mix
from gatewatch.folders import FolderPath, join_path
from gatewatch.functions.arithmetic import share, whole_count
from gatewatch.operators.frames import create_local_table, named
from gatewatch.schemas import FLIGHT_KEY, ORIGIN
from gatewatch.sources.batch_table import BatchTable
from gatewatch.streaming.feeds import Feeds

ALERT_TRANSFER_RATIO = 0.3


def track_passenger_mix(feeds: Feeds, out_dir: FolderPath) -> DataFrame:
    """Update each flight's passenger counts as bookings arrive."""
    return _upsert(feeds, passenger_mix(feeds.read("pnr_flight")), FLIGHT_KEY, out_dir)


def track_daily_delays(feeds: Feeds, out_dir: FolderPath) -> DataFrame:
    """Update each airport's daily delay and tight-turn metrics as departures are reported."""
    key_columns = (ORIGIN, "dep_date")
    metrics = named(
        flight_count=count("*"),
        late_flights=count_if("is_high_delay"),
        tight_turns=count_if(is_tight_turn()),
        avg_dep_delay_min=avg("dep_delay_min"),
    )
    daily_df = (
        prepare_flights(feeds.read("flights")).groupBy(*key_columns).agg(*metrics)
    )
    return _upsert(feeds, daily_df, key_columns, out_dir)


def track_transfer_alerts(
    feeds: Feeds, out_dir: FolderPath, threshold: float = ALERT_TRANSFER_RATIO
) -> DataFrame:
    """Maintain a table of flights whose transfer bag ratio currently exceeds ``threshold``."""
    ratios_df = (
        bag_totals(feeds.read("bag_records"))
        .withColumns(
            {name: whole_count(name) for name in ("bags_total", "bags_transfer")}
        )
        .withColumn("transfer_bag_ratio", share("bags_transfer", "bags_total"))
    )
    return _upsert(
        feeds, ratios_df, FLIGHT_KEY, out_dir, col("transfer_bag_ratio") <= threshold
    )


def _upsert(
    feeds: Feeds,
    totals_df: DataFrame,
    key_columns: Sequence[str],
    out_dir: FolderPath,
    delete_condition: Column | None = None,
) -> DataFrame:
    table = BatchTable(feeds.spark, join_path(out_dir, "table"), key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_id, batch_df, delete_condition):
            # This replayed batch is already stored, but must be consumed to advance Spark's state.
            batch_df.write.format("noop").mode("append").save()

    feeds.run(
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch), out_dir
    )
    if table.last_batch() is None:
        return create_local_table(feeds.spark, [], totals_df.schema)
    return table.read()
