"""Incrementally update the feature table from four streaming feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gatewatch.features.store import FeatureStore, to_ledger_entries, ledger_entries
from gatewatch.folders import FolderPath
from gatewatch.operators.frames import stack
from gatewatch.schemas import FEEDS
from gatewatch.sources.inputs import read_input
from gatewatch.streaming.feeds import Feeds


def track_features(feeds: Feeds, out_dir: FolderPath) -> DataFrame:
    """Merge flights, bookings, requests and bags into a feature store as they arrive.

    The feeds are unioned into one stream, because a stream-stream join without a watermark would
    keep every booking in state indefinitely.
    """
    store = FeatureStore(
        feeds.spark, out_dir, read_input(feeds.spark, feeds.data_dir, "airports")
    )
    entries_df = stack(
        to_ledger_entries({name: feeds.read(name) for name in FEEDS}).values()
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.merge(
            batch_id,
            ledger_entries(batch_df).withColumn("period", lit(batch_id).cast("long")),
        )

    feeds.run(entries_df.writeStream.foreachBatch(merge_batch), out_dir)
    return store.read()
