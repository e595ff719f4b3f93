"""A feature store updated incrementally from batches of flights and side-table rows.

The store has two tables. The *ledger* holds each ingestion period's prepared flights and its
side-table rows summed by flight key; merging a period again replaces its entries. The *features*
table is upserted: each batch recomputes the flights whose keys it contains, using only the ledger
entries for those keys. Side-table rows can therefore arrive out of order or arbitrarily late, and
a batch's cost scales with its own size rather than with the full history.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct

from gatewatch.features import by_key, totals
from gatewatch.features.fields import TableFieldResolver
from gatewatch.features.flights import build_destination_flags, prepare_flights
from gatewatch.features.table import join_features
from gatewatch.folders import FolderPath, join_path
from gatewatch.operators.frames import named, stack, sum_columns
from gatewatch.operators.scratch import checkpoint
from gatewatch.schemas import COUNT_COLUMNS, FEEDS, FLIGHT_KEY
from gatewatch.sources.batch_table import FOLDERS_PER_COMPACTION, BatchTable
from gatewatch.sources.tables import empty_table

_AMOUNT_BUILDERS = {
    "pnr_flight": totals.booking_amounts,
    "pnr_remarks": totals.request_amounts,
    "bag_records": totals.bag_amounts,
}


def to_ledger_entries(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Convert the four feeds, batch or streaming, to the ledger schema.

    Every row has a flight key, ``received_at``, and either a ``flight`` struct or amount columns.
    Undated rows are dropped. This includes remarks, because an incremental feed cannot rule out
    a dated remark arriving later.
    """
    flights = prepare_flights(feeds["flights"], keep=["received_at"])
    flights = flights.withColumnRenamed("dep_date", "flight_day")
    flight_struct = struct(*flights.drop(*FLIGHT_KEY, "received_at").columns)
    entries_by_feed = {
        "flights": flights.select(
            *FLIGHT_KEY, "received_at", flight_struct.alias("flight")
        )
    }
    for name, build_amounts in _AMOUNT_BUILDERS.items():
        fields = TableFieldResolver(feeds[name], name)
        df = fields.rows.select(
            *fields.flight_key(), "received_at", *named(**build_amounts(fields))
        )
        entries_by_feed[name] = df.filter("flight_day IS NOT NULL")
    return entries_by_feed


def ledger_entries(rows: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`to_ledger_entries`.

    Side-table rows are summed by key, and each flight remains a separate row.
    """
    amount_columns = [name for name in rows.columns if name in COUNT_COLUMNS]
    group_columns = [
        name for name in rows.columns if name not in (*amount_columns, "received_at")
    ]
    return rows.groupBy(*group_columns).agg(
        F.max("received_at").alias("received_at"), *sum_columns(amount_columns)
    )


class FeatureStore:
    """Manage the ledger and feature tables under one root directory."""

    def __init__(
        self,
        spark: SparkSession,
        folder: FolderPath,
        airports: DataFrame,
        folders_per_merge: int = FOLDERS_PER_COMPACTION,
    ):
        self._spark = spark
        self._ledger = BatchTable(
            spark,
            join_path(folder, "ledger"),
            [*FLIGHT_KEY, "key_bucket", "period", "flight_row"],
            folders_per_merge,
            partition_by=[by_key.PARTITION_COLUMN],
            sort_by=["key_bucket"],
            options=by_key.WRITE_OPTIONS,
        )
        self._features = BatchTable(
            spark,
            join_path(folder, "features"),
            ["dep_date", "flight_row"],
            folders_per_merge,
        )
        self._destinations = checkpoint(build_destination_flags(airports))

    def next_batch(self) -> int:
        """Return the next unused batch ID, never reusing that of a partially applied batch."""
        last_batch_id = self._ledger.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def read(self) -> DataFrame:
        """Read the feature table; ``last_received_at`` is when a flight's latest input arrived."""
        if self._features.last_batch() is not None:
            return self._features.read()
        empty_feeds = {name: empty_table(self._spark, name) for name in FEEDS}
        return self._build(
            ledger_entries(stack(to_ledger_entries(empty_feeds).values()))
        )

    def merge(self, batch_id: int, entries: DataFrame) -> None:
        """Idempotently upsert :func:`ledger_entries` output, which must include ``period``."""
        if self._features.has(batch_id):
            return
        entries = checkpoint(entries.withColumn("flight_row", col("flight.flight_row")))
        self._ledger.apply(batch_id, by_key.cluster_by_flight_key(entries))
        history = checkpoint(by_key.filter_by_batch_keys(self._ledger.read(), entries))
        self._features.apply(batch_id, self._build(history))

    def _build(self, history: DataFrame) -> DataFrame:
        """Build features from ``history``, which must hold every ledger entry for its keys."""
        totals_by_key = history.groupBy(*FLIGHT_KEY).agg(
            expr("max(received_at) FILTER (WHERE flight IS NULL) AS side_received_at"),
            *sum_columns(COUNT_COLUMNS),
        )
        flights = history.filter("flight IS NOT NULL").selectExpr(
            "company_id",
            "flight_number",
            "flight_day AS dep_date",
            "received_at",
            "flight.*",
        )
        timestamp_columns = ("received_at", "side_received_at")
        return (
            join_features(
                flights, totals_by_key, self._destinations, keep=timestamp_columns
            )
            .withColumn("last_received_at", greatest(*timestamp_columns))
            .drop(*timestamp_columns)
        )
