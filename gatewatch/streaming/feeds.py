"""Source and trigger configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gatewatch.folders import FolderPath, join_path
from gatewatch.sources.tables import stream_table


@dataclass(frozen=True)
class Feeds:
    """A folder of standard tables that are read as streaming file sources."""

    spark: SparkSession
    data_dir: FolderPath
    #: Maximum number of new files per feed in each micro-batch.
    files_per_batch: int | None = 1_000
    #: Trigger interval, e.g. ``"1 minute"``, to run until stopped. If unset, use ``availableNow``.
    interval: str | None = None

    def read(self, name: str) -> DataFrame:
        """Return the table ``name`` as a streaming DataFrame."""
        return stream_table(self.spark, self.data_dir, name, self.files_per_batch)

    def run(self, writer: DataStreamWriter, out_dir: FolderPath) -> None:
        """Run a streaming query until it terminates, resuming from its checkpoint in ``out_dir``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", join_path(out_dir, "progress"))
        query = writer.trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
