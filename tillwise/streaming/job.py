"""Base class for streaming jobs, providing checkpointing, versioned tables and query execution."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillwise.session import get_shuffle_partitions
from tillwise.sources import storage
from tillwise.sources.tables import VersionedTable

# Late data is never dropped, so state never expires. Keep it on disk in RocksDB, with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that maintains tables in ``folder`` and resumes from the checkpoint stored there.

    Each micro-batch builds on earlier table versions and commits with its batch ID as the version. Replaying a
    batch after a restart therefore writes the same rows, which gives exactly-once results.
    """

    uses_state_store = False

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger`` such as ``processingTime``, process available data and stop."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode("update" if self.uses_state_store else "append")
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", storage.join_path(self.folder, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
        )
        partition_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with _default_settings(
            self.spark,
            _STATE_STORE_SETTINGS | partition_settings if self.uses_state_store else {},
        ):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def snapshot(self) -> None:
        """Compact each table so that later batches scan fewer folders. Safe to call while the stream is running."""
        for table in vars(self).values():
            if isinstance(table, VersionedTable):
                table.snapshot()

    def table(
        self,
        name: str,
        schema: str,
        key: Sequence[str] = (),
        partitioned_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            storage.join_path(self.folder, name),
            schema,
            key,
            partitioned_by,
        )

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with storage.own_scratch(self.spark):
            self.apply(batch_df, batch_id)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a query started within the context inherits them."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
