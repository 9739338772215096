"""Base classes for streaming jobs: a job folder, its checkpoint, and two trigger modes."""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillscope.defaults import TRIGGER_INTERVAL
from tillscope.session import temporary_settings
from tillscope.sinks.tables import INITIAL_STEP, AppendTable, SnapshotTable
from tillscope.support import folders
from tillscope.support.frames import union_by_name
from tillscope.support.workspace import Scratch

_CALENDAR_STATE_PARTITIONS = 8
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for RocksDB with changelog checkpointing. Session values take precedence."""
    return {
        key: spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_STATE_SETTINGS.items()
    }


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and output in `folder`.

    A new instance on the same folder resumes from the checkpoint with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._table: str | None = None

    def serve_as(self, table_name: str | None) -> Self:
        """Publish the job's result as this catalog table, starting with the next micro-batch."""
        self._table = table_name
        return self

    def start(
        self, stream_df: DataFrame, interval: str = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Process the stream every `interval` until the returned query is stopped."""
        return self._launch(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        self._launch(stream_df, availableNow=True).awaitTermination()
        return self

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's query plan and sink."""

    def _settings(self) -> dict[str, str]:
        """Return session settings that apply only to this job's query."""
        return {}

    def _launch(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        # A query copies the session's settings when it starts.
        with temporary_settings(stream_df.sparkSession, self._settings()):
            return self._open(writer.trigger(**trigger_options))

    def _open(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start()


class AppendJob(StreamJob):
    """An append-only job that writes to Spark's Parquet sink at `output`."""

    schema: str

    @property
    def output(self) -> str:
        return folders.qualify_path(self.spark, f"{self.folder}/output")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform a streaming or batch DataFrame into the output rows."""

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.output)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df).writeStream.outputMode("append").format("parquet")
        )

    def _open(self, writer: DataStreamWriter) -> StreamingQuery:
        folders.create_folder(self.spark, self.output)
        writer = writer.option("path", self.output)
        return writer.toTable(self._table) if self._table else writer.start()


class MergeJob(StreamJob):
    """A job that merges each micro-batch into tables using `foreachBatch`.

    Each micro-batch is a static DataFrame, so it can be pre-aggregated and split to handle customer
    skew. With `serve_as`, every micro-batch rewrites the full result for the catalog, which only
    suits small results; use `OutputJob` for large ones.
    """

    @abstractmethod
    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. It may be replayed with the same `batch_id` after a restart."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, together with the scan."""
        return stream_df

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._prepare(stream_df).writeStream.foreachBatch(self._take_step)

    def _take_step(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge(batch_df, batch_id)
        if self._table:
            self._serve(self._table, batch_id)

    def _serve(self, table_name: str, batch_id: int) -> None:
        self._served.replace(self.result(), batch_id)
        self._served.serve(table_name)

    @cached_property
    def _served(self) -> SnapshotTable:
        return self._snapshot("served", self.result().schema.toDDL())

    def _output(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema)

    def _snapshot(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/{name}", schema)

    def _opening(self, history: DataFrame) -> AppendTable:
        """Persist the job's historical data on the first start so it is never recomputed."""
        table = self._output("history", history.schema.toNullable().toDDL())
        table.append(history, INITIAL_STEP)
        return table


class OutputJob(MergeJob):
    """A job whose micro-batches only append to the Parquet table at `output`.

    The result is that table, or `_result_sql` over it when the rows are incremental deltas. It is
    registered in the catalog as a table or a view, so no data is written twice.
    """

    schema: str
    _result_sql: str | None = None
    _in_catalog_as: str | None = None

    @cached_property
    def _rows(self) -> AppendTable:
        return self._output("output", self.schema)

    @property
    def output(self) -> str:
        return self._rows.folder

    def result(self) -> DataFrame:
        return (
            self._rows.query(self._result_sql)
            if self._result_sql
            else self._rows.read()
        )

    def _serve(self, table_name: str, batch_id: int) -> None:
        # Register only once per query start, since registering the table lists all its files.
        if table_name != self._in_catalog_as:
            self._rows.serve(table_name, self._result_sql)
            self._in_catalog_as = table_name

    def _open(self, writer: DataStreamWriter) -> StreamingQuery:
        self._in_catalog_as = None
        return super()._open(writer)


class StatefulJob(OutputJob):
    """A job that processes each micro-batch together with the state store values for its keys.

    The job derives several streams from one input: stateless streams and aggregations. The latter
    pre-aggregate skewed customers' rows before the shuffle and emit only the keys updated by the
    micro-batch. The history bootstraps the state once, as an extra input to the first micro-batch.
    After that, the cost of a micro-batch depends on its own size, not on the size of the history.
    """

    @abstractmethod
    def _streams(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        """Return the job's derived streams, keyed by name."""

    @abstractmethod
    def _merge_streams(self, batch_id: int, **batches: DataFrame) -> None:
        """Merge one micro-batch from each stream returned by `_streams`."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the micro-batch exactly once, since evaluating it updates the state store.
        with Scratch() as scratch:
            stored_df = scratch.keep(batch_df, read_by=self.spark)
            batches = {
                c: stored_df.filter(isnotnull(c)).select(f"{c}.*")
                for c in stored_df.columns
            }
            self._merge_streams(batch_id, **batches)

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        streams = self._streams(stream_df).items()
        return union_by_name(
            *(df.select(struct("*").alias(name)) for name, df in streams)
        )

    def _settings(self) -> dict[str, str]:
        return large_state_settings(self.spark)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super()._writer(stream_df).outputMode("update")


class AggregateJob(MergeJob):
    """A job that runs one streaming aggregation by `key` and upserts the changed rows into a table.

    Keys are time windows, so the state and table grow with elapsed time rather than data volume.
    """

    key: str
    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = self._snapshot("totals", self.schema)

    @abstractmethod
    def aggregate(self, messages: DataFrame) -> DataFrame:
        """Aggregate a streaming or batch DataFrame of messages."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has(batch_id):
            # The state store only commits a replayed micro-batch if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._totals.upsert(batch_df, batch_id, self.key)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _settings(self) -> dict[str, str]:
        # Use few state partitions: each commits a file per trigger and receives only partial aggregates.
        return {"spark.sql.shuffle.partitions": str(_CALENDAR_STATE_PARTITIONS)}

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self.aggregate(stream_df)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super()._writer(stream_df).outputMode("update")
