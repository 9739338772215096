"""Kafka and file-based backends for the order log. Both read and write the same message schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)

from tillscope.functions.dates import instant_to_ntz
from tillscope.schemas import MESSAGE_SCHEMA
from tillscope.support import folders

# A message ID stores the Kafka offset in this many low bits and the partition in the high bits.
_OFFSET_BITS = 47
# `monotonically_increasing_id` uses this many low bits for the row number within a partition.
_ID_BLOCK_BITS = 33


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options`, such as security settings and credentials, are passed through to the connector.
    `starting_offsets` applies only to the first run; restarts resume from the checkpoint.
    """

    servers: str
    topic: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        # Messages are keyed by customer, so partitions can be heavily skewed.
        # `minPartitions` splits the offset ranges into evenly sized tasks.
        reader = spark.readStream.format("kafka")
        reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        return from_kafka_records(reader.options(**self.source_options()).load())

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained in the topic."""
        options = self.source_options() | {"startingOffsets": "earliest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Write `message_key` and `message_value` to the topic with at-least-once delivery."""
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.format("kafka").options(**self.sink_options()).save()


@dataclass(frozen=True)
class FolderLog:
    """A message log backed by a folder of Parquet files. `options` configure the file source."""

    folder: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return reader.options(**self.options).parquet(self.folder)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true")
        return reader.options(**self.options).parquet(self.folder)

    def publish(self, messages: DataFrame) -> None:
        """Append `message_key` and `message_value` with new IDs and the current timestamp.

        Concurrent publishers are safe: each reserves an ID range and writes to its own subfolder.
        """
        num_partitions = max(1, messages.rdd.getNumPartitions())
        first_block = self._reserve_id_blocks(messages.sparkSession, num_partitions)
        messages.coalesce(num_partitions).select(
            (monotonically_increasing_id() + (first_block << _ID_BLOCK_BITS)).alias(
                "message_id"
            ),
            instant_to_ntz(current_timestamp()).alias("arrived_at"),
            "message_key",
            "message_value",
        ).write.parquet(f"{self.folder}/published_{first_block}")

    def _reserve_id_blocks(self, spark: SparkSession, count: int) -> int:
        """Reserve consecutive ID blocks with a marker file. On conflict, retry a higher range."""
        marker_dir = f"{self.folder}/_id_blocks"

        def list_reservations() -> list[range]:
            return [
                range(*map(int, n.split("_")[:2]))
                for n in folders.entries(spark, marker_dir)
            ]

        while True:
            start = max((blocks.stop for blocks in list_reservations()), default=None)
            if start is None:
                start = self._first_free_block(spark)
            folders.create_marker(
                spark, f"{marker_dir}/{start}_{start + count}_{uuid4().hex}"
            )
            if (
                sum(
                    blocks.start < start + count and start < blocks.stop
                    for blocks in list_reservations()
                )
                == 1
            ):
                return start

    def _first_free_block(self, spark: SparkSession) -> int:
        """Return the first block above all existing IDs. Only the first publisher scans the log."""
        if not folders.entries(spark, self.folder):
            return 0
        max_id = self.read(spark).agg(F.max("message_id")).first()[0]
        return 0 if max_id is None else max(0, (max_id >> _ID_BLOCK_BITS) + 1)


MessageLog = KafkaLog | FolderLog


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, deriving `message_id` from the partition and offset."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        instant_to_ntz(col("timestamp")).alias("arrived_at"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
    )
