"""Tables that a job updates in numbered steps, such as micro-batches.

Steps are idempotent. A job reads its own tables as they were `before` the current step, so a step
that fails between two table writes computes the same rows on retry.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillscope.sinks.catalog import publish_table, publish_view
from tillscope.sinks.commits import CommitFolder
from tillscope.support import folders

# The step in which a job stores its initial state. Micro-batch IDs start at 0.
INITIAL_STEP = -1

_STEP_COLUMN = "step"
# Retain old snapshots for this many steps, since active readers may still be using them.
_GRACE_STEPS = 16


class AppendTable:
    """An append-only output table, stored as plain Parquet in `folder`, partitioned by `step`."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self.folder = folders.qualify_path(spark, folder)
        self._schema = schema
        self._commits = CommitFolder(spark, folder, schema)
        folders.create_folder(spark, folder)

    def append(self, df: DataFrame, step: int) -> None:
        self._commits.write(f"{_STEP_COLUMN}={step}", df)

    def added_in(self, *steps: int) -> DataFrame:
        return self._commits.read(f"{_STEP_COLUMN}={step}" for step in steps)

    def read(self, before: int | None = None) -> DataFrame:
        df = self._spark.read.schema(f"{self._schema}, {_STEP_COLUMN} bigint").parquet(
            self.folder
        )
        return (df if before is None else df.filter(col(_STEP_COLUMN) < before)).drop(
            _STEP_COLUMN
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. The first micro-batch contains all existing rows."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self.folder)

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query in which the `{rows}` placeholder refers to this table."""
        return self._spark.sql(sql, rows=self.read())

    def serve(self, table_name: str, sql: str | None = None) -> None:
        """Register the data as an external table, or as a view if `sql` is given (see `query`)."""
        if sql:
            location = self.folder.replace("`", "``")
            publish_view(
                self._spark, table_name, sql.format(rows=f"parquet.`{location}`")
            )
        else:
            publish_table(
                self._spark, table_name, self.folder, StructType.fromDDL(self._schema)
            )


class SnapshotTable:
    """A small table, such as hourly totals, written as a full snapshot at each step."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._schema = schema
        self._commits = CommitFolder(spark, folder, schema)

    def has(self, step: int) -> bool:
        return self._commits.has(str(step))

    def read(self, before: int | None = None) -> DataFrame:
        steps = [step for step in self._steps() if before is None or step < before]
        return self._commits.read(map(str, steps[-1:]))

    def replace(self, df: DataFrame, step: int) -> None:
        """Replace the table's contents with `df`."""
        self._commits.write(str(step), df)
        for expired_step in self._steps()[:-_GRACE_STEPS]:
            self._commits.discard(str(expired_step))

    def upsert(self, df: DataFrame, step: int, key: str) -> None:
        """Upsert `df`, replacing all existing rows with a matching `key` and keeping the rest."""
        existing_df = self.read(before=step).withColumn(_STEP_COLUMN, lit(step - 1))
        combined_df = existing_df.unionByName(df.withColumn(_STEP_COLUMN, lit(step)))
        is_latest = col(_STEP_COLUMN) == F.max(_STEP_COLUMN).over(
            Window.partitionBy(key)
        )
        latest_df = combined_df.withColumn("is_newest", is_latest).filter("is_newest")
        self.replace(latest_df.drop("is_newest", _STEP_COLUMN), step)

    def serve(self, table_name: str) -> None:
        """Point a catalog table at the latest snapshot."""
        latest_path = self._commits.location(str(self._steps()[-1]))
        publish_table(
            self._spark, table_name, latest_path, StructType.fromDDL(self._schema)
        )

    def _steps(self) -> list[int]:
        return sorted(map(int, self._commits.names()))
