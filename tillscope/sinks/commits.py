"""Idempotent Parquet writes that can be retried after a failure without duplicating or losing rows.

`foreachBatch` and scheduled merges have at-least-once semantics. Naming each write and skipping
names that are already committed makes them exactly-once.
"""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillscope.support import folders
from tillscope.support.frames import create_empty_dataframe


class CommitFolder:
    """Stores each named commit in its own subfolder. A commit is complete once its marker exists.

    Supports a single writer and any number of concurrent readers.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._markers = f"{folder}/_commits"
        self._schema = schema
        self._written: dict[str, tuple[folders.OwnedPath, ...]] = {}

    def names(self) -> list[str]:
        return folders.entries(self._spark, self._markers)

    def has(self, name: str) -> bool:
        return folders.exists(self._spark, f"{self._markers}/{name}")

    def location(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def write(self, name: str, df: DataFrame) -> None:
        """Commit the DataFrame under `name`, unless that commit already exists."""
        if self.has(name):
            return
        if folders.exists(self._spark, self.location(name)):
            # Move the output of an interrupted write to a hidden path that Parquet readers ignore.
            hidden_path = self.location(f"_unfinished_{uuid4().hex}")
            folders.move(self._spark, self.location(name), hidden_path)
        data_dir = folders.OwnedPath(self._spark, self.location(name))
        marker = folders.OwnedPath(self._spark, f"{self._markers}/{name}")
        df.write.parquet(data_dir.path)
        folders.create_marker(self._spark, marker.path)
        self._written[name] = (marker, data_dir)

    def read(self, names: Iterable[str]) -> DataFrame:
        paths = [self.location(name) for name in names]
        if not paths:
            return create_empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def discard(self, name: str) -> None:
        """Delete a commit if this instance wrote it. Commits from earlier runs are retained."""
        for path in self._written.pop(name, ()):
            path.remove()
