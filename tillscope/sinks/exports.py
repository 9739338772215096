"""Staged exports for consumers outside the catalog, replaced only after the write succeeds.

New data is staged next to the target folder, in `<folder>.versions`, and then moved into place. The
previous version is kept there too, so a failed write has no effect and a bad run can be rolled
back. File systems cannot swap two folders atomically. If the process dies between the two moves,
the folder is missing until the next run, which starts by restoring the previous version.
"""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillscope.support import folders

_UNPARTITIONED = "whole"


def export_json(df: DataFrame, folder: str, divide_by: str | None = None) -> DataFrame:
    """Overwrite the previous export with `df` as JSON Lines and return the data read back.

    `divide_by` is an optional partition column. To guard against mistyped paths, raises
    `FileExistsError` if the folder contains anything other than an export.
    """
    spark = df.sparkSession
    staging = _StagedFolder(df.sparkSession, folder)
    unexpected = [
        name
        for name in folders.entries(spark, folder)
        if not _is_export_entry(name, divide_by)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not a JSON export: it holds {unexpected[0]}"
        )
    writer = df.write.partitionBy(divide_by) if divide_by else df.write
    writer.json(staging.new, ignoreNullFields=False)
    staging.swap_in()
    return spark.read.schema(df.schema).json(folder).select(*df.columns)


def export_documents(
    spark: SparkSession, documents: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Replace several JSON exports, one per subfolder, in a single swap and read them back."""
    staging = _StagedFolder(spark, folder)
    if unexpected := set(folders.entries(spark, folder)) - documents.keys():
        raise FileExistsError(
            f"{folder} is not an export of these documents: it holds {unexpected}"
        )
    for name, df in documents.items():
        df.write.json(f"{staging.new}/{name}", ignoreNullFields=False)
    staging.swap_in()
    return {
        n: spark.read.json(f"{folder}/{n}", df.schema) for n, df in documents.items()
    }


def replace_partitions(
    df: DataFrame, folder: str, partition_col: str, values: Iterable
) -> DataFrame:
    """Overwrite the given partitions of a Parquet table with `df` and return the full table.

    `values` must be dates or numbers. Unlike dynamic partition overwrite, this clears a listed
    partition that has no rows in `df`. All other partitions are unchanged.
    """
    spark = df.sparkSession
    staging = _StagedFolder(df.sparkSession, folder)
    df.write.partitionBy(partition_col).parquet(staging.new)
    folders.create_folder(spark, folder)
    for partition in sorted({f"{partition_col}={value}" for value in values}):
        staging.swap_in(partition)
    return spark.read.schema(df.schema).parquet(folder).select(*df.columns)


class _StagedFolder:
    """Stages the next version of a folder, or of some of its partitions, at the path `new`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folders.qualify_path(spark, folder)
        self._home = f"{self._folder}.versions/{uuid4().hex}"
        self._outgoing = f"{self._folder}.versions/outgoing"
        self.new = f"{self._home}/new"
        for work_dir in (self._home, self._outgoing):
            folders.create_folder(spark, work_dir)
        for partition in folders.entries(spark, self._outgoing):
            self._settle(partition, finished=False)

    def swap_in(self, partition: str = _UNPARTITIONED) -> None:
        """Replace the target folder, or a single partition of it, with the staged data."""
        staged = self._part(self.new, partition)
        target = self._part(self._folder, partition)
        finished = False
        try:
            if folders.exists(self._spark, target):
                folders.move(self._spark, target, f"{self._outgoing}/{partition}")
            if folders.exists(self._spark, staged):
                folders.move(self._spark, staged, target)
            finished = True
        finally:
            self._settle(partition, finished)

    def _settle(self, partition: str, finished: bool) -> None:
        """Archive the old data, or restore it if an interrupted swap left the target missing."""
        backup = f"{self._outgoing}/{partition}"
        target = self._part(self._folder, partition)
        if folders.exists(self._spark, backup):
            if finished or folders.exists(self._spark, target):
                target = f"{self._home}/{'replaced' if finished else 'left_over'}_{partition}"
            folders.move(self._spark, backup, target)

    @staticmethod
    def _part(folder: str, partition: str) -> str:
        return folder if partition == _UNPARTITIONED else f"{folder}/{partition}"


def _is_export_entry(name: str, divide_by: str | None) -> bool:
    if name == "_SUCCESS":
        return True
    if divide_by:
        return name.startswith(f"{divide_by}=")
    return name.startswith("part-") and ".json" in name
