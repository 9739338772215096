"""Working directories on shared cluster storage, and helpers for reusing intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillscope.support import folders

_CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillscope-"))
    return sc.getCheckpointDir()


class Workspace:
    """A unique output directory for one job run, with a database created in it on demand."""

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._name = f"{job_name}_{uuid4().hex[:12]}"
        self.folder = folders.qualify_path(
            spark, f"{get_checkpoint_folder(spark)}/tillscope/{self._name}"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        """Return a qualified table name in this run's database, creating the database if needed."""
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={"name": self._name, "folder": self.path("tables")},
        )
        return f"{self._name}.{name}"


class Scratch:
    """Intermediate tables on shared storage that truncate lineage and survive executor loss.

    They are deleted when the application exits, or on context exit if used as a context manager.
    """

    def __init__(self) -> None:
        self._folder: folders.OwnedPath | None = None

    def keep(
        self,
        rows: DataFrame,
        divide_by: str | None = None,
        read_by: SparkSession | None = None,
    ) -> DataFrame:
        """Materialize `rows` as Parquet and read it back, giving the planner size statistics.

        `divide_by` is the partition column, so filters on it benefit from partition pruning.
        `read_by` reads the result in another session, e.g. to move it out of a streaming query's
        session, where adaptive query execution is disabled.
        """
        spark = rows.sparkSession
        if self._folder is None:
            path = f"{get_checkpoint_folder(spark)}/tillscope/scratch_{uuid4().hex}"
            self._folder = folders.OwnedPath(spark, path)
            self._folder.create_temporary_folder()
        table_path = f"{self._folder.path}/{uuid4().hex}"
        rows.write.parquet(table_path, partitionBy=divide_by)
        return (read_by or spark).read.schema(rows.schema).parquet(table_path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        if self._folder is not None:
            self._folder.remove()


def materialize(rows: DataFrame, divide_by: str | None = None) -> DataFrame:
    """Write `rows` to scratch storage for reuse by several downstream steps or a lazy caller."""
    return Scratch().keep(rows, divide_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed from lineage."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
