"""Parquet catalog tables that can be replaced during concurrent reads.

Each version is written to its own directory, and the table location is then updated to point to it.
Previous versions remain in storage, so running queries and streams are not interrupted.

Replacing a table created by another application requires `take_over`. That table is renamed to
`<name>_replaced_<suffix>` instead of being dropped, because dropping it could delete its files.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.support import folders

_BUCKET_COLUMN = "customer_id"
_OWNER_COMMENT = "Served by tillscope"


class TableWriteError(RuntimeError):
    """A table could not be replaced. Its previous contents remain available."""


@dataclass(frozen=True)
class StagedTable:
    """A fully written table version that is not visible to readers until it is published."""

    spark: SparkSession
    table: str
    location: str
    schema: StructType
    buckets: int | None = None
    take_over: bool = False

    @property
    def rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location)


def replace_table(
    rows: DataFrame, table: str, buckets: int | None = None, take_over: bool = False
) -> DataFrame:
    """Replace the contents of a catalog table and return the stored rows."""
    publish_staged_tables(stage_table(rows, table, buckets, take_over))
    return rows.sparkSession.table(table)


def stage_table(
    rows: DataFrame, table: str, buckets: int | None = None, take_over: bool = False
) -> StagedTable:
    """Write the next version of a table to a new directory under its database location.

    If `buckets` is set, the rows are bucketed by customer. Tables with the same bucket count can
    be joined without a shuffle, and a single-customer lookup reads only one file.
    """
    spark = rows.sparkSession
    database, _, name = table.rpartition(".")
    version = uuid4().hex
    with _wrap_write_errors(table):
        _get_table_comment(spark, table, take_over)
        db_uri = spark.catalog.getDatabase(
            database or spark.catalog.currentDatabase()
        ).locationUri
        location = f"{db_uri}/{name}.versions/{version}"
        if buckets:
            _write_buckets(rows, location, buckets, temporary_name=f"{table}_{version}")
        else:
            rows.write.parquet(location)
    return StagedTable(spark, table, location, rows.schema, buckets, take_over)


def publish_staged_tables(*versions: StagedTable) -> None:
    """Publish all staged versions. If one fails, roll back those already published."""
    pending_drops: list[Callable[[], None]] = []
    with ExitStack() as rollback:
        for version in versions:
            with _wrap_write_errors(version.table):
                _swap_in_version(version, rollback, pending_drops)
        rollback.pop_all()
    for drop in pending_drops:
        drop()


def publish_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    """Point a catalog table at fully written Parquet data."""
    publish_staged_tables(StagedTable(spark, table, location, schema))


def publish_view(spark: SparkSession, table: str, sql: str) -> None:
    """Create or replace a catalog view from a SQL query."""
    with _wrap_write_errors(table):
        _get_table_comment(spark, table, take_over=False)
        quoted_name = ".".join(
            "`" + part.replace("`", "``") + "`" for part in table.split(".")
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted_name} COMMENT '{_OWNER_COMMENT}' AS {sql}"
        )


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table, in case another session has replaced it since the last read."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _swap_in_version(
    version: StagedTable, rollback: ExitStack, pending_drops: list[Callable[[], None]]
) -> None:
    """Publish one version, registering rollback callbacks and any table drop to run on success."""
    spark = version.spark
    table = version.table
    buckets = version.buckets

    def run(statement: str, **args: str) -> None:
        spark.sql(statement, args={"table": table} | args)

    def set_location(folder: str) -> None:
        run("ALTER TABLE IDENTIFIER(:table) SET LOCATION :folder", folder=folder)
        spark.catalog.refreshTable(table)

    folder = folders.qualify_path(spark, version.location)
    comment = _OWNER_COMMENT + (f" in {buckets} buckets" if buckets else "")
    existing_comment = _get_table_comment(spark, table, version.take_over)
    new_schema = version.schema.simpleString()
    if (
        existing_comment == comment
        and spark.table(table).schema.simpleString() == new_schema
    ):
        previous_location = _location(spark, table)
        set_location(folder)
        rollback.callback(set_location, previous_location)
        return
    if existing_comment is not None:
        backup_table = f"{table}_replaced_{uuid4().hex[:8]}"
        _rename_table(spark, table, backup_table)
        rollback.callback(_rename_table, spark, backup_table, table)
        if existing_comment.startswith(_OWNER_COMMENT):
            pending_drops.append(
                lambda: run("DROP TABLE IDENTIFIER(:table)", table=backup_table)
            )
    bucket_clause = (
        f"CLUSTERED BY ({_BUCKET_COLUMN}) INTO {buckets:d} BUCKETS" if buckets else ""
    )
    run(
        f"CREATE TABLE IDENTIFIER(:table) ({version.schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') {bucket_clause} LOCATION :folder COMMENT :comment",
        folder=folder,
        comment=comment,
    )
    rollback.callback(run, "DROP TABLE IDENTIFIER(:table)")


def _rename_table(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table.

    Renaming a managed table moves its directory, so the directory must exist beforehand and any
    partitions must be repaired afterwards.
    """
    is_managed = spark.catalog.getTable(table).tableType == "MANAGED"
    if is_managed:
        folders.create_folder(spark, _location(spark, table))
    sql_args = {"old": table, "new": new_name}
    spark.sql("ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", args=sql_args)
    if is_managed and any(
        column.isPartition for column in spark.catalog.listColumns(new_name)
    ):
        spark.sql("REPAIR TABLE IDENTIFIER(:new) SYNC PARTITIONS", args=sql_args)


def _write_buckets(
    rows: DataFrame, location: str, buckets: int, temporary_name: str
) -> None:
    """Write bucketed Parquet files through a temporary external table.

    Spark supports bucketed writes only through the catalog. Dropping an external table keeps its
    files.
    """
    writer = rows.repartition(buckets, _BUCKET_COLUMN).write
    writer = writer.bucketBy(buckets, _BUCKET_COLUMN).sortBy(_BUCKET_COLUMN)
    writer.saveAsTable(temporary_name, "parquet", path=location)
    rows.sparkSession.sql(
        "DROP TABLE IDENTIFIER(:table)", args={"table": temporary_name}
    )


def _get_table_comment(spark: SparkSession, table: str, take_over: bool) -> str | None:
    """Return the comment recording a table's owner and bucketing, or None if the table is missing.

    Raises PermissionError if another application owns the table and `take_over` is not set.
    """
    if not spark.catalog.tableExists(table):
        return None
    comment = spark.catalog.getTable(table).description or ""
    if not take_over and not comment.startswith(_OWNER_COMMENT):
        raise PermissionError(
            "another program made it; take it over or choose another name"
        )
    return comment


def _location(spark: SparkSession, table: str) -> str:
    metadata = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table)", args={"table": table}
    ).collect()
    return [value for name, value, _ in metadata if name == "Location"][-1]


@contextmanager
def _wrap_write_errors(table: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        raise TableWriteError(f"could not replace table {table}: {error}") from error
