"""Access to the archive of delivered invoice files, which stores each line's raw bytes as a row.

Its columns are `file_name`, `line_no`, `delivered_at` and `raw_line`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, decode, floor, lit

from tillscope.defaults import INVOICE_ENCODING
from tillscope.functions.dates import epoch_micros
from tillscope.operators.joins import lookup_join
from tillscope.schemas import INVOICE_COLUMNS
from tillscope.sources.invoice_files import (
    PARTS_FOLDER,
    encode_folder_name,
    parse_csv_lines,
)
from tillscope.support import folders
from tillscope.support.workspace import materialize

LINES_PER_PART = 100_000


def restore_files(
    archive: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> list[str]:
    """Restore the archived files and return the delivery subfolders in chronological order.

    Large files are split into parts so that no single task writes one in full. A header is added to
    each part after the one with the original header, since readers skip every part's first line.
    """
    lines = archive.withColumn("part", floor(col("line_no") / lines_per_part))
    part_keys = ["file_name", "delivered_at", "part"]
    headers = (
        lines.filter(_is_non_blank())
        .groupBy(*part_keys)
        .agg(F.min("line_no").alias("first_no"))
        .withColumn(
            "header_no", F.min("first_no").over(Window.partitionBy("file_name"))
        )
        .filter(col("first_no") > col("header_no"))
        .select(
            *part_keys, lit(",".join(INVOICE_COLUMNS)).cast("binary").alias("raw_line")
        )
    )
    partition_cols = {
        "delivery": epoch_micros(col("delivered_at")),
        "part": col("part"),
        PARTS_FOLDER: encode_folder_name(col("file_name")),
    }
    (
        lines.unionByName(headers, allowMissingColumns=True)
        .repartition(*part_keys)
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, col("raw_line").cast("string"))
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    names = folders.entries(archive.sparkSession, folder)
    delivery_dirs = [name for name in names if name.startswith("delivery=")]
    return sorted(delivery_dirs, key=lambda name: int(name.partition("=")[2]))


def archived_lines(archive: DataFrame) -> DataFrame:
    """Parse the archived data lines into typed rows without restoring the files first."""
    non_blank_lines = archive.filter(_is_non_blank())
    headers = materialize(
        non_blank_lines.groupBy("file_name").agg(F.min("line_no").alias("header_no"))
    )
    data_lines = (
        lookup_join(non_blank_lines, headers, "file_name", "inner")
        .filter(col("line_no") > col("header_no"))
        .select("file_name", decode("raw_line", INVOICE_ENCODING).alias("text"))
    )
    return parse_csv_lines(data_lines).select("file_name", *INVOICE_COLUMNS)


def _is_non_blank() -> Column:
    """Return false for lines of only spaces and control characters, which the CSV reader skips."""
    return col("raw_line").cast("string").rlike(r"[^\x00-\x20]")
