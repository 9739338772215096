"""Readers for invoice exports: ISO-8859-1 CSV files with a header and eight positional columns."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    greatest,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillscope.defaults import INVOICE_ENCODING
from tillscope.functions.text import parse_double, parse_integer
from tillscope.schemas import INVOICE_COLUMNS
from tillscope.support.frames import with_column_evaluated_once

# A large export may be split into parts, each with a header, in `part=<number>/parts_of=<label>`,
# where the label is the export's file name encoded by `encode_folder_name`.
PARTS_FOLDER = "parts_of"

_NUMBER_COLUMNS = [
    name for name, data_type in INVOICE_COLUMNS.items() if data_type != "string"
]
# Read cells as strings and cast them afterwards: Spark's built-in number parser would accept
# `1.5f` or `0x1p3` as a price, and raises an exception for every malformed cell.
_CELL_SCHEMA = ", ".join(f"{name} string" for name in INVOICE_COLUMNS)
# A line with more than `maxColumns` cells fails the whole job, so the limit is set very high.
_CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}
_FILE_OPTIONS = {
    "header": "true",
    "encoding": INVOICE_ENCODING,
    "recursiveFileLookup": "true",
}
# By default, the file source ignores files whose modification time is more than a week old.
_STREAM_OPTIONS = {"maxFileAge": "36500d"}
# The first character outside ISO-8859-1. As a delimiter it never matches, so lines are not split.
_NO_SEPARATOR = chr(0x100)


def read_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder into typed rows with `file_name`. Malformed cells become null."""
    return _read_typed_lines(spark.read, folder).drop("file_path")


def stream_invoice_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream invoices parsed as in `read_invoice_files`, reading each new `file_path` once."""
    return _read_typed_lines(
        spark.readStream.options(**_STREAM_OPTIONS | options), folder
    )


def _read_typed_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    raw_df = (
        reader.schema(_CELL_SCHEMA).options(**_FILE_OPTIONS, **_CSV_OPTIONS).csv(folder)
    )
    numeric_struct = struct(
        *(_parse_numeric_cell(name, col(name)).alias(name) for name in _NUMBER_COLUMNS)
    )
    return (
        with_column_evaluated_once(
            raw_df.select("*", *_source_file_columns()), "numbers", numeric_struct
        )
        .withColumns({name: col("numbers")[name] for name in _NUMBER_COLUMNS})
        .select("file_name", *INVOICE_COLUMNS, "file_path")
    )


def stream_raw_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the raw `text` of each data line, with its `file_name` and `file_path`.

    Each file also emits one marker row with null `text`, so files without data lines still appear.
    """
    options = _STREAM_OPTIONS | options
    lines = (
        spark.readStream.schema("text string")
        .options(**options, **_FILE_OPTIONS, sep=_NO_SEPARATOR, quote="")
        .csv(folder)
        .select(*_source_file_columns(), "text")
    )
    file_markers = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(**options, recursiveFileLookup="true")
        .load(folder)
        .select(*_source_file_columns())
    )
    return lines.unionByName(file_markers, allowMissingColumns=True)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Parse the CSV in `text` into typed columns, adding `has_wrong_width` and `has_bad_number`."""
    # All cells are read as strings, so a corrupt record can only mean a wrong column count.
    options = {**_CSV_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    parsed_df = with_column_evaluated_once(
        lines, "cells", from_csv("text", f"{_CELL_SCHEMA}, fault string", options)
    )
    cells = col("cells")
    parse_failures = (
        cells[name].isNotNull() & col(name).isNull() for name in _NUMBER_COLUMNS
    )
    return (
        parsed_df.withColumns(
            {name: _parse_numeric_cell(name, cells[name]) for name in INVOICE_COLUMNS}
        )
        .withColumn("has_wrong_width", cells["fault"].isNotNull())
        .withColumn("has_bad_number", greatest(*parse_failures))
        .drop("cells")
    )


def _parse_numeric_cell(name: str, cell: Column) -> Column:
    data_type = INVOICE_COLUMNS[name]
    if data_type == "string":
        return cell
    return (
        parse_double(cell) if data_type == "double" else parse_integer(cell, data_type)
    )


def encode_folder_name(file_name: Column) -> Column:
    """Make a file name safe for any storage: URL-encode it, replace `%` with `~`, append `.d`."""
    encoded = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(replace(encoded, lit("%"), lit("~")), lit(".d"))


def part_number(path: Column) -> Column:
    """Extract the part number from `path` as a string, which is empty for a single-file export."""
    return regexp_extract(path, f"/part=([^/]*)/{PARTS_FOLDER}=", 1)


def _source_file_columns() -> list[Column]:
    return [
        _file_name().alias("file_name"),
        col("_metadata.file_path").alias("file_path"),
    ]


def _file_name() -> Column:
    """Return the original file name of a row's export, whether single-file or multipart."""
    path = col("_metadata.file_path")
    prefix = f"/{PARTS_FOLDER}="
    encoded_name = substring_index(substring_index(path, prefix, -1), ".d/", 1)
    multipart_name = url_decode(replace(encoded_name, lit("~"), lit("%")))
    single_file_name = url_decode(
        replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    )
    return when(path.contains(prefix), multipart_name).otherwise(single_file_name)
