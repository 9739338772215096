"""Duplicate detection for redelivered invoice files."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by

from tillscope.operators.joins import lookup_join
from tillscope.sinks.tables import AppendTable
from tillscope.sources.invoice_files import part_number

_FILE_KEY = ["file_name", "file_part", "digest"]


class IngestedFiles:
    """Tracks a job's ingested files by name, part and content digest, regardless of path.

    A renamed copy counts as a new file, as does different content under an existing name.
    `counted` maps column names to line predicates, which are counted in the same pass as the digest.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        counted: Mapping[str, Column] | None = None,
    ):
        self._counted = counted or {}
        schema = (
            "file_name string, file_part string, digest decimal(30,0), file_path string"
        )
        schema += "".join(f", {name} bigint" for name in self._counted)
        self._files = AppendTable(spark, folder, schema)

    def mark_repeats(self, lines: DataFrame, line_hash: Column, step: int) -> DataFrame:
        """Record a step's new files and add `is_repeat` to flag lines from duplicate files."""
        counts = (
            count_if(predicate).alias(name) for name, predicate in self._counted.items()
        )
        first_copy_counts = (
            min_by(name, "file_path").alias(name) for name in self._counted
        )
        incoming_files = (
            lines.groupBy("file_name", "file_path")
            .agg(F.sum(line_hash.cast("decimal(20,0)")).alias("digest"), *counts)
            .withColumn("file_part", part_number(col("file_path")))
            .groupBy(*_FILE_KEY)
            .agg(F.min("file_path").alias("file_path"), *first_copy_counts)
        )
        self._files.append(
            incoming_files.join(self._files.read(before=step), _FILE_KEY, "left_anti"),
            step,
        )
        new_files = self._files.added_in(step).select(
            "file_path", lit(False).alias("is_repeat")
        )
        return lookup_join(lines, new_files, "file_path", "left").fillna(
            {"is_repeat": True}
        )

    def counts(self, step: int) -> DataFrame:
        """Return the `file_name` and line counts of each new file recorded in a step."""
        return self._files.added_in(step).select("file_name", *self._counted)
