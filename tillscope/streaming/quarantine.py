"""Streaming ingestion of invoice files, with every data line either accepted or quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, xxhash64

from tillscope.defaults import INVOICE_DATE_PATTERN
from tillscope.operators.cleaning import is_clean
from tillscope.schemas import INVOICE_COLUMNS, INVOICE_LINE_SCHEMA
from tillscope.sources.invoice_files import parse_csv_lines
from tillscope.streaming.deliveries import IngestedFiles
from tillscope.streaming.job import MergeJob
from tillscope.support.workspace import cached

OUTCOMES = ("wrong_width", "bad_number", "not_clean", "accepted")


class InvoiceIngestionJob(MergeJob):
    """Appends clean lines from `stream_raw_lines` to `accepted` and the rest to `quarantine`.

    Redelivered files are skipped; see `IngestedFiles`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, date_pattern: str = INVOICE_DATE_PATTERN
    ):
        super().__init__(spark, folder)
        self._date_pattern = date_pattern
        outcome_conditions = {name: col("outcome") == name for name in OUTCOMES}
        self._files = IngestedFiles(
            spark, f"{folder}/files", counted=outcome_conditions
        )
        self._accepted = self._output(
            "accepted", f"file_name string, {INVOICE_LINE_SCHEMA}"
        )
        self._refused = self._output(
            "quarantine", "file_name string, text string, outcome string"
        )
        self._counts = self._output(
            "counts", "file_name string, outcome string, count bigint"
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        outcome = (
            when(col("text").isNull(), None)
            .when(col("has_wrong_width"), "wrong_width")
            .when(col("has_bad_number"), "bad_number")
            .when(is_clean(self._date_pattern), "accepted")
            .otherwise("not_clean")
        )
        return (
            parse_csv_lines(stream_df)
            .select(*stream_df.columns, *INVOICE_COLUMNS, outcome.alias("outcome"))
            .withColumn("text", when(col("outcome") != "accepted", col("text")))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = col("outcome") == "accepted"
        # A file's marker row may arrive in a different micro-batch from its lines, so hash it to 0.
        line_hash = when(isnull("outcome"), 0).otherwise(
            xxhash64("text", *INVOICE_COLUMNS)
        )
        with cached(batch_df):
            lines = self._files.mark_repeats(batch_df, line_hash, batch_id).filter(
                "NOT is_repeat"
            )
            accepted_df = lines.filter(is_accepted)
            rejected_df = lines.filter(~is_accepted)
            self._accepted.append(
                accepted_df.select("file_name", *INVOICE_COLUMNS), batch_id
            )
            self._refused.append(
                rejected_df.select("file_name", "text", "outcome"), batch_id
            )
        counts = self._files.counts(batch_id).unpivot(
            "file_name", OUTCOMES, "outcome", "count"
        )
        self._counts.append(counts, batch_id)

    def accepted(self) -> DataFrame:
        return self._accepted.read()

    def quarantine(self) -> DataFrame:
        return self._refused.read()

    def result(self) -> DataFrame:
        """Return the number of data lines per file, in total and by outcome."""
        outcome = col("outcome")
        conditions = {
            "data_lines": outcome.isNotNull(),
            **{name: outcome == name for name in OUTCOMES},
        }
        count_exprs = (
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
        return self._counts.read().groupBy("file_name").agg(*count_exprs)
