"""Incremental updates to customer RFM values from new lines, without rescanning the history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, xxhash64

from tillscope.defaults import AS_OF, INVOICE_DATE_PATTERN
from tillscope.functions.money import TICKS_PER_UNIT
from tillscope.operators import rfm
from tillscope.operators.cleaning import clean_lines
from tillscope.operators.orders import decode_orders, orders_as_lines
from tillscope.sinks.tables import INITIAL_STEP
from tillscope.streaming.deliveries import IngestedFiles
from tillscope.streaming.job import StatefulJob
from tillscope.support.frames import repartition_for_exchange_reuse

_INVOICE_KEY = ["customer_id", "invoice_no"]
_LINE_COLUMNS = [*_INVOICE_KEY, "invoiced_at", "quantity", "unit_price"]
_INITIAL_PART_ID = -(2**31)


class LedgerJob(StatefulJob):
    """Initialises customer totals from the clean lines in `history`, then appends deltas.

    Frequency is not additive, since an invoice may span several micro-batches. The state store
    therefore tracks a line count for every invoice, including historical ones.
    `line_count` in the output counts only the lines received after the initial load.
    """

    schema = (
        "customer_id bigint, part int, last_purchase date, frequency bigint, ticks double, "
        "line_count bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = self._opening(
            rfm.invoice_totals_by_part(history, lit(_INITIAL_PART_ID))
        )
        frequency = isnotnull("invoice_no").cast("bigint")
        invoices = self._history.read().withColumn("frequency", frequency)
        totals = invoices.groupBy("customer_id", "part").agg(*rfm.combined_totals())
        self._rows.append(
            totals.withColumn("line_count", lit(0).cast("bigint")), INITIAL_STEP
        )

    def _live_invoices(self, lines: DataFrame) -> DataFrame:
        """Return a stream of invoices absent from the history, with a running `lines_so_far` count."""
        history_keys = self._history.stream().select(
            *_INVOICE_KEY, lit(True).alias("in_history")
        )
        return (
            history_keys.union(lines.select(*_INVOICE_KEY, lit(False)))
            .filter(col("invoice_no").isNotNull())
            .groupBy(*_INVOICE_KEY)
            .agg(
                count("*").alias("lines_so_far"),
                bool_or("in_history").alias("in_history"),
            )
            .filter("NOT in_history")
        )

    @staticmethod
    def _changes(lines: DataFrame, live_invoices: DataFrame, part: Column) -> DataFrame:
        """Aggregate by customer and `part`. An invoice is new if this batch has all its lines so far."""
        batch_line_count = F.sum("line_count").over(Window.partitionBy(*_INVOICE_KEY))
        invoices = rfm.invoice_totals_by_part(lines, part).join(
            live_invoices, _INVOICE_KEY, "left"
        )
        return rfm.customer_totals_by_part(
            invoices, col("lines_so_far").eqNullSafe(batch_line_count)
        )


def _build_customer_values_sql(as_of: date | None, *extra_columns: str) -> str:
    as_of_sql = f"DATE '{as_of}'" if as_of else "current_date()"
    columns = (
        f"datediff({as_of_sql}, max(last_purchase)) AS recency",
        "sum(frequency) AS frequency",
        f"sum(ticks) / {TICKS_PER_UNIT} AS monetary",
        *extra_columns,
    )
    return (
        f"SELECT customer_id, {', '.join(columns)} FROM {{rows}} GROUP BY customer_id"
    )


class InvoiceFileMergeJob(LedgerJob):
    """Merges each new file from `stream_invoice_files` into the customer RFM values.

    Redelivered files are skipped; see `IngestedFiles`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        as_of: date = AS_OF,
        date_pattern: str = INVOICE_DATE_PATTERN,
    ):
        super().__init__(spark, folder, history)
        self._result_sql = _build_customer_values_sql(as_of)
        self._date_pattern = date_pattern
        self._files = IngestedFiles(spark, f"{folder}/files")

    def _streams(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        clean_df = clean_lines(stream_df, self._date_pattern)
        lines = clean_df.select(*_LINE_COLUMNS, "file_name", "file_path")
        # Co-locate an invoice's lines for partial aggregation; file and time split up skewed invoices.
        lines = repartition_for_exchange_reuse(
            lines, *_INVOICE_KEY, "invoiced_at", "file_path"
        )
        return {"lines": lines, "invoices": self._live_invoices(lines)}

    def _merge_streams(
        self, batch_id: int, lines: DataFrame, invoices: DataFrame
    ) -> None:
        flagged_lines = self._files.mark_repeats(
            lines, xxhash64(*_LINE_COLUMNS), batch_id
        )
        deltas = self._changes(
            flagged_lines, invoices, part=col("is_repeat").cast("int")
        )
        self._rows.append(deltas.filter("part = 0"), batch_id)


class LiveCustomerValuesJob(LedgerJob):
    """Merges live purchases into the customer RFM values and counts them as `live_orders`.

    Recency is relative to `as_of`, which defaults to the date on which the result is read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        as_of: date | None = None,
    ):
        super().__init__(spark, folder, history)
        self._result_sql = _build_customer_values_sql(
            as_of, "sum(line_count) AS live_orders"
        )

    def _streams(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        lines = orders_as_lines(decode_orders(stream_df)).select(*_LINE_COLUMNS)
        return {"lines": lines, "invoices": self._live_invoices(lines)}

    def _merge_streams(
        self, batch_id: int, lines: DataFrame, invoices: DataFrame
    ) -> None:
        self._rows.append(self._changes(lines, invoices, part=lit(0)), batch_id)
