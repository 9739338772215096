"""Enrichment of each live order with its customer's running totals."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from tillscope.functions.money import line_ticks
from tillscope.operators.ordered import SortedBlocks, running_max, running_sum
from tillscope.operators.orders import decode_orders, is_purchase
from tillscope.operators.rfm import customer_totals
from tillscope.streaming.job import StatefulJob
from tillscope.support.frames import (
    repartition_for_exchange_reuse,
    union_by_name,
    with_column_evaluated_once,
)
from tillscope.support.workspace import Scratch

_INVOICE_KEY = ["customer_id", "invoice_no"]
_MESSAGES_PER_CHUNK = 50_000
_TRACK_STATE_ROWS_CONFIG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
)


class RunningTotalsJob(StatefulJob):
    """Base class for jobs that process orders with running totals. Requires messages in arrival order.

    The state store holds the live invoice numbers and each customer's totals, initialised from the
    clean lines in `history`. Subtracting a micro-batch's totals gives the totals prior to it. Running
    totals continue from those, with skewed customers such as resellers split across many tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder)
        self._history = self._opening(customer_totals(history).drop("line_count"))

    @abstractmethod
    def _merge_orders(self, orders: DataFrame, batch_id: int, scratch: Scratch) -> None:
        """Merge orders with `message_id`, `arrived_at`, `customer_id` and `total_price`.

        A purchase also has its amount in `ticks`, and 1 in `invoices` if it is the first of a live
        invoice. `frequency`, `all_ticks` and `live_purchases` are the customer's running totals up to
        and including each order. The `_facts` columns are as of the end of the micro-batch.
        """

    def _facts(self) -> dict[str, Column]:
        """Return per-customer aggregates over historical `last_purchase` or purchases' `live_day`."""
        return {"last_purchase": F.max("last_purchase")}

    def _settings(self) -> dict[str, str]:
        # Tracking the state row count for progress metrics adds a lookup to every write.
        track_state_rows = (
            self.spark.conf.get(_TRACK_STATE_ROWS_CONFIG_KEY, None) or "false"
        )
        return super()._settings() | {_TRACK_STATE_ROWS_CONFIG_KEY: track_state_rows}

    def _streams(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        orders = decode_orders(stream_df).select(
            "message_id",
            "arrived_at",
            "customer_id",
            "total_price",
            when(is_purchase(), col("invoice_no")).alias("invoice_no"),
            when(is_purchase(), line_ticks()).alias("ticks"),
            when(is_purchase(), col("arrived_at").cast("date")).alias("live_day"),
        )
        # Co-locate a customer's orders for partial aggregation; salt by message ID chunk to limit skew.
        chunk_id = floor(col("message_id") / _MESSAGES_PER_CHUNK)
        orders = repartition_for_exchange_reuse(orders, "customer_id", chunk_id)
        new_invoices = orders.select(*_INVOICE_KEY).dropna().dropDuplicates()
        deltas = union_by_name(
            self._history.stream().withColumnRenamed("frequency", "invoices"),
            orders,
            new_invoices.withColumn("invoices", lit(1)),
        )
        totals = deltas.groupBy("customer_id").agg(
            _sums().alias("after"),
            count("message_id").alias("orders"),
            *(agg_expr.alias(name) for name, agg_expr in self._facts().items()),
        )
        return {
            "orders": orders,
            "opened": new_invoices,
            "totals": totals.filter("orders > 0"),
        }

    def _merge_streams(
        self, batch_id: int, orders: DataFrame, opened: DataFrame, totals: DataFrame
    ) -> None:
        first_id = min_by("message_id", struct("arrived_at", "message_id")).alias(
            "message_id"
        )
        first_orders = (
            orders.groupBy(*_INVOICE_KEY)
            .agg(first_id)
            .join(opened, _INVOICE_KEY, "left_semi")
        )
        first_orders = first_orders.select("message_id", lit(1).alias("invoices"))
        flagged_orders = orders.join(first_orders, "message_id", "left")
        batch_totals = union_by_name(orders, opened.withColumn("invoices", lit(1)))
        batch_totals = batch_totals.groupBy("customer_id").agg(_sums().alias("own"))
        prior_totals = totals.join(batch_totals, "customer_id").selectExpr(
            "customer_id",
            "after.invoices - own.invoices AS invoices",
            "after.purchases - own.purchases AS purchases",
            "after.exact - own.exact AS exact",
            "nanvl(after.vast - own.vast, 0) AS vast",
            *self._facts(),
        )
        # Prior totals have a null arrival time, so they sort before the micro-batch's orders.
        events = union_by_name(
            flagged_orders.withColumns(_build_additive_measures()), prior_totals
        )
        events = events.drop("invoice_no", "live_day")
        with Scratch() as scratch:
            blocks = SortedBlocks(
                events, ["customer_id"], ["arrived_at", "message_id"], scratch
            )
            running_totals = blocks.scan(
                frequency=running_sum("invoices"),
                all_exact=running_sum("exact"),
                all_vast=running_sum("vast"),
                live_purchases=running_sum("purchases"),
                **{f"known_{name}": running_max(name) for name in self._facts()},
            )
            fact_columns = {name: col(f"known_{name}") for name in self._facts()}
            enriched_df = running_totals.filter("message_id IS NOT NULL").withColumns(
                fact_columns
            )
            all_ticks = expr("double(all_exact) + all_vast")
            self._merge_orders(
                with_column_evaluated_once(enriched_df, "all_ticks", all_ticks),
                batch_id,
                scratch,
            )


def _build_additive_measures() -> dict[str, Column]:
    """Return a row's contribution to the totals, as measures that add and subtract in any order.

    Ticks are cast to decimal, and the few values that overflow it are summed separately. In a single
    double, a very large order would erase earlier amounts through loss of precision.
    """
    decimal_ticks = col("ticks").try_cast("decimal(26,6)")
    measures = {
        "invoices": col("invoices"),
        "purchases": isnotnull("live_day").cast("int"),
        "exact": decimal_ticks,
        "vast": when(decimal_ticks.isNull(), col("ticks")),
    }
    return {name: zeroifnull(measure) for name, measure in measures.items()}


def _sums() -> Column:
    return struct(
        *(
            F.sum(measure).alias(name)
            for name, measure in _build_additive_measures().items()
        )
    )
