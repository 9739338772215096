"""Per-customer streaming alerts. Both jobs require messages in arrival order."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillscope.defaults import AS_OF
from tillscope.functions.dates import days_until
from tillscope.functions.labels import CHURN_RISK, UNCLASSIFIED
from tillscope.functions.money import from_ticks
from tillscope.operators.centres import Centres
from tillscope.operators.orders import decode_orders, is_purchase
from tillscope.sinks.catalog import read_current_table
from tillscope.streaming.job import StatefulJob
from tillscope.streaming.running_totals import RunningTotalsJob
from tillscope.support.frames import union_by_name, with_column_evaluated_once
from tillscope.support.workspace import Scratch


class ChurnReturnAlerts(StatefulJob):
    """Appends one alert for each Churn Risk customer who buys again, with their `days_away`.

    Each micro-batch reads the current version of the catalog table `segments`. A customer triggers
    at most one alert, regardless of later model refits.
    """

    schema = (
        "customer_id bigint, message_id bigint, arrived_at timestamp_ntz, total_price double, "
        "days_away int"
    )

    def __init__(
        self, spark: SparkSession, folder: str, segments: str, history: DataFrame
    ):
        super().__init__(spark, folder)
        self._segments_table = segments
        last_purchases = history.groupBy("customer_id").agg(
            F.max("invoiced_at").alias("last_purchase")
        )
        self._history = self._opening(last_purchases)

    def _streams(self, stream: DataFrame) -> dict[str, DataFrame]:
        order = struct("arrived_at", "message_id", "total_price").alias("order")
        purchases = (
            decode_orders(stream).filter(is_purchase()).select("customer_id", order)
        )
        customers = (
            union_by_name(self._history.stream(), purchases)
            .groupBy("customer_id")
            .agg(
                F.max("last_purchase").alias("last_purchase"),
                count("order").alias("orders"),
            )
        )
        return {"purchases": purchases, "buyers": customers.filter("orders > 0")}

    def _merge_streams(
        self, step: int, purchases: DataFrame, buyers: DataFrame
    ) -> None:
        segments = read_current_table(purchases.sparkSession, self._segments_table)
        days_away = days_until(
            col("order.arrived_at").cast("date"), col("last_purchase")
        )
        alerts = (
            purchases.groupBy("customer_id")
            .agg(F.min("order").alias("order"))
            .join(
                segments.filter(col("segment_id") == CHURN_RISK),
                "customer_id",
                "left_semi",
            )
            .join(self._rows.read(before=step), "customer_id", "left_anti")
            .join(buyers, "customer_id")
            .select("customer_id", "order.*", days_away.alias("days_away"))
        )
        self._rows.append(alerts, step)


class SegmentMoves(RunningTotalsJob):
    """Rescores a customer on every purchase and appends each segment transition.

    After an order, recency is 0, and frequency and monetary are running totals. Subtracting the
    order gives the previous values, so each order is scored independently of earlier scores.
    """

    schema = (
        "message_id bigint, customer_id bigint, from_segment bigint, to_segment bigint, "
        "frequency bigint, monetary double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        centres: Centres,
        as_of: date = AS_OF,
    ):
        super().__init__(spark, folder, history)
        self._centres = centres
        self._as_of = as_of

    def _merge_orders(self, orders: DataFrame, step: int, scratch: Scratch) -> None:
        historical_recency = days_until(self._as_of, col("last_purchase"))
        purchases = orders.filter("ticks IS NOT NULL").withColumns(
            {
                "recency_before": when(
                    col("live_purchases") == 1, historical_recency
                ).otherwise(0),
                "monetary_before": from_ticks(col("all_ticks") - col("ticks")),
                "monetary": from_ticks(col("all_ticks")),
            }
        )
        previous_centre = self._centres.nearest(
            "recency_before", "frequency - invoices", "monetary_before"
        )
        is_new_customer = col("recency_before").isNull()
        transition = struct(
            when(is_new_customer, UNCLASSIFIED)
            .otherwise(previous_centre["segment_id"])
            .alias("from_segment"),
            self._centres.nearest("0", "frequency", "monetary")["segment_id"].alias(
                "to_segment"
            ),
        )
        transitions = with_column_evaluated_once(purchases, "move", transition).select(
            "message_id", "customer_id", "move.*", "frequency", "monetary"
        )
        self._rows.append(transitions.filter("from_segment != to_segment"), step)
