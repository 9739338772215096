"""Nightly segment refits on historical and live orders, used to tag the next day's orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillscope.defaults import FEATURES
from tillscope.ml.clusterings import refit_from_centres
from tillscope.operators import rfm
from tillscope.operators.centres import Centres
from tillscope.operators.joins import lookup_join
from tillscope.operators.orders import decode_orders, orders_as_lines
from tillscope.schemas import ORDER_SCHEMA
from tillscope.sinks.catalog import StagedTable, publish_staged_tables
from tillscope.sinks.commits import CommitFolder
from tillscope.streaming.job import OutputJob
from tillscope.support.frames import collect_distinct_values
from tillscope.support.workspace import Scratch

_RFM_SCHEMA = "recency int, frequency bigint, monetary double"


class NightlyRefitJob(OutputJob):
    """Stores every live order, refits the segments at the start of each day and tags its orders.

    The first message of a day triggers a batch refit over `history` and all orders that arrived
    before that day, so messages must be in arrival order. Each refit warm-starts from the previous
    centres, which keeps segment IDs stable, and replaces both catalog tables. Refits are stored by
    date and never rerun. Orders from customers missing from the refit are not tagged.
    """

    schema = (
        "message_id bigint, customer_id bigint, total_price double, refit_date date, "
        f"{_RFM_SCHEMA}, segment_id bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        start: Centres,
        values_table: str,
        segments_table: str,
    ):
        super().__init__(spark, folder)
        self._start = start
        self._served_columns = {values_table: FEATURES, segments_table: ("segment_id",)}
        self._history = self._opening(rfm.invoice_totals_by_part(history, lit(0)))
        self._orders = self._output(
            "orders",
            f"message_id bigint, arrived_at timestamp_ntz, {ORDER_SCHEMA}, total_price double, "
            "ordered_at timestamp_ntz",
        )
        self._customers = CommitFolder(
            spark,
            f"{folder}/customers",
            f"customer_id bigint, refit_date date, {_RFM_SCHEMA}, segment_id bigint",
        )
        features_ddl = ", ".join(f"{feature} double" for feature in FEATURES)
        self._centres = CommitFolder(
            spark, f"{folder}/centres", f"segment_id bigint, {features_ddl}"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        refit_date = col("arrived_at").cast("date").alias("refit_date")
        days = collect_distinct_values(batch_df, refit_date, "days in a micro-batch")
        self._orders.append(decode_orders(batch_df), batch_id)
        for day in days:
            if not self._centres.has(str(day)):
                self._refit(day)
        orders = self._orders.added_in(batch_id)
        orders = orders.select("message_id", "customer_id", "total_price", refit_date)
        assignments = self._customers.read(map(str, days))
        self._rows.append(
            lookup_join(orders, assignments, "customer_id", "inner", ["refit_date"]),
            batch_id,
        )

    def orders(self) -> DataFrame:
        """Return all live orders received so far, including untagged ones."""
        return self._orders.read()

    def _refit(self, day: date) -> None:
        """Run the batch refit for `day`. The centres are written last and act as its commit marker."""
        with Scratch() as scratch:
            rfm_df = scratch.keep(self._values_at_start_of(day))
            centres, assignments = refit_from_centres(rfm_df, self._centres_before(day))
            self._customers.write(
                str(day), assignments.withColumn("refit_date", lit(day))
            )
        latest_commit = self._customers.names()[-1]
        location = self._customers.location(latest_commit)
        stored_df = self._customers.read([latest_commit])
        publish_staged_tables(
            *(
                StagedTable(
                    self.spark,
                    table_name,
                    location,
                    stored_df.select("customer_id", *columns).schema,
                )
                for table_name, columns in self._served_columns.items()
            )
        )
        self._centres.write(str(day), centres)

    def _values_at_start_of(self, day: date) -> DataFrame:
        prior_orders = self.orders().filter(col("arrived_at").cast("date") < day)
        live_invoices = rfm.invoice_totals_by_part(
            orders_as_lines(prior_orders), lit(0)
        )
        invoices = self._history.read().unionByName(live_invoices)
        totals = invoices.groupBy("customer_id").agg(
            F.max("last_purchase").alias("last_purchase"),
            count_distinct("invoice_no").alias("frequency"),
            F.sum("ticks").alias("ticks"),
        )
        return totals.select("customer_id", *rfm.rfm_columns(day))

    def _centres_before(self, day: date) -> Centres:
        prior_commits = [name for name in self._centres.names() if name < str(day)]
        rows = sorted(self._centres.read(prior_commits[-1:]).collect())
        return self._start.moved_to([row[1:] for row in rows]) if rows else self._start
