"""Incremental updates to segment centres from the order stream between full refits.

Both jobs require messages in arrival order.
"""

from datetime import date, timedelta
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    call_function,
    col,
    collect_set,
    datediff,
    desc,
    greatest,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_date,
    when,
)

from tillscope.defaults import FEATURES
from tillscope.functions.dates import epoch_micros, instant_to_ntz
from tillscope.functions.labels import UNCLASSIFIED, segment_name
from tillscope.functions.money import from_ticks
from tillscope.ml import online
from tillscope.operators.centres import Centres, with_segment
from tillscope.operators.joins import lookup_join
from tillscope.operators.orders import decode_orders, orders_as_lines
from tillscope.operators.rfm import combined_totals, rfm_columns
from tillscope.sinks.catalog import replace_table
from tillscope.streaming.ledger import LedgerJob
from tillscope.streaming.running_totals import RunningTotalsJob
from tillscope.support.frames import collect_distinct_values, create_small_dataframe
from tillscope.support.workspace import Scratch


class DailyKMeansJob(LedgerJob):
    """Runs one k-means iteration per day over all customers' current RFM values.

    The iteration runs when a message from a later day closes the day, and its centres are persisted.
    Provisional centres for the open day are computed only when the result is requested.
    """

    centres_schema = (
        "refresh_date date, segment_id bigint, customers bigint, "
        + ", ".join(f"{feature} double" for feature in FEATURES)
    )

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, start: Centres
    ):
        super().__init__(spark, folder, history)
        self._start = start
        self._closed_days = self._output("centres", self.centres_schema)
        # Stores the open day and its initial centres.
        self._open_day = self._snapshot("open_day", self.centres_schema)

    def _streams(self, stream_df: DataFrame) -> dict[str, DataFrame]:
        day = col("arrived_at").cast("date").alias("day")
        lines = orders_as_lines(decode_orders(stream_df)).select(
            "customer_id", "invoice_no", "invoiced_at", "quantity", "unit_price", day
        )
        return {
            "lines": lines,
            "invoices": self._live_invoices(lines),
            "days": stream_df.select(day),
        }

    def _merge_streams(
        self, batch_id: int, lines: DataFrame, invoices: DataFrame, days: DataFrame
    ) -> None:
        self._rows.append(
            self._changes(lines, invoices, part=unix_date("day")), batch_id
        )
        open_day, centres = self._read_open_day(before=batch_id)
        days = collect_distinct_values(days, "day", "days in a micro-batch")
        later_days = [day for day in days if open_day is None or day > open_day]
        if not later_days:
            return
        closed_rows = []
        for day in filter(None, [open_day, *later_days[:-1]]):
            centres, centre_rows = self._refreshed(centres, day)
            closed_rows += centre_rows
        self._closed_days.append(self._frame(closed_rows), batch_id)
        open_rows = [
            (later_days[-1], i, 0, *coords)
            for i, coords in zip(centres.ids, centres.places)
        ]
        self._open_day.replace(self._frame(open_rows), batch_id)

    def catch_up(self, stream_df: DataFrame) -> Self:
        super().catch_up(stream_df)
        if self._table:
            replace_table(self.result(), self._table)
        return self

    def result(self) -> DataFrame:
        open_day, centres = self._read_open_day()
        provisional_rows = self._refreshed(centres, open_day)[1] if open_day else []
        return self._closed_days.read().union(self._frame(provisional_rows))

    def _serve(self, table_name: str, batch_id: int) -> None:
        self._closed_days.serve(table_name)

    def _frame(self, rows: list[tuple]) -> DataFrame:
        return create_small_dataframe(self.spark, rows, self.centres_schema)

    def _read_open_day(self, before: int | None = None) -> tuple[date | None, Centres]:
        rows = sorted(self._open_day.read(before).collect())
        if not rows:
            return None, self._start
        coords = np.array([[row[feature] for feature in FEATURES] for row in rows])
        return rows[0].refresh_date, self._start.moved_to(coords)

    def _refreshed(self, centres: Centres, day: date) -> tuple[Centres, list[tuple]]:
        """Run the k-means iteration for `day` and return the new centres and their output rows."""
        deltas = self._rows.read().filter(col("part") <= unix_date(lit(day)))
        rfm_df = (
            deltas.groupBy("customer_id")
            .agg(*combined_totals())
            .select(rfm_columns(day))
        )
        sizes, means = centres.member_means(with_segment(rfm_df, centres))
        return centres.moved_to(means), [
            (day, *row) for row in zip(centres.ids, sizes, *means.T)
        ]


class OnlineKMeansJob(RunningTotalsJob):
    """Tags each order with a segment from an online k-means model trained on live purchases.

    The model is updated after every `interval` of arrival time, regardless of the trigger, so
    micro-batch boundaries and later messages never affect a row. An order's features are its
    customer's frequency and monetary value up to and including it, and the customer's recency at
    the start of that day. It is assigned to the nearest centre of the model whose `learned_until`
    is the start of its interval, or is Unclassified if the customer has no purchases.

    Each purchase is one training point, and each initial centre has a weight of `start_weight`
    points. Weights halve every `half_life`. Points more than `max_distance` from every centre are
    tagged but excluded from training, so that outliers such as resellers cannot distort a centre.
    """

    schema = (
        "message_id bigint, arrived_at timestamp_ntz, customer_id bigint, total_price double, "
        "recency int, frequency bigint, monetary double, learned_until timestamp_ntz, "
        "segment_id bigint, description string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        start: Centres,
        interval: timedelta = timedelta(seconds=5),
        half_life: timedelta = timedelta(days=1),
        start_weight: float = 100.0,
        max_distance: float = 10.0,
    ):
        super().__init__(spark, folder, history)
        self._start = start
        self._micros = interval // timedelta(microseconds=1)
        self._half_life = half_life / interval
        self._reach = max_distance
        weights = [float(start_weight)] * len(start.ids)
        self._first_model = online.OnlineKMeansModel(
            None, weights, start.places.tolist()
        )
        self._models = self._output("models", online.MODEL_SCHEMA)
        # The last interval may continue in the next micro-batch, so persist its grid cells and model.
        open_schema = f"{online.CELL_SCHEMA}, model struct<{online.MODEL_SCHEMA}>"
        self._open_interval = self._snapshot("open_interval", open_schema)

    def models(self) -> DataFrame:
        """Return every model used for tagging: `learned_until`, plus `weights` and `places` by id."""
        return self._with_times(self._models.read().distinct())

    def _facts(self) -> dict[str, Column]:
        return super()._facts() | {"live_days": collect_set("live_day")}

    def _merge_orders(self, orders: DataFrame, batch_id: int, scratch: Scratch) -> None:
        orders = scratch.keep(self._with_values(orders))
        pending = self._open_interval.read(before=batch_id)
        cells = scratch.keep(self._cells(orders, pending.drop("model")))
        initial_model = (
            online.OnlineKMeansModel(*row.model)
            if (row := pending.first())
            else self._first_model
        )
        fitted_models = online.fit_online_kmeans(
            cells, initial_model, self._start, self._half_life, self._reach
        )
        self._models.append(fitted_models, batch_id)
        models = self._models.added_in(batch_id)
        self._rows.append(self._tagged(orders, models), batch_id)
        latest_model = models.orderBy(desc("interval")).limit(1)
        latest_model = latest_model.select("interval", struct("*").alias("model"))
        self._open_interval.replace(
            cells.join(broadcast(latest_model), "interval"), batch_id
        )

    def _with_values(self, orders: DataFrame) -> DataFrame:
        day = col("arrived_at").cast("date")
        last_live_day = array_max(
            F.filter("live_days", lambda live_day: live_day < day)
        )
        recency = datediff(day, greatest(last_live_day, "last_purchase"))
        micros = epoch_micros(col("arrived_at"))
        interval_micros = lit(self._micros)
        return orders.select(
            "message_id",
            "arrived_at",
            "customer_id",
            "total_price",
            greatest(recency, lit(0)).alias("recency"),
            "frequency",
            from_ticks(col("all_ticks")).alias("monetary"),
            call_function(
                "div", micros - pmod(micros, interval_micros), interval_micros
            ).alias("interval"),
            when(col("ticks").isNotNull(), col("all_ticks")).alias("ticks"),
        )

    def _cells(self, orders: DataFrame, pending_cells: DataFrame) -> DataFrame:
        """Sum points per interval and grid cell. Non-purchase orders only record their interval."""
        is_point = col("ticks").isNotNull()
        points = orders.withColumns(
            {
                "cell": when(is_point, online.grid_cell(self._start)),
                "points": is_point.cast("int"),
            }
        )
        combined = pending_cells.unionByName(points.select(*pending_cells.columns))
        return combined.groupBy("interval", "cell").agg(
            *(F.sum(c).alias(c) for c in online.SUM_COLUMNS)
        )

    def _tagged(self, orders: DataFrame, models: DataFrame) -> DataFrame:
        nearest_segment = self._start.nearest(places="places")["segment_id"]
        has_purchases = col("monetary") > 0
        return (
            self._with_times(
                lookup_join(orders, models.drop("weights"), "interval", "inner")
            )
            .withColumn(
                "segment_id",
                when(has_purchases, nearest_segment).otherwise(UNCLASSIFIED),
            )
            .withColumn("description", segment_name(col("segment_id")))
            .drop("ticks", "places")
        )

    def _with_times(self, df: DataFrame) -> DataFrame:
        interval_start = instant_to_ntz(
            timestamp_micros(col("interval") * self._micros)
        )
        return df.withColumn("learned_until", interval_start).drop("interval")
