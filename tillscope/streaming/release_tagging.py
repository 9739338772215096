"""Point-in-time tagging of live orders against segment releases published by batch reruns."""

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get

from tillscope.functions.dates import bucket_index, local_time
from tillscope.operators.joins import lookup_join
from tillscope.operators.orders import decode_orders
from tillscope.sinks.releases import ReleaseStore
from tillscope.streaming.job import OutputJob
from tillscope.support.workspace import cached


class ReleaseTaggingJob(OutputJob):
    """Appends each order with its segment from the release that was active when it arrived.

    Releases are reloaded for every micro-batch, so new ones apply without a restart. Matching on
    arrival time gives the same tags whether the job keeps up, lags or replays a micro-batch.
    """

    schema = (
        "message_id bigint, customer_id bigint, total_price double, released_at timestamp_ntz, "
        "segment_id bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, releases: ReleaseStore):
        super().__init__(spark, folder)
        self._releases = releases

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        min_arrival, max_arrival = batch_df.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        times = self._releases.times()
        if not times or max_arrival is None or max_arrival < times[0]:
            return
        active_times = times[
            max(bisect_right(times, min_arrival) - 1, 0) : bisect_right(
                times, max_arrival
            )
        ]
        boundaries = [local_time(time) for time in active_times]
        released_at = get(
            array(*boundaries), bucket_index(col("arrived_at"), boundaries) - 1
        )
        orders = decode_orders(batch_df).select(
            "message_id", "customer_id", "total_price", released_at.alias("released_at")
        )
        releases = self._releases.read(active_times)
        with cached(orders):
            tagged_orders = lookup_join(
                orders, releases, "customer_id", "inner", ["released_at"]
            )
            self._rows.append(tagged_orders, batch_id)
