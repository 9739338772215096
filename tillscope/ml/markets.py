"""Per-market k-means segmentation that handles heavily skewed market sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    element_at,
    lit,
    when,
)

from tillscope.defaults import FEATURES
from tillscope.operators.centres import Centres
from tillscope.operators.joins import lookup_join
from tillscope.support.workspace import materialize


def segments_per_market(
    customer_values: DataFrame, initial_centres: Centres, iterations: int = 10
) -> DataFrame:
    """Fit separate centres for each `market` and return each customer's segment and centre.

    Centres are kept in a DataFrame with one row of coordinates (`places`) per market, so any number
    of markets is supported. Each iteration joins them to `customer_values`, which should be
    materialized, and updates them using map-side partial aggregation.
    """

    def assign_segments(centres: DataFrame) -> DataFrame:
        nearest = initial_centres.nearest(places="places")["segment_id"]
        return lookup_join(customer_values, centres, "market", "inner").withColumn(
            "segment_id", nearest
        )

    def update_centre(index: int, segment_id: int) -> Column:
        is_member = col("segment_id") == segment_id
        previous_centre = col("places")[index]
        return array(
            *(
                coalesce(avg(when(is_member, col(name))), F.max(previous_centre[axis]))
                for axis, name in enumerate(FEATURES)
            )
        )

    coordinates = array(
        *(update_centre(*centre) for centre in enumerate(initial_centres.ids))
    ).alias("places")
    markets = customer_values.select("market").distinct()
    centres = materialize(
        markets.withColumn("places", lit(initial_centres.places.tolist()))
    )
    for _ in range(iterations):
        centres = materialize(
            assign_segments(centres).groupBy("market").agg(coordinates)
        )
    position = array_position(
        lit(list(initial_centres.ids)).cast("array<bigint>"), col("segment_id")
    )
    assigned_centre = element_at("places", position.cast("int"))
    centre_columns = (
        assigned_centre[axis].alias(f"centre_{name}")
        for axis, name in enumerate(FEATURES)
    )
    return assign_segments(centres).select(
        "customer_id", "market", "segment_id", *centre_columns
    )
