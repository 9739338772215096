"""Online k-means with exponential decay, trained on pre-aggregated points for each interval.

Each model depends on the previous one, so a single task must process the intervals in order. Points
are first aggregated in parallel into grid cells that widen with distance from the origin, so that
this task's input scales with the number of intervals rather than with event volume.
"""

import math
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, floor

from tillscope.defaults import FEATURES
from tillscope.functions.money import from_ticks
from tillscope.operators.centres import Centres

SUM_COLUMNS = "points", "recency", "frequency", "ticks"
CELL_SCHEMA = "interval bigint, cell array<bigint>, " + ", ".join(
    f"{n} double" for n in SUM_COLUMNS
)
MODEL_SCHEMA = "interval bigint, weights array<double>, places array<array<double>>"

_CELLS_PER_UNIT = 8
_MODELS_PER_BATCH = 4096


class OnlineKMeansModel(NamedTuple):
    """Cluster centres (`places`) and their accumulated weights at the start of an interval."""

    interval: int | None
    weights: list[float]
    places: list[list[float]]


def grid_cell(initial_centres: Centres) -> Column:
    """Bin features into cells about an eighth of the scale unit or value wide, whichever is larger."""
    units = initial_centres.units.max(axis=0).tolist()
    scaled_features = (
        asinh(col(name) / unit) for name, unit in zip(FEATURES, units) if unit
    )
    return array(
        *(floor(feature * _CELLS_PER_UNIT) for feature in scaled_features)
    ).cast("array<bigint>")


def fit_online_kmeans(
    cells: DataFrame,
    initial_model: OnlineKMeansModel,
    initial_centres: Centres,
    half_life: float,
    max_distance: float,
) -> DataFrame:
    """Return the model at the start of each interval in `cells`, continuing from `initial_model`.

    A cell's points are assigned to the centre nearest their mean, or skipped if the scaled distance
    exceeds `max_distance`. The centre is updated to the weighted mean of its current position and
    the new points. Its weight halves every `half_life` intervals.
    """
    scale_factors = [
        [1 / unit if unit else 0.0 for unit in units]
        for units in initial_centres.units.tolist()
    ]

    def scaled_distance(
        point: list[float], centre: list[float], scale: list[float]
    ) -> float:
        return math.hypot(
            *((x - c) * factor for x, c, factor in zip(point, centre, scale))
        )

    def generate_models(rows: Iterator[tuple]) -> Iterator[OnlineKMeansModel]:
        previous_interval, weights, centres = initial_model
        for interval, interval_cells in groupby(rows, itemgetter(0)):
            elapsed = (
                0 if previous_interval is None else max(interval - previous_interval, 0)
            )
            decay_factor = 0.5 ** (elapsed / half_life)
            model = OnlineKMeansModel(
                interval, [weight * decay_factor for weight in weights], centres
            )
            yield model
            previous_interval, weights, centres = (
                interval,
                list(model.weights),
                list(centres),
            )
            for _, count, *sums in filter(itemgetter(1), interval_cells):
                mean = [total / count for total in sums]
                distances = [
                    scaled_distance(mean, *centre)
                    for centre in zip(model.places, scale_factors)
                ]
                if min(distances) <= max_distance:
                    nearest = distances.index(min(distances))
                    weights[nearest] += count
                    learning_rate = count / weights[nearest]
                    centres[nearest] = [
                        c + learning_rate * (x - c)
                        for c, x in zip(centres[nearest], mean)
                    ]

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = generate_models(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while model_batch := list(islice(models, _MODELS_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*model_batch)), names=OnlineKMeansModel._fields
            )

    return (
        cells.repartition(1)
        .sortWithinPartitions("interval", "cell")
        .withColumn("monetary", from_ticks(col("ticks")))
        .select("interval", "points", *FEATURES)
        .mapInArrow(fit_partition, MODEL_SCHEMA)
    )
