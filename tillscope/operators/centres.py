"""A persisted segment model: one cluster centre per segment, plus feature scales for distances."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, expr, least

from tillscope.defaults import FEATURES
from tillscope.schemas import CENTRES_SCHEMA
from tillscope.support.frames import collect_bounded, create_small_dataframe

MAX_CENTRES = 1_000
UNIT_COLUMNS = tuple(f"{feature}_unit" for feature in FEATURES)


@dataclass(frozen=True)
class Centres:
    """Cluster centre coordinates (`places`) and feature scales (`units`).

    Both arrays have one row per segment, in ascending `ids` order, and one column per feature.
    """

    ids: tuple[int, ...]
    places: np.ndarray
    units: np.ndarray

    @classmethod
    def from_table(cls, table: DataFrame) -> "Centres":
        """Load centres from a table of `segment_id`, the three features and each `<feature>_unit`."""
        centres_df = table.select("segment_id", *FEATURES, *UNIT_COLUMNS)
        rows = sorted(collect_bounded(centres_df, MAX_CENTRES, "segment centres"))
        if not rows:
            raise ValueError("a segment model needs at least one centre")
        places, units = np.hsplit(np.array([row[1:] for row in rows], dtype=float), 2)
        return cls(tuple(row.segment_id for row in rows), places, units)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the centres to a DataFrame that `from_table` can load."""
        rows = list(zip(self.ids, *self.places.T, *self.units.T))
        return create_small_dataframe(spark, rows, CENTRES_SCHEMA)

    def moved_to(self, places: np.ndarray) -> "Centres":
        return replace(self, places=np.asarray(places, dtype=float))

    def renumbered(self, id_mapping: Mapping[int, int]) -> "Centres":
        """Return the centres relabelled by `id_mapping`, dropping any that are unmapped."""
        indices = [
            self.ids.index(old_id) for old_id in sorted(id_mapping, key=id_mapping.get)
        ]
        return Centres(
            tuple(sorted(id_mapping.values())),
            self.places[indices],
            self.units[indices],
        )

    def nearest(self, *feature_exprs: str, places: str | None = None) -> Column:
        """Return the nearest centre as a struct of `squared_distance` and `segment_id`.

        Ties go to the lowest id. `feature_exprs` is three SQL expressions and defaults to the
        feature columns. Features with a scale of 0 are ignored. Centres are inlined as literals, so
        scoring needs no join or shuffle. Alternatively, `places` names an array column of per-row
        centres, indexed by segment and feature.
        """

        def coordinate_sql(index: int, axis: int) -> str:
            literal = f"double('{self.places[index, axis]}')"
            return f"{places}[{index}][{axis}]" if places else literal

        def candidate_sql(index: int, segment_id: int) -> str:
            terms = [
                f"pow(({value}) - {coordinate_sql(index, axis)}, 2) / double('{scale * scale}')"
                for axis, (value, scale) in enumerate(
                    zip(feature_exprs or FEATURES, self.units[index])
                )
                if scale
            ]
            distance = " + ".join(terms) or "0D"
            return (
                f"struct({distance} AS squared_distance, {segment_id}L AS segment_id)"
            )

        candidates = [expr(candidate_sql(*centre)) for centre in enumerate(self.ids)]
        return least(*candidates) if len(candidates) > 1 else candidates[0]

    def member_means(self, members: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's row count and feature means. Empty segments keep their centre."""
        profiles = members.groupBy("segment_id").agg(count("*"), *map(avg, FEATURES))
        sizes = np.zeros(len(self.ids), dtype=np.int64)
        means = self.places.copy()
        for segment_id, size, *mean in collect_bounded(
            profiles, len(self.ids), "segments"
        ):
            index = self.ids.index(segment_id)
            sizes[index], means[index] = size, mean
        return sizes, means


def with_segment(
    values: DataFrame, centres: Centres, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the `segment_id` of the nearest centre."""
    return values.withColumn("segment_id", centres.nearest(*features)["segment_id"])


def assign_nearest(values: DataFrame, centres: Centres) -> DataFrame:
    """Return each customer's nearest centre and the squared distance to it."""
    return values.withColumn("nearest", centres.nearest()).select(
        "customer_id", "nearest.segment_id", "nearest.squared_distance"
    )
