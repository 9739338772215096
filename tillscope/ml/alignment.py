"""Alignment of a refit's arbitrary cluster IDs with the production segment IDs."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tillscope.support.frames import collect_distinct_values


def align_segment_numbers(
    releases: DataFrame, production_segments: DataFrame
) -> DataFrame:
    """Map each release's clusters to production IDs, maximizing the customers who keep their ID.

    Spark counts the overlaps, then each release's small contingency table is solved as an
    assignment problem. Ties are broken by giving lower cluster IDs the lower segment IDs.
    """
    segment_ids = collect_distinct_values(
        production_segments, "segment_id", "segments in service"
    )
    served = production_segments.withColumnRenamed("segment_id", "served_id")
    overlaps = (
        releases.join(served, "customer_id", "left")
        .groupBy("released_at", "segment_id", "served_id")
        .count()
    )

    def align_release(release: pa.Table) -> pa.Table:
        sizes = release.group_by(["released_at", "segment_id"]).aggregate(
            [("count", "sum")]
        )
        sizes = sizes.sort_by("segment_id")
        clusters = sizes["segment_id"].to_pylist()
        overlap_rows = release.drop_null().to_pylist()
        counts = {
            (row["segment_id"], row["served_id"]): row["count"] for row in overlap_rows
        }
        aligned_ids = find_max_weight_matching(clusters, segment_ids, counts)
        return pa.table(
            {
                "released_at": sizes["released_at"],
                "segment_id": sizes["segment_id"],
                "aligned_id": pa.array(aligned_ids, pa.int64()),
                "customers": sizes["count_sum"],
                "shared_customers": [
                    counts.get(pair, 0) for pair in zip(clusters, aligned_ids)
                ],
            }
        )

    return overlaps.groupBy("released_at").applyInArrow(
        align_release,
        "released_at timestamp_ntz, segment_id bigint, aligned_id bigint, "
        "customers bigint, shared_customers bigint",
    )


def find_max_weight_matching(
    clusters: Sequence[int],
    segment_ids: Sequence[int],
    weights: Mapping[tuple[int, int], int],
) -> list[int | None]:
    """Assign a distinct segment ID to each cluster, maximizing the sum of `weights`.

    Clusters get None only when there are too few IDs. Ties are broken by giving earlier clusters
    the earlier IDs, which is done by encoding the choices in the cost's least significant digits.
    """
    candidates = [*segment_ids, *[None] * (len(clusters) - len(segment_ids))]
    base, digits = len(segment_ids) + 1, len(clusters)
    costs = [
        [
            min(column, len(segment_ids)) * base ** (digits - 1 - row)
            - weights.get((cluster, candidate), 0) * base**digits
            for column, candidate in enumerate(candidates)
        ]
        for row, cluster in enumerate(clusters)
    ]
    return [candidates[column] for column in _solve_min_cost_assignment(costs)]


def _solve_min_cost_assignment(costs: list[list[int]]) -> list[int]:
    """Assign a distinct column to each row at minimum total cost.

    Rows are added one at a time, reassigning earlier rows along the shortest augmenting path.
    Column potentials keep the reduced costs along these paths non-negative, so Dijkstra's
    algorithm applies.
    """
    columns = range(len(costs[0]))
    potential = [0] * len(columns)
    row_by_column: dict[int, int] = {}
    column_by_row: dict[int, int] = {}
    for new_row in range(len(costs)):
        distance = dict.fromkeys(columns, math.inf)
        predecessor, settled = {}, {}
        row, offset = new_row, 0
        while True:
            for column in distance:
                new_distance = offset + costs[row][column] - potential[column]
                if new_distance < distance[column]:
                    distance[column], predecessor[column] = new_distance, row
            column = min(distance, key=distance.get)
            settled[column] = distance.pop(column)
            if column not in row_by_column:
                break
            row = row_by_column[column]
            offset = settled[column] - (costs[row][column] - potential[column])
        for settled_column, path_length in settled.items():
            potential[settled_column] += path_length - settled[column]
        while column is not None:
            row = predecessor[column]
            row_by_column[column] = row
            column_by_row[row], column = column, column_by_row.get(row)
    return [column_by_row[row] for row in range(len(costs))]
