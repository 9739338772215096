"""DuckDB reference SQL for the non-iterative segmentation queries."""

from tillscope.plans.inputs_sql import CUSTOMER_VALUES, SCALED_VALUES, nearest_centre

ASSIGN_NEAREST_CENTRE = f"""
WITH {CUSTOMER_VALUES}
SELECT customer_id, nearest.segment_id, nearest.distance AS squared_distance
FROM (SELECT *, {nearest_centre("rfm.recency", "rfm.frequency", "rfm.monetary")} AS nearest
      FROM rfm)
"""

SEGMENT_SILHOUETTE = f"""
WITH {SCALED_VALUES},
members AS (SELECT * FROM scaled JOIN customer_segments USING (customer_id)),
distances AS (
    SELECT one.customer_id, other.segment_id AS towards,
           avg(pow(one.scaled_recency - other.scaled_recency, 2)
               + pow(one.scaled_frequency - other.scaled_frequency, 2)
               + pow(one.scaled_monetary - other.scaled_monetary, 2)) AS distance
    FROM members one JOIN members other ON one.customer_id <> other.customer_id GROUP BY ALL
),
compared AS (
    SELECT customer_id, segment_id, min(distance) FILTER (towards = segment_id) AS a,
           min(distance) FILTER (towards <> segment_id) AS b,
           first(towards ORDER BY distance, towards) FILTER (towards <> segment_id) AS neighbour
    FROM members LEFT JOIN distances USING (customer_id) GROUP BY customer_id, segment_id
)
SELECT customer_id, segment_id, neighbour AS neighbour_segment,
       coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM compared
"""
