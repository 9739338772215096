"""DuckDB reference SQL for the release queries."""

from tillscope.plans.inputs_sql import CUSTOMER_VALUES, segment_name_sql

# `calendar`: one row per release, with its sequence number and the previous and next release times.
# `listed`: the release rows joined to `calendar`.
_RELEASE_CALENDAR = """
calendar AS (
    SELECT released_at, row_number() OVER in_order AS number,
           lag(released_at) OVER in_order AS previous_at, lead(released_at) OVER in_order AS next_at
    FROM (SELECT DISTINCT released_at FROM segment_releases)
    WINDOW in_order AS (ORDER BY released_at)
),
listed AS (SELECT * FROM segment_releases JOIN calendar USING (released_at))"""

# `moves`: each release after the first, full outer joined to the previous release by customer.
_TRANSITIONS = f"""{_RELEASE_CALENDAR},
moves AS (
    SELECT released_at, from_segment, to_segment
    FROM (SELECT customer_id, next_at AS released_at, segment_id AS from_segment
          FROM listed WHERE next_at IS NOT NULL)
    FULL JOIN (SELECT customer_id, released_at, segment_id AS to_segment
               FROM listed WHERE number > 1) USING (customer_id, released_at)
)"""

NAME_SEGMENTS = f"""
WITH {CUSTOMER_VALUES},
clusters AS (
    SELECT released_at, segment_id, count(*) AS customers, avg(recency) AS avg_recency,
           avg(frequency) AS avg_frequency, avg(amount)::DOUBLE AS avg_monetary
    FROM segment_releases JOIN rfm USING (customer_id) GROUP BY ALL
),
queues AS (
    SELECT released_at, list(segment_id ORDER BY avg_monetary DESC, segment_id) AS richest,
           list(segment_id ORDER BY avg_recency DESC, segment_id) AS quietest,
           list(segment_id ORDER BY avg_frequency DESC, segment_id) AS busiest,
           list(segment_id ORDER BY avg_recency, segment_id) AS newest
    FROM clusters GROUP BY released_at
),
one AS (SELECT *, richest[:1] AS taken FROM queues),
two AS (SELECT * REPLACE (taken || [s FOR s IN quietest IF s NOT IN taken][:1] AS taken) FROM one),
three AS (SELECT * REPLACE (taken || [s FOR s IN busiest IF s NOT IN taken][:1] AS taken) FROM two),
four AS (SELECT * REPLACE (taken || [s FOR s IN newest IF s NOT IN taken][:1] AS taken) FROM three)
SELECT clusters.*, ([3, 0, 1, 2][list_position(taken, segment_id)])::BIGINT AS canonical_id,
       {segment_name_sql("canonical_id")} AS description
FROM clusters JOIN four USING (released_at)
"""

SEGMENT_MIGRATION = f"""
WITH {_TRANSITIONS}
SELECT *, customers / sum(customers) OVER (PARTITION BY released_at, from_segment) AS share
FROM (SELECT released_at, coalesce(from_segment, -1) AS from_segment,
             coalesce(to_segment, -1) AS to_segment, count(*) AS customers
      FROM moves GROUP BY ALL)
"""

SEGMENT_STABILITY = f"""
WITH {_TRANSITIONS},
sizes AS (
    SELECT released_at, grouping(from_segment, to_segment) AS margin, count(*) AS n
    FROM moves WHERE from_segment IS NOT NULL AND to_segment IS NOT NULL
    GROUP BY released_at, CUBE (from_segment, to_segment)
),
pairs AS (
    SELECT released_at, max(n) AS common,
           sum(n * (n - 1) / 2) FILTER (margin = 0) AS in_both,
           sum(n * (n - 1) / 2) FILTER (margin = 1) AS earlier,
           sum(n * (n - 1) / 2) FILTER (margin = 2) AS later,
           nullif(sum(n * (n - 1) / 2) FILTER (margin = 3), 0) AS total,
           earlier * later / total AS expected
    FROM sizes GROUP BY released_at
)
SELECT released_at, previous_at AS previous_released_at, coalesce(common, 0) AS common_customers,
       (total + 2 * in_both - earlier - later) / total AS rand_index,
       CASE WHEN common >= 2
            THEN coalesce((in_both - expected) / nullif((earlier + later) / 2 - expected, 0), 1)
       END AS adjusted_rand_index
FROM calendar LEFT JOIN pairs USING (released_at) WHERE number > 1
"""

SEGMENT_HISTORY_MERGE = f"""
WITH {_RELEASE_CALENDAR}
SELECT customer_id, min(released_at) AS valid_from, last(next_at ORDER BY number) AS valid_to,
       segment_id, valid_to IS NULL AS is_current
FROM (SELECT *, number - row_number() OVER (PARTITION BY customer_id, segment_id ORDER BY number)
                    AS stay
      FROM listed)
GROUP BY customer_id, segment_id, stay
"""
