"""Business labels for segment IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

CHURN_RISK = 0
LOYAL = 1
PROMISING = 2
VIP = 3
UNCLASSIFIED = -1

# Segment display names used by marketing.
SEGMENT_NAMES = {
    CHURN_RISK: "Churn Risk",
    LOYAL: "Loyal / Frequent",
    PROMISING: "New / Promising",
    VIP: "High Value VIP",
    UNCLASSIFIED: "Unclassified",
}
UNKNOWN_NAME = "Unknown"


def segment_name(segment_id: Column) -> Column:
    """Map a segment ID to its name, or to `Unknown` if the ID is null or unmapped."""
    name_expr = when(segment_id.isNull(), UNKNOWN_NAME)
    for known_id, label in SEGMENT_NAMES.items():
        name_expr = name_expr.when(segment_id == known_id, label)
    return name_expr.otherwise(UNKNOWN_NAME)


def coalesce_unclassified(segment_id: Column) -> Column:
    """Replace a null segment ID with `UNCLASSIFIED`."""
    return coalesce(segment_id, lit(UNCLASSIFIED).cast("bigint"))
