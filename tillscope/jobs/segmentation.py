"""Batch job that turns invoice lines into the tables read by streaming jobs and the dashboard."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from tillscope import defaults
from tillscope.ml.segmenter import fit_centres, relabel_centres
from tillscope.operators.centres import with_segment
from tillscope.operators.cleaning import clean_lines
from tillscope.operators.ranking import top_spenders
from tillscope.operators.rfm import customer_totals, rfm_columns
from tillscope.sinks.catalog import publish_staged_tables, stage_table

log = logging.getLogger(__name__)

_REPORT_ROW_LIMIT = 5


@dataclass(frozen=True)
class SegmentationSettings:
    """Output tables and model parameters for the batch job.

    Attributes:
        values_table: Catalog table for each customer's recency, frequency and monetary value.
        segments_table: Catalog table for each customer's segment.
        centres_table: Optional catalog table for the fitted model, for scoring in other jobs.
        date_pattern: Datetime pattern of the invoice dates.
        as_of: Reference date for computing recency.
        k: Number of segments.
        seed: Random seed for k-means.
        named: Replace arbitrary cluster IDs with the four business segment IDs.
        buckets: Bucket count for both customer tables, for shuffle-free joins and one-file lookups.
        take_over: Overwrite existing tables even if another application created them.
    """

    values_table: str
    segments_table: str
    centres_table: str | None = None
    date_pattern: str = defaults.INVOICE_DATE_PATTERN
    as_of: date = defaults.AS_OF
    k: int = defaults.SEGMENT_COUNT
    seed: int = defaults.SEED
    named: bool = False
    buckets: int | None = None
    take_over: bool = False

    def __post_init__(self) -> None:
        if self.k < 2:
            raise ValueError("k must be at least 2")
        if self.named and self.k != defaults.SEGMENT_COUNT:
            raise ValueError(f"only {defaults.SEGMENT_COUNT} segments can be named")


@dataclass(frozen=True)
class SegmentationReport:
    """Row count and sample output for sanity-checking a run."""

    clean_lines: int
    top_spenders: list[Row]
    some_assignments: list[Row]

    def __str__(self) -> str:
        return "\n".join(
            [
                f"clean lines: {self.clean_lines}",
                "highest spenders:",
                *(f"  {row.asDict()}" for row in self.top_spenders),
                "some assignments:",
                *(f"  {row.asDict()}" for row in self.some_assignments),
            ]
        )


def segment_customers(
    lines: DataFrame, settings: SegmentationSettings
) -> SegmentationReport:
    """Clean invoice lines, compute RFM values, cluster customers and replace the serving tables.

    The lines are scanned once; the model is trained on the staged RFM values. All tables are staged
    before any is published, and a failure (`TableWriteError`) leaves them all unchanged.
    """
    observation = Observation()
    stage = partial(stage_table, take_over=settings.take_over)
    staged_rfm = stage(
        customer_totals(clean_lines(lines, settings.date_pattern))
        .observe(observation, zeroifnull(F.sum("line_count")).alias("clean_lines"))
        .select("customer_id", *rfm_columns(settings.as_of)),
        settings.values_table,
        settings.buckets,
    )

    centres = fit_centres(staged_rfm.rows, settings.k, settings.seed)
    if settings.named:
        centres = relabel_centres(centres, staged_rfm.rows)
    assignments = with_segment(staged_rfm.rows, centres).select(
        "customer_id", "segment_id"
    )
    staged_segments = stage(assignments, settings.segments_table, settings.buckets)

    staged_tables = [staged_rfm, staged_segments]
    if settings.centres_table:
        staged_tables.append(
            stage(centres.to_table(lines.sparkSession), settings.centres_table)
        )
    publish_staged_tables(*staged_tables)

    report = SegmentationReport(
        observation.get["clean_lines"],
        top_spenders(staged_rfm.rows, _REPORT_ROW_LIMIT).collect(),
        staged_segments.rows.take(_REPORT_ROW_LIMIT),
    )
    log.info("%s", report)
    return report
