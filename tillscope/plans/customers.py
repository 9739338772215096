"""Queries for customer recency, frequency and monetary value (RFM) and their distributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillscope.defaults import AS_OF
from tillscope.jobs.snapshots import backfill_snapshots
from tillscope.operators import ranking, rfm, scaling
from tillscope.plans import inputs
from tillscope.sinks.catalog import replace_table
from tillscope.sources.dataset import read_table
from tillscope.sources.invoice_archive import restore_files
from tillscope.sources.invoice_files import stream_invoice_files
from tillscope.streaming.ledger import InvoiceFileMergeJob
from tillscope.support import folders
from tillscope.support.workspace import Workspace


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every customer's RFM values to a catalog table and return its contents.

    Recency is the number of calendar days from the last purchase to 2011-12-10, and is negative for
    later purchases. Frequency is the count of distinct invoice numbers. Monetary value is the total
    amount of all clean lines.
    """
    table = Workspace(spark, "customer_values").table("customer_values")
    return replace_table(inputs.values(spark, data_dir), table)


def rfm_from_orders(
    spark: SparkSession, data_dir: str, as_of: date = date(2001, 8, 2)
) -> DataFrame:
    """Compute RFM values from a table with one row per order and a different schema.

    Each order with a customer, a date and a positive total is treated as a single-line invoice.
    """
    orders_df = read_table(spark, data_dir, "orders")
    lines_df = rfm.lines_from_orders(
        orders_df, "o_custkey", "o_orderkey", "o_orderdate", "o_totalprice"
    )
    return rfm.customer_values(lines_df, as_of)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by monetary value, breaking ties by lowest customer ID.

    Useful as a sanity check on a run: test orders and data errors show up here first.
    """
    return ranking.top_spenders(inputs.values(spark, data_dir))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, sample standard deviation and range of each RFM feature.

    Clustering scales the features by these standard deviations. Outliers are not excluded.
    """
    return scaling.feature_statistics(inputs.values(spark, data_dir))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM features divided by their standard deviations, as used for clustering.

    Without scaling, monetary value would dominate distances. Features are not mean-centred, and a
    constant feature is scaled to 0.
    """
    scaled_df = scaling.with_scaled_features(inputs.materialise_values(spark, data_dir))
    return scaled_df.select("customer_id", *scaling.SCALED_FEATURES)


def rfm_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each delivery of invoice files into the historical RFM values.

    Deliveries land in the inbox directory one at a time, and the job resumes from its checkpoint
    for each. Historical lines are read only once, yet the result matches a full recomputation: an
    invoice that spans deliveries is counted once.
    """
    workspace = Workspace(spark, "delivery_merge")
    staging_dir = workspace.path("waiting")
    inbox_dir = workspace.path("inbox")
    job = InvoiceFileMergeJob(
        spark, workspace.path("values"), inputs.history(spark, data_dir)
    )
    folders.create_folder(spark, inbox_dir)
    for delivery in restore_files(inputs.read_archive(spark, data_dir), staging_dir):
        folders.move(spark, f"{staging_dir}/{delivery}", f"{inbox_dir}/{delivery}")
        job.catch_up(stream_invoice_files(spark, inbox_dir))
    return job.result()


def rfm_monthly_backfill(
    spark: SparkSession, data_dir: str, year: int = AS_OF.year
) -> DataFrame:
    """Backfill point-in-time RFM snapshots for the start of each month in `year`.

    Each snapshot includes only lines dated before it, for trend analysis and backtesting. The table
    is partitioned by `snapshot_date`, so one month can be rerun without affecting the others.
    """
    snapshot_dates = [date(year, month, 1) for month in range(1, 13)]
    output_dir = Workspace(spark, "backfill").path("snapshots")
    return backfill_snapshots(
        inputs.history(spark, data_dir), snapshot_dates, output_dir
    )


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard RFM quintile scores from 1 to 5 and their three-digit `rfm_code`.

    A score increases by one for every full 20% of customers with a strictly worse value, so ties
    get the same score. Unlike clusters, scores need no model fitting and are comparable across runs.
    """
    return ranking.quintile_scores(inputs.values(spark, data_dir))


def rfm_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, such as wholesalers, whose frequency or spend distorts scaling and clustering.

    Returns one row per customer and feature whose value is more than three interquartile ranges
    above the third quartile. The quartiles are exact.
    """
    return ranking.upper_outliers(inputs.values(spark, data_dir))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    baseline: date = date(2011, 6, 10),
    current: date = AS_OF,
) -> DataFrame:
    """Measure each RFM feature's drift between two dates as a population stability index (PSI).

    Both snapshots are binned by the baseline's deciles. As a rule of thumb, a PSI above 0.25
    indicates that the segments should be refitted.
    """
    return ranking.feature_drift(inputs.history(spark, data_dir), baseline, current)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute the cumulative customer and revenue share at each rank.

    The rows form a Pareto curve showing how much revenue comes from the top customers.
    """
    return ranking.revenue_concentration(inputs.values(spark, data_dir))
