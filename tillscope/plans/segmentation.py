"""Queries that fit and evaluate customer segmentation models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillscope.jobs.all_layers import run_all_layers
from tillscope.jobs.segmentation import SegmentationSettings, segment_customers
from tillscope.ml import clusterings, markets, mixture, segmenter, silhouette
from tillscope.operators.centres import assign_nearest
from tillscope.operators.releases import replacement_outcomes
from tillscope.operators.rfm import values_with_market
from tillscope.plans import inputs
from tillscope.sinks.catalog import replace_table
from tillscope.sources.invoice_archive import restore_files
from tillscope.sources.invoice_files import read_invoice_files
from tillscope.streaming.nightly import NightlyRefitJob
from tillscope.support.workspace import Workspace, materialize


def _settings(workspace: Workspace) -> SegmentationSettings:
    return SegmentationSettings(
        workspace.table("customer_values"), workspace.table("segments")
    )


def batch_segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end batch job on the CSV files and return the two serving tables joined.

    The job reads and cleans the source files, computes and scales customer RFM values, and fits
    four segments with k-means. Segment IDs are arbitrary; `batch_and_stream_job` assigns names. The
    cleaned line count, the top spenders and sample assignments are logged.
    """
    workspace = Workspace(spark, "segmentation")
    settings = _settings(workspace)
    restore_files(inputs.read_archive(spark, data_dir), workspace.path("files"))
    segment_customers(read_invoice_files(spark, workspace.path("files")), settings)
    rfm = spark.table(settings.values_table)
    segments = spark.table(settings.segments_table)
    return rfm.join(segments, "customer_id")


def replace_existing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-customer changes when the batch job replaces another application's tables.

    The current RFM values and segments are saved as regular catalog tables, then the batch job
    rebuilds both from the source files. The `outcome` is `removed`, `added` or `replaced`.
    """
    workspace = Workspace(spark, "take_over")
    settings = replace(_settings(workspace), take_over=True)
    inputs.values(spark, data_dir).write.saveAsTable(settings.values_table, "parquet")
    inputs.read_segments(spark, data_dir).write.saveAsTable(
        settings.segments_table, "parquet"
    )

    def read_serving_tables() -> DataFrame:
        rfm = spark.table(settings.values_table)
        segments = spark.table(settings.segments_table)
        return rfm.join(segments, "customer_id", "full")

    previous_snapshot = materialize(read_serving_tables())
    restore_files(inputs.read_archive(spark, data_dir), workspace.path("files"))
    segment_customers(read_invoice_files(spark, workspace.path("files")), settings)
    return replacement_outcomes(previous_snapshot, read_serving_tables())


def nightly_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each day's live orders using a model refitted on all previous days.

    Each row has the `refit_date` and the customer's RFM values and segment from that run. Orders
    from customers first seen that day are omitted, but are included in the next nightly refit.
    """
    workspace = Workspace(spark, "nightly_refit")
    history = inputs.history(spark, data_dir)
    centres = inputs.centres(spark, data_dir)
    tables = workspace.table("customer_values"), workspace.table("segments")
    job = NightlyRefitJob(spark, workspace.folder, history, centres, *tables)
    return inputs.replay_in_order(
        job.serve_as(workspace.table("tagged_orders")), data_dir
    )


def batch_and_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers and return each customer's RFM values, named segment and live totals.

    The batch layer fits and names the segments and replaces the serving tables. The streaming layer
    tags live orders from the new segment table, and the serving layer exports the summary as JSON.
    """
    workspace = Workspace(spark, "all_layers")
    return run_all_layers(
        inputs.read_lines(spark, data_dir),
        inputs.read_message_stream(spark, data_dir),
        _settings(workspace),
        workspace.table("tagged_orders"),
        workspace.folder,
    )


def fitted_segment_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the named segment centres that the batch job fits and stores for the scoring jobs.

    There is one row per segment, in the `segment_centres` schema: the centre in original units
    (days, invoices and currency), with the standard deviations as scaling factors.
    """
    workspace = Workspace(spark, "model")
    settings = replace(
        _settings(workspace), centres_table=workspace.table("centres"), named=True
    )
    segment_customers(inputs.read_lines(spark, data_dir), settings)
    return spark.table(settings.centres_table)


def assign_nearest_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's nearest stored centre and squared distance to a table and return it.

    This scores customers between refits. Distances use the model's stored scaling factors, so a
    customer's segment never depends on other customers.
    """
    assignments = assign_nearest(
        inputs.values(spark, data_dir), inputs.centres(spark, data_dir)
    )
    return replace_table(assignments, Workspace(spark, "scoring").table("segments"))


def kmeans_from_centres(
    spark: SparkSession, data_dir: str, segments_table: str | None = None
) -> DataFrame:
    """Warm-start k-means from the stored centres, save the segments and return the new centres.

    The fit is deterministic and preserves segment IDs. Returns one row per centre in original units
    (days, invoices and currency), with its customer count and the number of iterations.
    """
    init_centres = inputs.centres(spark, data_dir)
    centres, members = clusterings.refit_from_centres(
        inputs.materialise_values(spark, data_dir), init_centres
    )
    segments = members.select("customer_id", "segment_id")
    replace_table(
        segments, segments_table or Workspace(spark, "refit").table("segments")
    )
    return centres


def kmeans_best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with eight seeds and return the assignments from the lowest-cost fit.

    A single run can converge to a poor local optimum. The gap between `best_cost` and `worst_cost`
    shows the sensitivity to initialisation. The cost for each seed is logged.
    """
    return clusterings.best_of_seeds(inputs.materialise_values(spark, data_dir))


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means fits with two to eight clusters to validate the default of four.

    Returns one row per k and cluster, with its size, mean and cost. `chosen` marks the k with the
    highest ratio of between-cluster to within-cluster variance.
    """
    return clusterings.compare_cluster_counts(
        inputs.materialise_values(spark, data_dir)
    )


def kmeans_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four segments on log-transformed, scaled RFM values.

    On raw values, a few wholesalers can form entire segments on their own. The log transform
    reduces the influence of these outliers, so the segments separate typical customers.
    """
    return segmenter.fit_log_scaled_segments(inputs.materialise_values(spark, data_dir))


def kmeans_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market separately so that the domestic market cannot dominate the fit.

    A customer's market is the most frequent country on their invoice lines. Each market runs ten
    k-means iterations from the stored centres. Returns one row per customer, with the segment and
    its centre.
    """
    rfm = materialize(values_with_market(inputs.history(spark, data_dir)))
    return markets.segments_per_market(rfm, inputs.centres(spark, data_dir))


def hierarchical_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a segment hierarchy so that campaigns can use two, four or eight segments.

    Each digit of `segment_path` encodes a binary split, with 1 for the higher-spending branch.
    A prefix of the path identifies a coarser segment.
    """
    return clusterings.nested_segments(inputs.materialise_values(spark, data_dir))


def soft_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most likely segment and its probability under a Gaussian mixture.

    A low probability indicates a borderline customer. The mixture uses log-transformed values and
    is initialised from the stored centres, so its components keep their segment IDs.
    """
    init_centres = inputs.centres(spark, data_dir)
    return mixture.soft_segments(
        inputs.materialise_values(spark, data_dir), init_centres
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's silhouette score and nearest alternative to their current segment.

    Scores range from -1 to 1. A negative score means the customer is closer on average to members
    of `neighbour_segment` than to their own segment. Many negative scores suggest a refit is due.
    """
    segments = inputs.read_segments(spark, data_dir)
    return silhouette.silhouettes(inputs.materialise_values(spark, data_dir), segments)
