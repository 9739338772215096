"""Queries for loading, cleaning and auditing invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.operators import cancellations, cleaning, file_audits, rfm
from tillscope.plans import inputs
from tillscope.sources.invoice_archive import restore_files
from tillscope.sources.invoice_files import read_invoice_files, stream_raw_lines
from tillscope.streaming.quarantine import InvoiceIngestionJob
from tillscope.support.workspace import Workspace


def read_retail_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every data line of the source CSV files as a typed row with its file name.

    The archive is restored to a directory and read like any other export. Blank lines and each
    file's header are skipped, and columns are mapped by position. A malformed numeric field becomes
    null without affecting the other fields, leaving validation to the cleaning step.
    """
    csv_dir = Workspace(spark, "read_files").path("files")
    restore_files(inputs.read_archive(spark, data_dir), csv_dir)
    return read_invoice_files(spark, csv_dir)


def load_csv_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source files as a stream and report line counts by file and outcome.

    Valid lines are appended to one table. Invalid lines are quarantined with their raw text and
    first rejection reason: `wrong_width`, `bad_number` or `not_clean`. Returns one row per file, in
    which the four outcome counts sum to `data_lines`.
    """
    workspace = Workspace(spark, "load_files")
    restore_files(inputs.read_archive(spark, data_dir), workspace.path("files"))
    job = InvoiceIngestionJob(spark, workspace.path("loader"))
    return job.catch_up(stream_raw_lines(spark, workspace.path("files"))).result()


def date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect whether each source file uses day-first or month-first dates.

    Cleaning assumes day-first dates, so lines from a month-first export are silently dropped or
    misdated. Each date is parsed with both formats, and the `verdict` is based on the dates that
    are valid in only one.
    """
    return file_audits.date_order_audit(inputs.read_file_lines(spark, data_dir))


def rfm_with_repaired_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM values from the source files after correcting month-first dates.

    Before cleaning, day and month are swapped throughout each file that `date_order_audit`
    classifies as month-first. Returns one row per customer with at least one valid line.
    """
    repaired_lines = file_audits.with_repaired_dates(
        inputs.read_file_lines(spark, data_dir)
    )
    return rfm.customer_values(cleaning.clean_lines(repaired_lines))


def resent_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files that duplicate another file under a different name.

    Ingestion tracks files by name, so these are double-counted. Returns one row per duplicate, with
    the first file by name that has the same data lines and the `surplus_revenue` of its valid lines.
    """
    return file_audits.find_duplicate_files(inputs.read_file_lines(spark, data_dir))


def clean_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that are valid purchases, with `total_price` and `invoiced_at`.

    A purchase has a positive quantity, a positive finite price, a customer ID and a valid date in
    the exact format `d/M/yyyy H:mm`. This excludes cancellations, adjustments and guest purchases.
    Duplicates are retained. All historical metrics are derived from these lines.
    """
    return inputs.history(spark, data_dir)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and customers remaining after each cleaning rule.

    Returns five rows, from raw input to cleaned output, each with the number of lines its rule
    drops. A spike in one of them signals an upstream export change before it shows in the segments.
    """
    return cleaning.cleaning_funnel(inputs.read_lines(spark, data_dir))


def repeated_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate invoice lines inflate each customer's monetary value.

    Cleaning retains lines that are identical in all eight columns, since they may be legitimate.
    For each customer with duplicates, this returns the spend before and after deduplication.
    """
    return cleaning.duplicate_line_impact(inputs.read_lines(spark, data_dir))


def monetary_net_of_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's gross and net spend by matching cancellations to purchases.

    Monetary value ignores cancellations, so a large cancelled order can still produce a top
    customer. Here a cancellation offsets previously purchased units of the same product and price;
    cancelled units with no matching purchase are counted as `unmatched_units`.
    """
    return cancellations.net_of_cancellations(inputs.read_lines(spark, data_dir))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned lines by invoice: timestamp, total, and line, product and unit counts.

    Returns one row per customer and invoice number, so a customer's row count is their frequency.
    """
    return rfm.invoice_totals(inputs.history(spark, data_dir))
