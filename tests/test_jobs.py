"""End-to-end tests for the batch and streaming jobs."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import raise_error

from tests import brute_force as brute, shops
from tests.comparing import assert_same_rows, run_sql
from tillscope.jobs import segmentation as segmentation_job
from tillscope.jobs.all_layers import run_all_layers
from tillscope.jobs.segmentation import segment_customers
from tillscope.jobs.serving import export_dashboard
from tillscope.jobs.snapshots import backfill_snapshots
from tillscope.plans import customers_sql, inputs, segmentation
from tillscope.plans.inputs_sql import CSV_LINES, CUSTOMER_VALUES, ORDERS
from tillscope.schemas import MESSAGE_SCHEMA
from tillscope.sinks.catalog import TableWriteError, replace_table
from tillscope.sources.invoice_archive import restore_files
from tillscope.sources.invoice_files import stream_invoice_files, stream_raw_lines
from tillscope.streaming.ledger import InvoiceFileMergeJob
from tillscope.streaming.quarantine import InvoiceIngestionJob
from tillscope.support.frames import create_small_dataframe


def test_batch_job_clusters_customers_from_invoice_files(spark, shop):
    rfm_cte = CUSTOMER_VALUES.replace("FROM retail_lines", "FROM csv_lines")
    expected = run_sql(
        f"WITH {CSV_LINES}, {rfm_cte} SELECT * EXCLUDE (amount) FROM rfm", shop
    )
    actual = segmentation.batch_segmentation_job(spark, shop)
    assert_same_rows(actual.drop("segment_id"), expected)
    actual = actual.toPandas()
    features = brute.scale_features(brute.to_feature_matrix(actual))
    nearest_centroid_rate, cost = brute.evaluate_clustering(features, actual.segment_id)
    assert set(actual.segment_id) == {0, 1, 2, 3}
    assert nearest_centroid_rate >= 0.8 and cost <= 0.65 * brute.total_sum_of_squares(
        features
    )


def test_batch_job_returns_report_and_rerun_overwrites_both_tables(
    spark, odd_shop, settings
):
    lines_df = inputs.read_lines(spark, odd_shop)
    report = segment_customers(lines_df, settings)
    top_spenders = run_sql(customers_sql.TOP_CUSTOMERS_BY_SPEND, odd_shop).sort_by(
        "spend_rank"
    )
    assert report.clean_lines == inputs.history(spark, odd_shop).count()
    assert [row.customer_id for row in report.top_spenders] == top_spenders[
        "customer_id"
    ].to_pylist()
    assert len(report.some_assignments) == 5

    segment_customers(lines_df.where("customer_id IN (1, 2)"), settings)
    for table in (settings.values_table, settings.segments_table):
        assert sorted(row.customer_id for row in spark.table(table).collect()) == [1, 2]


def test_failed_table_write_leaves_both_tables_unchanged(
    spark, odd_shop, settings, monkeypatch
):
    def failing_with_segment(values, *_):
        return values.withColumn("segment_id", raise_error("lost").cast("bigint"))

    lines_df = inputs.read_lines(spark, odd_shop)
    segment_customers(lines_df.where("customer_id = 1"), settings)
    monkeypatch.setattr(segmentation_job, "with_segment", failing_with_segment)
    with pytest.raises(TableWriteError, match=settings.segments_table):
        segment_customers(lines_df, settings)
    assert spark.table(settings.values_table).count() == 1
    assert spark.table(settings.segments_table).count() == 1


def test_bucketed_tables_join_without_shuffle_and_lookup_prunes_buckets(
    spark, as_if_large, odd_shop, settings, plan_of
):
    lines_df = inputs.read_lines(spark, odd_shop)
    settings = replace(settings, buckets=4)
    segment_customers(lines_df.where("customer_id = 1"), settings)
    report = segment_customers(lines_df, settings)
    rfm_df = spark.table(settings.values_table)
    segments_df = spark.table(settings.segments_table)
    assert report.clean_lines == inputs.history(spark, odd_shop).count()
    joined_df = rfm_df.join(segments_df, "customer_id").drop("segment_id")
    assert "Exchange" not in plan_of(joined_df)
    assert_same_rows(joined_df, run_sql(customers_sql.CUSTOMER_RFM, odd_shop))
    scans = (segments_df, segments_df.where("customer_id = 1"))
    assert [scan.rdd.getNumPartitions() for scan in scans] == [4, 1]
    segment_customers(lines_df, replace(settings, buckets=8))
    assert spark.table(settings.segments_table).rdd.getNumPartitions() == 8
    assert len(spark.catalog.listTables(settings.values_table.split(".")[0])) == 2


def test_replacing_existing_tables_leaves_no_stale_rows(spark, odd_shop):
    actual_df = segmentation.replace_existing_tables(spark, odd_shop)
    expected_df = segmentation.batch_segmentation_job(spark, odd_shop)
    assert_same_rows(
        actual_df.where("outcome != 'removed'").select(expected_df.columns), expected_df
    )
    previous_sql = f"""WITH {CUSTOMER_VALUES}
        SELECT customer_id, monetary AS old_monetary, segment_id AS old_segment_id
        FROM rfm FULL JOIN customer_segments USING (customer_id)"""
    previous_df = actual_df.where("outcome != 'added'").select(
        "customer_id", "old_monetary", "old_segment_id"
    )
    assert_same_rows(previous_df, run_sql(previous_sql, odd_shop))


def test_dashboard_export_reflects_current_table_contents(spark, settings, tmp_path):
    def export_and_read(rfm_rows, segment_rows):
        schema = "customer_id bigint, recency int, frequency bigint, monetary double"
        replace_table(
            create_small_dataframe(spark, rfm_rows, schema), settings.values_table
        )
        schema = "customer_id bigint, segment_id bigint"
        replace_table(
            create_small_dataframe(spark, segment_rows, schema), settings.segments_table
        )
        output_dir = tmp_path / "dashboard"
        export_dashboard(
            settings.values_table, settings.segments_table, messages_df, str(output_dir)
        )
        return {
            section_dir.name: [
                list(json.loads(line).values())
                for file in sorted(section_dir.glob("part-*"))
                for line in file.read_text().splitlines()
            ]
            for section_dir in output_dir.iterdir()
        }

    messages_df = create_small_dataframe(
        spark, [shops.make_message(1, shops.LIVE_WEEK_START)], MESSAGE_SCHEMA
    )
    rfm_rows = [
        (1, 10, 1, 1.0),
        (2, 15, 2, 1.01),
        (3, 1, 9, 5000),
        (4, 2, 8, 7000),
        (5, 0, 1, 1),
    ]
    assert export_and_read(rfm_rows, [(1, 0), (2, 0), (3, 3), (4, 3), (6, 1)]) == {
        "summary": [
            [0, 2, 12.5, 1.5, 1.01, "Churn Risk"],
            [3, 2, 1.5, 8.5, 6000, "High Value VIP"],
        ],
        "charts": [[0, "Cluster 0", 2, 0.5, 1.01], [3, "Cluster 3", 2, 0.5, 6000]],
        "headline": [[4, 3000.51, "4", "$3000.51", 1]],
    }
    empty_dashboard = {
        "summary": [],
        "charts": [],
        "headline": [[0, None, "0", None, 1]],
    }
    assert export_and_read(rfm_rows, []) == empty_dashboard


def test_all_layers_label_segments_and_tag_each_order_once(
    spark, shop, workspace, settings
):
    lines_df = inputs.read_lines(spark, shop)
    messages_df = inputs.read_message_stream(spark, shop)
    args = (
        lines_df,
        messages_df,
        settings,
        workspace.table("orders"),
        workspace.folder,
    )
    first_result = run_all_layers(*args).toArrow()
    assert_same_rows(run_all_layers(*args), first_result)

    expected_sql = f"""
        WITH {CUSTOMER_VALUES}, {ORDERS}
        SELECT customer_id, recency, frequency, monetary, count(message_id) AS live_orders,
               round(coalesce(sum(live.amount), 0), 4)::DOUBLE AS live_revenue
        FROM rfm LEFT JOIN live USING (customer_id) GROUP BY ALL"""
    assert_same_rows(
        first_result.drop(["segment_id", "description"]), run_sql(expected_sql, shop)
    )
    means = first_result.to_pandas().groupby(["segment_id", "description"]).mean()
    assert means.monetary.idxmax() == (3, "High Value VIP")
    assert means.drop(3).recency.idxmax() == (0, "Churn Risk")
    assert means.drop([3, 0]).frequency.idxmax() == (1, "Loyal / Frequent")


def test_backfill_rerun_overwrites_only_requested_snapshot(spark, odd_shop, tmp_path):
    def backfill(lines_df, *snapshot_dates):
        snapshots_df = backfill_snapshots(lines_df, snapshot_dates, str(tmp_path))
        return dict(snapshots_df.groupBy("snapshot_date").count().collect())

    history_df = inputs.history(spark, odd_shop)
    may = date(2011, 5, 1)
    june = date(2011, 6, 1)
    initial_counts = backfill(history_df, may, june)
    assert backfill(history_df.where("customer_id = 0"), june) == {
        may: initial_counts[may],
        june: 1,
    }
    assert backfill(history_df.where("customer_id = 71"), june) == {
        may: initial_counts[may]
    }


def test_merges_each_file_once_without_rereading_history(spark, odd_shop, tmp_path):
    def run_merge(history_df):
        job = InvoiceFileMergeJob(spark, str(tmp_path / "job"), history_df)
        return (
            job.catch_up(stream_invoice_files(spark, str(input_dir))).result().collect()
        )

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("header\nN1,S,MUG,2,1/1/2011 9:00,1.5,71,X\n")
    history_df = inputs.history(spark, odd_shop).where("customer_id = 71")
    unreadable_df = history_df.where(raise_error("read again").cast("boolean"))
    assert run_merge(history_df) == run_merge(unreadable_df) == [(71, 9, 1, 4.0)]
    (input_dir / "b.csv").write_text("header\nN1,S,MUG,1,9/12/2011 9:00,1.5,71,X\n")
    assert run_merge(unreadable_df) == [(71, 1, 1, 5.5)]


def test_redelivered_files_are_deduplicated_by_name_and_content(
    spark, empty_shop, tmp_path
):
    def deliver_file(folder, file_name, quantity=2):
        lines = [b"header", *[b"N1,S,MUG,%d,1/12/2011 9:00,1.5,71,X" % quantity] * 5]
        rows = [
            (file_name, line_no, shops.LIVE_WEEK_START, line)
            for line_no, line in enumerate(lines)
        ]
        archive_df = spark.createDataFrame(
            rows, inputs.read_archive(spark, empty_shop).schema
        )
        restore_files(archive_df, f"{input_dir}/{folder}", lines_per_part=2)

    def run_jobs():
        merge_job = InvoiceFileMergeJob(
            spark, f"{tmp_path}/merge", inputs.history(spark, empty_shop)
        )
        ingestion_job = InvoiceIngestionJob(spark, f"{tmp_path}/load").catch_up(
            stream_raw_lines(spark, input_dir)
        )
        rfm_df = merge_job.catch_up(stream_invoice_files(spark, input_dir)).result()
        return rfm_df.collect(), ingestion_job.accepted().count()

    input_dir = f"{tmp_path}/inbox"
    deliver_file("first", "a.csv")
    deliver_file("again_at_once", "a.csv")
    assert run_jobs() == ([(71, 9, 1, 15.0)], 5)
    deliver_file("again_later", "a.csv")
    assert run_jobs() == ([(71, 9, 1, 15.0)], 5)
    deliver_file("renamed", "b.csv")
    assert run_jobs() == ([(71, 9, 1, 30.0)], 10)
    deliver_file("name_used_again", "a.csv", quantity=4)
    assert run_jobs() == ([(71, 9, 1, 60.0)], 15)


def test_merge_reads_each_input_line_once(spark, tmp_path):
    # Synthetic lines: a duplicate, an existing invoice, missing keys, a bad date and a bad number.
    lines = [
        *["N1,S,MUG,2,1/12/2011 9:00,1.5,1,X"] * 2,
        "A,S,MUG,1,2/12/2011 9:00,1.5,1,X",
        ",S,MUG,1,3/12/2011 9:00,1.5,2,X",
        "N2,S,MUG,1,3/12/2011 9:00,1.5,,X",
        "N3,S,MUG,1,31/2/2011 9:00,1.5,1,X",
        "N4,S,MUG,3 pcs,3/12/2011 9:00,1.5,1,X",
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join(["header", *lines]))
    (input_dir / "empty.csv").write_text("header\n")
    history_df = inputs.history(
        spark, shops.write_shop(tmp_path, retail_lines=[shops.make_invoice_line()])
    )
    job = InvoiceFileMergeJob(spark, str(tmp_path / "job"), history_df)
    query = job.start(stream_invoice_files(spark, str(input_dir)), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert sorted(job.result().collect()) == [(1, 8, 2, 8.5), (2, 7, 0, 1.5)]
    sources = (
        source for progress in query.recentProgress for source in progress.sources
    )
    assert sum(
        s.numInputRows for s in sources if str(input_dir) in s.description
    ) == len(lines)
