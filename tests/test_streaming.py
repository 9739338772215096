"""Test that streaming results are consistent across micro-batches, restarts and batch replays."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import StreamingQueryException

from tests import brute_force as brute, shops
from tests.comparing import assert_same_rows, run_sql
from tests.shops import LIVE_WEEK_START
from tillscope.operators.centres import Centres
from tillscope.plans import (
    inputs,
    live_figures,
    live_figures_sql,
    live_orders_sql,
    segmentation,
)
from tillscope.plans.inputs_sql import CUSTOMER_VALUES, ORDERS
from tillscope.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from tillscope.sinks.catalog import replace_table
from tillscope.sinks.commits import CommitFolder
from tillscope.sinks.releases import ReleaseStore
from tillscope.sources.messages import FolderLog
from tillscope.sources.replay import OrderedReplay, compute_slice_boundaries
from tillscope.streaming.alerts import ChurnReturnAlerts, SegmentMoves
from tillscope.streaming.conversions import LookupConversions, lookups_and_purchases
from tillscope.streaming.learning import DailyKMeansJob, OnlineKMeansJob
from tillscope.streaming.ledger import LiveCustomerValuesJob
from tillscope.streaming.nightly import NightlyRefitJob
from tillscope.streaming.release_tagging import ReleaseTaggingJob
from tillscope.streaming.resends import MessageDeduplicationJob
from tillscope.streaming.segment_activity import (
    LatestOrdersJob,
    SegmentBuyersJob,
    SegmentRevenueJob,
)
from tillscope.streaming.sessions import OrderSessionizationJob
from tillscope.streaming.tagging import (
    DeadLetterJob,
    OrderTaggingJob,
    PurchaseTaggingJob,
)
from tillscope.streaming.traffic import (
    HourlyOrdersJob,
    IngestDelayJob,
    LastHourEventsJob,
)
from tillscope.support.frames import create_small_dataframe
from tillscope.support.workspace import Workspace

# Chosen to fall mid-day, mid-hour and inside many sessions.
BATCH_BOUNDARIES = [
    LIVE_WEEK_START + timedelta(days=1, minutes=80),
    LIVE_WEEK_START + timedelta(days=4, minutes=130),
]


def delete_last_commit(job) -> None:
    """Delete the last checkpoint commit to simulate a crash just after a micro-batch's write."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        path.unlink()


@pytest.fixture
def interrupted(spark, odd_shop, tmp_path):
    """Run a job over the `odd_shop` messages in three micro-batches, replaying the second."""

    def run_job(job_class, *job_args, in_order=False, table=None):
        replay = OrderedReplay(
            inputs.read_messages(spark, odd_shop),
            "arrived_at",
            BATCH_BOUNDARIES,
            str(tmp_path),
        )
        for run_index, slice_index in enumerate([0, 1, 2] if in_order else [2, 0, 1]):
            replay.deliver(slice_index)
            job = job_class(spark, str(tmp_path / "job"), *job_args)
            job.serve_as(table).catch_up(replay.stream())
            if run_index == 1:
                delete_last_commit(job)
        return job

    return run_job


@pytest.fixture
def segments_table(spark, odd_shop):
    return inputs.register_segments_table(spark, odd_shop, Workspace(spark, "test"))


@pytest.fixture
def history(spark, odd_shop):
    return inputs.history(spark, odd_shop)


@pytest.fixture
def centres(spark, odd_shop):
    return inputs.centres(spark, odd_shop)


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log").mkdir()
    return FolderLog(str(tmp_path / "log"))


def publish_messages(log: FolderLog, *messages: tuple) -> None:
    staging_path = Path(log.folder, "_arriving")
    shops.write_table(staging_path, MESSAGE_SCHEMA, messages)
    staging_path.rename(Path(log.folder, f"{messages[0][0]}.parquet"))


def test_order_tagging(interrupted, odd_shop, segments_table):
    actual = interrupted(OrderTaggingJob, segments_table).result().drop("arrived_at")
    assert_same_rows(actual, run_sql(live_orders_sql.TAGGED_ORDERS, odd_shop))


def test_purchase_tagging_populates_catalog_table(
    spark, interrupted, odd_shop, segments_table
):
    interrupted(PurchaseTaggingJob, segments_table, table=f"{segments_table}_orders")
    actual = spark.table(f"{segments_table}_orders")
    assert_same_rows(actual, run_sql(live_orders_sql.TAGGED_PURCHASES, odd_shop))


def test_dead_letters_preserve_original_bytes(interrupted, odd_shop, segments_table):
    expected_sql = f"""SELECT letters.*, message_key, message_value
        FROM ({live_orders_sql.DEAD_LETTERS}) letters JOIN order_messages USING (message_id)"""
    assert_same_rows(
        interrupted(DeadLetterJob, segments_table).result(),
        run_sql(expected_sql, odd_shop),
    )


@pytest.mark.parametrize(
    "job_class, sql",
    [
        (MessageDeduplicationJob, live_orders_sql.ORDERS_WITHOUT_RESENDS),
        (HourlyOrdersJob, live_figures_sql.HOURLY_ORDERS),
        (LastHourEventsJob, live_figures_sql.LAST_HOUR_EVENTS),
    ],
    ids=["resends", "hourly", "last_hour"],
)
def test_stateful_jobs_match_reference_sql(interrupted, odd_shop, job_class, sql):
    assert_same_rows(interrupted(job_class).result(), run_sql(sql, odd_shop))


def test_ingest_delay(spark, interrupted, odd_shop):
    job = interrupted(IngestDelayJob)
    assert_same_rows(job.result(), job.aggregate(inputs.read_messages(spark, odd_shop)))


def test_latest_orders(interrupted, odd_shop, segments_table):
    actual = interrupted(LatestOrdersJob, segments_table).result()
    assert_same_rows(actual, run_sql(live_figures_sql.LATEST_ORDERS_FEED, odd_shop))


def test_order_sessionization(interrupted, odd_shop, segments_table):
    actual = interrupted(OrderSessionizationJob, segments_table).result()
    assert_same_rows(actual, run_sql(live_figures_sql.ORDER_SESSIONS, odd_shop))


def test_segment_revenue_records_each_late_order_once(
    interrupted, odd_shop, segments_table
):
    job = interrupted(SegmentRevenueJob, segments_table)
    expected = run_sql(live_figures_sql.SEGMENT_REVENUE, odd_shop)
    assert_same_rows(job.result(), expected)
    late_ids = [row.message_id for row in job.late_orders().collect()]
    assert (
        len(late_ids)
        == len(set(late_ids))
        == sum(expected["late_orders"].to_pylist())
        > 0
    )


def test_segment_buyers(spark, interrupted, odd_shop, segments_table, tmp_path):
    baseline_job = SegmentBuyersJob(spark, str(tmp_path / "at_once"), segments_table)
    baseline_job.catch_up(inputs.read_message_stream(spark, odd_shop))
    assert_same_rows(
        interrupted(SegmentBuyersJob, segments_table).result(), baseline_job.result()
    )


def test_live_customer_values_populate_catalog_table(
    spark, interrupted, odd_shop, history, workspace
):
    interrupted(
        LiveCustomerValuesJob,
        history,
        date(2011, 12, 17),
        table=workspace.table("live"),
    )
    actual = spark.table(workspace.table("live"))
    assert_same_rows(actual, run_sql(live_figures_sql.LIVE_CUSTOMER_VALUES, odd_shop))


def test_churn_return_alerts(interrupted, odd_shop, segments_table, history):
    actual = interrupted(
        ChurnReturnAlerts, segments_table, history, in_order=True
    ).result()
    assert_same_rows(actual, run_sql(live_figures_sql.CHURN_RETURN_ALERTS, odd_shop))


def test_segment_moves(interrupted, odd_shop, history, centres):
    actual = interrupted(SegmentMoves, history, centres, in_order=True).result()
    assert_same_rows(actual, run_sql(live_figures_sql.SEGMENT_MOVES, odd_shop))


@pytest.mark.parametrize(
    "job_class, tables", [(SegmentMoves, 1), (OnlineKMeansJob, 3), (DailyKMeansJob, 3)]
)
def test_recovers_from_crash_between_table_writes_in_micro_batch(
    spark, log, history, centres, tmp_path, monkeypatch, job_class, tables
):
    original_write = CommitFolder.write
    stream = log.stream(spark)
    timestamps = (LIVE_WEEK_START + timedelta(hours=5 * i) for i in range(8))
    publish_messages(
        log,
        *(
            shops.make_message(n, ts, 200 + n % 3, UnitPrice=900)
            for n, ts in enumerate(timestamps)
        ),
    )

    def write_then_crash(commits, name, rows):
        if not commits.has(name):
            original_write(commits, name, rows)
            raise OSError("crashed")

    def create_job(folder="job"):
        return job_class(spark, str(tmp_path / folder), history, centres)

    create_job()
    with monkeypatch.context() as patch:
        patch.setattr(CommitFolder, "write", write_then_crash)
        for _ in range(tables):
            with pytest.raises(StreamingQueryException, match="crashed"):
                create_job().catch_up(stream)
    actual = create_job().catch_up(stream).result()
    assert_same_rows(actual, create_job("undisturbed").catch_up(stream).result())
    assert not actual.isEmpty()


@pytest.mark.parametrize("customers", [100, 1000])
def test_micro_batch_updates_only_affected_state_keys(spark, log, tmp_path, customers):
    lines = [
        shops.make_invoice_line(customer, invoice)
        for customer in range(customers)
        for invoice in "AB"
    ]
    shop = shops.write_shop(tmp_path, retail_lines=lines)
    job = LiveCustomerValuesJob(
        spark, str(tmp_path / "job"), inputs.history(spark, shop)
    )
    query = job.start(log.stream(spark), interval="0 seconds")
    query.processAllAvailable()
    publish_messages(
        log,
        *(
            shops.make_message(n, LIVE_WEEK_START, InvoiceNo=invoice)
            for n, invoice in enumerate("AC")
        ),
    )
    query.processAllAvailable()
    query.stop()
    last_progress = [
        progress for progress in query.recentProgress if progress.numInputRows
    ][-1]
    [state] = last_progress.stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (2, 2 * customers + 1)
    assert {
        s.numInputRows for s in last_progress.sources if "/job/history" in s.description
    } == {0}
    assert job.result().where("customer_id = 1").first().frequency == 3


@pytest.mark.parametrize("job_class", [SegmentMoves, OnlineKMeansJob])
def test_running_totals_read_each_message_once(
    spark, log, history, centres, tmp_path, job_class
):
    job = job_class(spark, str(tmp_path / "job"), history, centres)
    publish_messages(
        log,
        *(
            shops.make_message(n, LIVE_WEEK_START, customer=200 + n % 3)
            for n in range(7)
        ),
    )
    query = job.start(log.stream(spark), interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    sources = (
        source for progress in query.recentProgress for source in progress.sources
    )
    assert sum(s.numInputRows for s in sources if log.folder in s.description) == 7


def test_running_and_restarted_jobs_use_refitted_segments(
    spark, log, history, workspace, tmp_path
):
    def replace_segments_and_publish_orders(day, *segment_ids):
        segments_df = create_small_dataframe(
            spark, list(enumerate(segment_ids)), "customer_id long, segment_id long"
        )
        replace_table(segments_df, table)
        arrived_at = LIVE_WEEK_START + timedelta(days=day)
        publish_messages(
            log,
            *(
                shops.make_message(10 * day + c, arrived_at, customer=c)
                for c in range(3)
            ),
        )

    def create_jobs():
        alerts_job = ChurnReturnAlerts(spark, f"{tmp_path}/alerts", table, history)
        return OrderTaggingJob(spark, f"{tmp_path}/tags", table), alerts_job

    table = workspace.table("segments")
    replace_segments_and_publish_orders(0, 0, 1, 1)
    queries = [
        job.start(log.stream(spark), interval="0 seconds") for job in create_jobs()
    ]
    for query in queries:
        query.processAllAvailable()
    replace_segments_and_publish_orders(1, 3, 0, 1)
    for query in queries:
        query.processAllAvailable()
        query.stop()
    replace_segments_and_publish_orders(2, 0, 0, 0)
    tagged_df, alerts_df = (
        job.catch_up(log.stream(spark)).result().sort("message_id")
        for job in create_jobs()
    )
    assert [row.segment_id for row in tagged_df.collect()] == [
        0,
        1,
        1,
        3,
        0,
        1,
        0,
        0,
        0,
    ]
    assert [row.message_id for row in alerts_df.collect()] == [0, 11, 22]


def test_conversions_prune_stored_events_by_time_range_after_pause(
    spark, log, tmp_path
):
    (tmp_path / "requests").mkdir()
    requests = spark.readStream.schema(REQUEST_SCHEMA).parquet(f"{tmp_path}/requests")
    job = LookupConversions(spark, str(tmp_path / "job"))
    events = lookups_and_purchases(requests, log.stream(spark))
    for hour in range(3):
        publish_messages(
            log, shops.make_message(hour, LIVE_WEEK_START + timedelta(hours=hour))
        )
        job.catch_up(events)
    assert spark.read.parquet(f"{job.folder}/events").count() == 3
    requested_at = LIVE_WEEK_START + timedelta(minutes=45)
    candidates_df = job.stored_events(
        False, requested_at, requested_at + timedelta(minutes=30)
    )
    assert {Path(file).parent.name for file in candidates_df.inputFiles()} == {"step=1"}
    shops.write_table(
        tmp_path / "requests" / "late", REQUEST_SCHEMA, [(7, requested_at, "1", None)]
    )
    assert job.catch_up(events).result().select(
        "request_id", "message_id"
    ).collect() == [(7, 1)]


@pytest.mark.parametrize("turns", [["r", "rm", "mm", "r"], ["mm", "r", "rr", "m"]])
def test_conversions_when_either_stream_runs_ahead(spark, odd_shop, tmp_path, turns):
    replays = {
        "r": OrderedReplay(
            inputs.requests(spark, odd_shop),
            "requested_at",
            BATCH_BOUNDARIES,
            f"{tmp_path}/r",
        ),
        "m": OrderedReplay(
            inputs.read_messages(spark, odd_shop),
            "arrived_at",
            BATCH_BOUNDARIES,
            f"{tmp_path}/m",
        ),
    }
    pending_slices = {name: iter(replay.slices) for name, replay in replays.items()}
    for run_index, stream_names in enumerate(turns):
        for name in stream_names:
            replays[name].deliver(next(pending_slices[name]))
        job = LookupConversions(spark, str(tmp_path / "job"))
        job.catch_up(
            lookups_and_purchases(replays["r"].stream(), replays["m"].stream())
        )
        if run_index == 1:
            delete_last_commit(job)
    assert_same_rows(
        job.result(), run_sql(live_figures_sql.LOOKUP_CONVERSIONS, odd_shop)
    )


def test_daily_kmeans_matches_brute_force(
    spark, interrupted, odd_shop, history, centres
):
    actual = interrupted(DailyKMeansJob, history, centres, in_order=True).result()
    assert_same_rows(live_figures.stream_centre_refresh(spark, odd_shop), actual)
    actual = actual.orderBy("refresh_date", "segment_id").toPandas()
    days = run_sql(
        "SELECT DISTINCT arrived_at::DATE FROM order_messages ORDER BY 1", odd_shop
    )[0]
    assert list(actual.refresh_date.unique()) == days.to_pylist()
    _, centroids, scales = brute.load_centroids(odd_shop)
    for day, rows in actual.groupby("refresh_date"):
        as_of_sql = live_figures_sql.LIVE_CUSTOMER_VALUES.replace(
            "2011-12-17", str(day)
        ).replace(
            "FROM order_messages",
            f"FROM order_messages WHERE arrived_at::DATE <= '{day}'",
        )
        features = brute.to_feature_matrix(run_sql(as_of_sql, odd_shop).to_pandas())
        cluster_sizes = np.bincount(
            brute.nearest(features, centroids, scales), minlength=len(centroids)
        )
        centroids = brute.update_centroids(features, centroids, scales)
        assert_array_equal(rows.customers, cluster_sizes)
        assert_allclose(brute.to_feature_matrix(rows), centroids)


def test_online_kmeans_tags_orders_without_lookahead(
    spark, interrupted, odd_shop, history, centres
):
    job = interrupted(OnlineKMeansJob, history, centres, in_order=True)
    running_totals_sql = f"""
        WITH {CUSTOMER_VALUES}, {ORDERS}
        SELECT live.message_id,
               coalesce(any_value(frequency), 0) + count(DISTINCT past.invoice_no) AS frequency,
               (coalesce(any_value(rfm.amount), 0) + coalesce(sum(past.amount), 0))::DOUBLE
                   AS monetary
        FROM live LEFT JOIN rfm USING (customer_id)
        LEFT JOIN purchases past ON past.customer_id = live.customer_id
             AND (past.arrived_at, past.message_id) <= (live.arrived_at, live.message_id)
        GROUP BY ALL"""
    actual = job.result()
    expected = run_sql(running_totals_sql, odd_shop)
    assert_same_rows(actual.select(expected.column_names), expected)
    segment_ids, _, scales = brute.load_centroids(odd_shop)
    centroids_by_cutoff = {
        row.learned_until: np.array(row.places) for row in job.models().collect()
    }
    for cutoff, orders in actual.toPandas().groupby("learned_until"):
        assert orders.arrived_at.between(
            cutoff, cutoff + timedelta(seconds=5), "left"
        ).all()
        assignments = brute.nearest(
            brute.to_feature_matrix(orders), centroids_by_cutoff[cutoff], scales
        )
        assert_array_equal(
            orders.segment_id,
            np.where(orders.monetary > 0, segment_ids[assignments], -1),
        )
    assert_same_rows(live_figures.stream_online_kmeans(spark, odd_shop), actual)


def test_online_kmeans_is_independent_of_batching_and_partitioning(
    spark, configure, odd_shop, history, centres, tmp_path
):
    def iter_cumulative_results(num_slices, num_partitions):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        boundaries = compute_slice_boundaries(
            spark, odd_shop, "order_messages", "arrived_at", num_slices
        )
        folder = f"{tmp_path}/{num_slices}"
        replay = OrderedReplay(
            inputs.read_messages(spark, odd_shop), "arrived_at", boundaries, folder
        )
        # Use long update intervals so that slice boundaries fall inside them.
        job = OnlineKMeansJob(
            spark, f"{folder}/job", history, centres, timedelta(hours=2)
        )
        for slice_index in replay.slices:
            replay.deliver(slice_index)
            yield set(job.catch_up(replay.stream()).result().collect())

    [expected] = iter_cumulative_results(1, num_partitions=5)
    for num_slices in (4, 7):
        *partial_results, final_result = iter_cumulative_results(
            num_slices, num_partitions=2
        )
        assert final_result == expected and all(
            rows < expected for rows in partial_results
        )


def test_online_kmeans_updates_centroids_decays_weights_and_ignores_outliers(
    spark, log, empty_shop, tmp_path
):
    days_and_prices = [(0, 10.0), (1, 40.0), (1, 1e9), (2, 0.0)]
    initial_centroids = Centres(
        (0, 1), np.array([[0, 1, 0.0], [0, 1, 500.0]]), np.full((2, 3), 100.0)
    )
    publish_messages(
        log,
        *(
            shops.make_message(
                n, LIVE_WEEK_START + timedelta(days=day), customer=n, UnitPrice=price
            )
            for n, (day, price) in enumerate(days_and_prices)
        ),
    )
    history = inputs.history(spark, empty_shop)
    job = OnlineKMeansJob(
        spark, f"{tmp_path}/job", history, initial_centroids, start_weight=1
    )
    models = job.catch_up(log.stream(spark)).models().orderBy("learned_until").collect()
    assert [model.weights for model in models] == [[1, 1], [1, 0.5], [1, 0.25]]
    monetary_values = [[centroid[2] for centroid in model.places] for model in models]
    assert monetary_values == [[0, 500], [5, 500], [22.5, 500]]


def test_nightly_refit_uses_all_data_from_previous_days(
    spark, interrupted, odd_shop, history, centres, settings
):
    tables = settings.values_table, settings.segments_table
    job = interrupted(NightlyRefitJob, history, centres, *tables, in_order=True)
    assert_same_rows(job.orders(), inputs.orders(spark, odd_shop))
    orders, (segment_ids, centroids, _) = job.orders().toPandas(), brute.load_centroids(
        odd_shop
    )
    days = run_sql(
        "SELECT DISTINCT arrived_at::DATE FROM order_messages ORDER BY 1", odd_shop
    )[0]
    expected = []
    for day in days.to_pylist():
        as_of_sql = live_figures_sql.LIVE_CUSTOMER_VALUES.replace(
            "2011-12-17", str(day)
        ).replace(
            "FROM order_messages",
            f"FROM order_messages WHERE arrived_at::DATE < '{day}'",
        )
        rfm = run_sql(as_of_sql, odd_shop).to_pandas().drop(columns="live_orders")
        features = brute.to_feature_matrix(rfm)
        scales = features.std(axis=0, ddof=1)
        for _ in range(20):
            previous_centroids = centroids
            centroids = brute.update_centroids(features, centroids, scales)
            if (
                np.linalg.norm((centroids - previous_centroids) / scales, axis=1).max()
                <= 1e-4
            ):
                break
        rfm["segment_id"] = segment_ids[brute.nearest(features, centroids, scales)]
        daily_orders = orders[orders.arrived_at.dt.date == day]
        expected.append(daily_orders.merge(rfm).assign(refit_date=day))
    expected = pa.table(pd.concat(expected, ignore_index=True)).select(
        job.result().columns
    )
    assert_same_rows(job.result(), expected)
    assert_same_rows(segmentation.nightly_refit_job(spark, odd_shop), expected)
    serving_df = spark.table(tables[0]).join(spark.table(tables[1]), "customer_id")
    assert_same_rows(serving_df, pa.table(rfm))


def test_watermark_evicts_old_state_but_preserves_stored_totals(spark, log, tmp_path):
    table = Workspace(spark, "test").table("last_hour")
    job = LastHourEventsJob(spark, str(tmp_path / "job"), lateness="1 hour").serve_as(
        table
    )
    query = job.start(log.stream(spark), interval="0 seconds")
    for message_id, minutes in enumerate([0, 300, 299]):
        publish_messages(
            log,
            shops.make_message(
                message_id, LIVE_WEEK_START + timedelta(minutes=minutes)
            ),
        )
        query.processAllAvailable()
    query.stop()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    window_ends = (
        bucket_start + 5 * i for bucket_start in (0, 295, 300) for i in range(1, 13)
    )
    expected = Counter(LIVE_WEEK_START + timedelta(minutes=end) for end in window_ends)
    assert dict(spark.table(table).collect()) == expected


def test_deduplicates_messages_only_within_watermark(spark, log, tmp_path):
    job = MessageDeduplicationJob(spark, str(tmp_path / "job"), remember_for="1 hour")
    payload_a, payload_b = (
        shops.make_message(0, LIVE_WEEK_START, customer)[2:] for customer in (1, 2)
    )
    half_hour_later = LIVE_WEEK_START + timedelta(minutes=30)
    next_day = LIVE_WEEK_START + timedelta(days=1)
    publish_messages(
        log,
        (1, LIVE_WEEK_START, *payload_a),
        (2, half_hour_later, *payload_a),
        (3, next_day, *payload_b),
    )
    job.catch_up(log.stream(spark))
    publish_messages(log, (4, next_day, *payload_a), (5, next_day, *payload_b))
    deduplicated_rows = job.catch_up(log.stream(spark)).result().collect()
    assert sorted(row.customer_id for row in deduplicated_rows) == [1, 1, 2]


def test_console_sink_writes_no_output_files_or_checkpoint(
    spark, log, segments_table, tmp_path, capsys
):
    publish_messages(log, shops.make_message(1, LIVE_WEEK_START))
    query = OrderTaggingJob(spark, str(tmp_path / "job"), segments_table).watch(
        log.stream(spark)
    )
    query.processAllAvailable()
    query.stop()
    assert capsys.readouterr().out.count("|Albermark|") == 1
    assert not (tmp_path / "job").exists()


def test_skips_backlog_only_on_first_start(spark, log, segments_table, tmp_path):
    def run_job():
        job = OrderTaggingJob(spark, str(tmp_path / "job"), segments_table)
        job.skip_backlog(log.stream(spark))
        return [
            row.message_id for row in job.catch_up(log.stream(spark)).result().collect()
        ]

    publish_messages(log, shops.make_message(1, LIVE_WEEK_START))
    assert run_job() == []
    publish_messages(log, shops.make_message(2, LIVE_WEEK_START))
    assert run_job() == [2]


def test_running_stream_uses_new_releases(spark, log, tmp_path):
    serving_table = Workspace(spark, "test").table("segments")
    store = ReleaseStore(spark, str(tmp_path / "releases"), serving_table)
    job = ReleaseTaggingJob(spark, str(tmp_path / "job"), store)
    query = job.start(log.stream(spark), interval="0 seconds")
    for day, release in enumerate([[(1, 0), (2, 0)], [(1, 3)]]):
        released_at = LIVE_WEEK_START + timedelta(days=day)
        store.publish(
            create_small_dataframe(
                spark, release, "customer_id bigint, segment_id bigint"
            ),
            released_at,
        )
        assert (
            sorted(row[:2] for row in spark.table(serving_table).collect()) == release
        )
        pre_release_message = shops.make_message(
            10 * day, released_at - timedelta(microseconds=1)
        )
        publish_messages(
            log,
            pre_release_message,
            *(
                shops.make_message(10 * day + c, released_at, customer=c)
                for c in (1, 2)
            ),
        )
        query.processAllAvailable()
    query.stop()
    delete_last_commit(job)
    tagged_df = (
        job.catch_up(log.stream(spark)).result().select("message_id", "segment_id")
    )
    assert sorted(tagged_df.collect()) == [(1, 0), (2, 0), (10, 0), (11, 3)]
