"""End-to-end CLI tests, from input files and message logs to output tables and lookup responses."""

import json

import pytest

from tests import shops
from tests.comparing import assert_same_rows, run_sql
from tillscope import cli
from tillscope.cli.live_jobs import STREAMING_JOBS
from tillscope.jobs.segment_history import SegmentHistory
from tillscope.plans import customers_sql, dashboard_sql, inputs, live_figures_sql
from tillscope.plans.registry import named_queries
from tillscope.schemas import TABLE_SCHEMAS
from tillscope.sinks.catalog import replace_table
from tillscope.sinks.releases import ReleaseStore
from tillscope.support.workspace import Workspace


def run(command):
    cli.main(command.split())


def test_cli_end_to_end(spark, settings, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    lines = (f"A{n},S,MUG,{n},2012-01-{n:02},2.5,{n % 7},X\n" for n in range(1, 29))
    (tmp_path / "files" / "till.csv").write_text("header\n" + "".join(lines))
    input_args = f"--input {tmp_path}/files --date-pattern yyyy-MM-dd"
    segment_args = f"--segments-table {settings.segments_table}"
    table_args = f"--values-table {settings.values_table} {segment_args}"
    log_args = f"--log-folder {tmp_path}/log"

    run(f"segment {input_args} {table_args} --k 2 --seed 5 --reference-date 2012-02-01")
    assert (0, 4, 4, 175.0) in spark.table(settings.values_table).collect()
    segment_by_customer = dict(spark.table(settings.segments_table).collect())

    run(f"summary {table_args} --output {tmp_path}/summary")
    text = "".join(path.read_text() for path in sorted(tmp_path.glob("summary/part-*")))
    assert [json.loads(line)["segment_id"] for line in text.splitlines()] == [0, 1]

    for _ in ("backlog", "new orders"):
        run(f"publish {input_args} {log_args}")
        run(f"tag {log_args} {segment_args} --output {tmp_path}/tagging --once")
    tagged = spark.read.parquet(f"{tmp_path}/tagging/output").collect()
    assert len(tagged) == 28
    assert all(row.segment_id == segment_by_customer[row.customer_id] for row in tagged)

    run(f"dashboard {table_args} {log_args} --output {tmp_path}/dashboard")
    headline = spark.read.json(f"{tmp_path}/dashboard/headline").first()
    assert (headline.total_customers, headline.events_last_hour) == (7, 56)

    capsys.readouterr()
    run(f"lookup {segment_args} --customer-id 3")
    assert json.loads(capsys.readouterr().out)["segment_id"] == segment_by_customer[3]

    # The second request simulates a SQL injection attempt.
    requests = [
        (1, shops.LIVE_WEEK_START, "3", "20"),
        (2, shops.LIVE_WEEK_START, "3 OR 1=1", None),
    ]
    shops.write_table(tmp_path / "requests", TABLE_SCHEMAS["lookup_requests"], requests)
    run(
        f"lookups {segment_args} --requests {tmp_path}/requests --output {tmp_path}/answers"
    )
    responses = spark.read.json(f"{tmp_path}/answers").select(
        "request_id", "segment_id"
    )
    assert dict(responses.collect()) == {1: segment_by_customer[3], 2: -1}

    orders_table = f"{settings.segments_table}_orders"
    run(
        f"all-layers {input_args} {table_args} {log_args} --orders-table {orders_table} --output {tmp_path}/all"
    )
    assert spark.table(orders_table).count() == 56


def test_cli_lists_and_runs_named_queries(spark, odd_shop, tmp_path, capsys):
    cli.main(["list"])
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert listed.keys() == named_queries().keys() and "None" not in listed.values()
    cli.main(
        ["query", "customer_rfm", "--data-dir", odd_shop, "--output", f"{tmp_path}/out"]
    )
    expected = run_sql(customers_sql.CUSTOMER_RFM, odd_shop)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_load_merge_and_backfill_commands(spark, settings, tmp_path):
    for folder, day in (("first", 1), ("second", 5)):
        (tmp_path / folder).mkdir()
        line = f"A{day},S,MUG,2,{day}/1/2012 9:00,2.5,7,X"
        (tmp_path / folder / "a.csv").write_text(f"header\n{line}")
    history_args = f"--input {tmp_path}/loaded/accepted --input-format parquet"

    run(f"load --inbox {tmp_path}/first --output {tmp_path}/loaded --once")
    run(
        f"merge {history_args} --inbox {tmp_path}/second --output {tmp_path}/merged --once "
        f"--reference-date 2012-01-08 --table {settings.values_table}"
    )
    assert spark.table(settings.values_table).collect() == [(7, 3, 2, 10.0)]
    run(f"backfill 2012-01-03 {history_args} --output {tmp_path}/snapshots")
    assert spark.read.parquet(f"{tmp_path}/snapshots").first()[:4] == (7, 2, 1, 5.0)


def test_release_updates_serving_table_and_history(
    spark, odd_shop, workspace, tmp_path
):
    segments_table = inputs.register_segments_table(spark, odd_shop, workspace)
    serving_table = workspace.table("served")
    for _ in ("first run", "rerun"):
        run(
            f"release --segments-table {segments_table} --at 2012-01-01T06:00 --table {serving_table} "
            f"--releases {tmp_path}/releases --history {tmp_path}/history"
        )
    history = SegmentHistory(spark, f"{tmp_path}/history").read()
    for actual in (spark.table(serving_table), history):
        assert_same_rows(
            actual.select("customer_id", "segment_id"), spark.table(segments_table)
        )


def test_streaming_lookups_and_conversions_match_reference_sql(
    spark, odd_shop, workspace, tmp_path
):
    segments_table = inputs.register_segments_table(spark, odd_shop, workspace)
    for command, sql in [
        (f"answer --segments-table {segments_table}", dashboard_sql.CUSTOMER_LOOKUPS),
        (
            f"conversions --log-folder {odd_shop}/order_m*",
            live_figures_sql.LOOKUP_CONVERSIONS,
        ),
    ]:
        name = command.split()[0]
        run(
            f"{command} --requests {odd_shop}/lookup_r* --output {tmp_path}/{name} "
            f"--once --table {workspace.table(name)}"
        )
        assert_same_rows(spark.table(workspace.table(name)), run_sql(sql, odd_shop))


@pytest.fixture(scope="module")
def live_options(spark, tmp_path_factory):
    """Return CLI options for a dataset with a single lapsed customer who places a new order."""
    folder = tmp_path_factory.mktemp("live")
    workspace = Workspace(spark, "test")
    data_dir = shops.write_shop(
        folder,
        retail_lines=[shops.make_invoice_line(at="1/1/2010 9:00")],
        order_messages=[
            shops.make_message(1, shops.LIVE_WEEK_START),
            (2, shops.LIVE_WEEK_START, None, None),
        ],
        customer_segments=[(1, 0)],
    )
    segments_table = inputs.register_segments_table(spark, data_dir, workspace)
    centroids_table = workspace.table("centres")
    replace_table(inputs.centres(spark, data_dir).to_table(spark), centroids_table)
    ReleaseStore(spark, f"{folder}/releases").publish(
        spark.table(segments_table), shops.LIVE_WEEK_START
    )
    return {
        "log": f"--log-folder {data_dir}/order_m*",
        "segments": f"--segments-table {segments_table}",
        "values": f"--values-table {workspace.table('values')}",
        "history": f"--input {data_dir}/retail_lines.parquet --input-format parquet",
        "centres": f"--centres-table {centroids_table}",
        "releases": f"--releases {folder}/releases",
    }


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_every_streaming_job_runs_from_cli(spark, live_options, workspace, job):
    options = " ".join(
        live_options.get(name, "") for name in ("log", *STREAMING_JOBS[job].inputs)
    )
    result_table = workspace.table("result")
    run(
        f"stream {job} {options} --output {workspace.folder} --once --table {result_table}"
    )
    assert spark.table(result_table).count() == {
        "last-hour": 12,
        "daily-centres": 4,
    }.get(job, 1)


@pytest.mark.parametrize("command", ["", "tag", "stream", "stream ingest-delay"])
def test_help_is_shown(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(f"{command} --help")
    assert capsys.readouterr().out.startswith(f"usage: tillscope {command}")
