"""Tests for ingesting invoice files and restoring them from the archive."""

import os
from collections import defaultdict
from datetime import datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows
from tillscope.operators.file_audits import find_duplicate_files, with_repaired_dates
from tillscope.plans import inputs
from tillscope.sinks.commits import CommitFolder
from tillscope.sources.invoice_archive import archived_lines, restore_files
from tillscope.sources.invoice_files import read_invoice_files, stream_raw_lines
from tillscope.streaming.quarantine import InvoiceIngestionJob

# Synthetic lines: one valid line, plus examples of each rejection reason.
VALID_LINE = 'A1,S,"CAFÉ, MUG 9""",2,13/12/2010 8:26,2.5,17,Côte Verte'
REJECTED_LINES = {
    ' "A2",S,MUG': "wrong_width",
    "," * 30_000: "wrong_width",
    'A3,S,"MUG, RED",3 pcs,13/12/2010 8:26,£2.5,17,X ': "bad_number",
    "C4,S,MUG,-1,13/12/2010 8:26,2.5,17,X": "not_clean",
}


def deliver(path, *lines):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("\r\n".join(["", "Any,Header", *lines]).encode("latin-1"))


def test_reads_columns_by_position_and_preserves_text(spark, tmp_path):
    deliver(tmp_path / "till 1+2 100%.csv", VALID_LINE)
    [row] = read_invoice_files(spark, str(tmp_path)).collect()
    assert row.file_name == "till 1+2 100%.csv"
    assert row[1:] == (
        "A1",
        "S",
        'CAFÉ, MUG 9"',
        2,
        "13/12/2010 8:26",
        2.5,
        17,
        "Côte Verte",
    )


def test_files_are_restored_byte_for_byte(spark, odd_shop, tmp_path):
    archive_df = inputs.read_archive(spark, odd_shop)
    expected = defaultdict(bytes)
    for row in archive_df.orderBy("line_no").collect():
        expected[row.file_name] += row.raw_line + b"\n"
    assert len(restore_files(archive_df, str(tmp_path / "files"))) == 3
    restored = {}
    for path in tmp_path.rglob("part-*"):
        encoded_name = path.parent.stem.removeprefix("parts_of=")
        restored[unquote_plus(encoded_name.replace("~", "%"))] = path.read_bytes()
    assert restored == expected


def test_multipart_restore_preserves_lines(spark, odd_shop, tmp_path):
    archive_df = inputs.read_archive(spark, odd_shop).filter("line_no < 12")
    restore_files(archive_df, str(tmp_path / "files"), lines_per_part=2)
    lines_df = read_invoice_files(spark, str(tmp_path / "files"))
    assert max(path.read_bytes().count(b"\n") for path in tmp_path.rglob("part-*")) == 3
    assert_same_rows(lines_df, archived_lines(archive_df))


def test_ingestion_quarantines_raw_rejected_lines_and_loads_each_file_once(
    spark, tmp_path
):
    def run_ingestion():
        job = InvoiceIngestionJob(spark, str(tmp_path / "loader"))
        return job.catch_up(stream_raw_lines(spark, str(tmp_path / "inbox")))

    deliver(tmp_path / "inbox" / "first.csv", VALID_LINE, *REJECTED_LINES)
    run_ingestion()
    deliver(tmp_path / "inbox" / "second.csv", VALID_LINE)
    deliver(tmp_path / "inbox" / "third.csv")
    old_mtime = datetime(2011, 1, 1).timestamp()
    os.utime(tmp_path / "inbox" / "second.csv", (old_mtime, old_mtime))
    job = run_ingestion()
    assert sorted(job.result().collect()) == [
        ("first.csv", 5, 2, 1, 1, 1),
        ("second.csv", 1, 0, 0, 0, 1),
        ("third.csv", 0, 0, 0, 0, 0),
    ]
    assert sorted(job.quarantine().collect()) == [
        ("first.csv", *item) for item in REJECTED_LINES.items()
    ]
    assert [row.quantity for row in job.accepted().collect()] == [2, 2]


def test_ingestion_counts_outcomes_without_extra_scan(spark, tmp_path, monkeypatch):
    original_write = CommitFolder.write
    writes_from_cache = []

    def spy_write(commits, name, df):
        if "InMemoryRelation" in df._jdf.queryExecution().optimizedPlan().toString():
            writes_from_cache.append(commits.location(name).split("/")[-2])
        original_write(commits, name, df)

    monkeypatch.setattr(CommitFolder, "write", spy_write)
    input_dir = tmp_path / "inbox"
    for folder in (input_dir, input_dir / "again"):
        deliver(folder / "a.csv", VALID_LINE, VALID_LINE, "", "," * 7, *REJECTED_LINES)
    deliver(input_dir / "other_content" / "a.csv", VALID_LINE)
    deliver(input_dir / "b.csv")
    job = InvoiceIngestionJob(spark, str(tmp_path / "loader"))
    job.catch_up(stream_raw_lines(spark, str(input_dir)))
    assert sorted(job.result().collect()) == [
        ("a.csv", 8, 2, 1, 2, 3),
        ("b.csv", 0, 0, 0, 0, 0),
    ]
    assert (job.accepted().count(), job.quarantine().count()) == (3, 5)
    assert writes_from_cache == ["files", "accepted", "quarantine"]


def test_ingestion_recovers_counts_after_failed_write(spark, tmp_path, monkeypatch):
    original_write = CommitFolder.write

    def fail_on_counts_write(commits, name, df):
        if "/counts/" in commits.location(name):
            raise OSError("crashed")
        original_write(commits, name, df)

    def run_ingestion():
        job = InvoiceIngestionJob(spark, str(tmp_path / "loader"))
        return job.catch_up(stream_raw_lines(spark, str(tmp_path / "inbox")))

    deliver(tmp_path / "inbox" / "a.csv", VALID_LINE, *REJECTED_LINES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(CommitFolder, "write", fail_on_counts_write)
        run_ingestion()
    assert run_ingestion().result().collect() == [("a.csv", 5, 2, 1, 1, 1)]


def test_duplicate_files_require_same_multiset_of_lines(spark, tmp_path):
    other_line = VALID_LINE.replace("A1", "A2")
    deliver(tmp_path / "a.csv", VALID_LINE, VALID_LINE, other_line)
    deliver(tmp_path / "b.csv", VALID_LINE, other_line, other_line)
    deliver(tmp_path / "c.csv", other_line, VALID_LINE, VALID_LINE)
    duplicates_df = find_duplicate_files(read_invoice_files(spark, str(tmp_path)))
    assert duplicates_df.collect() == [("c.csv", "a.csv", 3, 15.0)]


def test_swaps_day_and_month_only_in_month_first_files(spark, tmp_path):
    for name, unambiguous_date in (("day.csv", "13/12"), ("month.csv", "12/13")):
        deliver(
            tmp_path / name,
            *(VALID_LINE.replace("13/12", day) for day in (unambiguous_date, "1/02")),
        )
    repaired_df = with_repaired_dates(read_invoice_files(spark, str(tmp_path)))
    assert sorted(repaired_df.select("file_name", "invoice_date").collect()) == [
        ("day.csv", "1/02/2010 8:26"),
        ("day.csv", "13/12/2010 8:26"),
        ("month.csv", "02/1/2010 8:26"),
        ("month.csv", "13/12/2010 8:26"),
    ]
