"""Scheduled merges: repeated and failed runs never double count."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from ntscope.operators import stats
from ntscope.operators.ingest import parse_ntriples
from ntscope.plans import incremental
from ntscope.sources.dump import scan_dump_lines

T0 = dt.datetime(2026, 1, 5)

# Made-up dump: three files, the last one landing late with a low number.
FILES = {
    "dumps/c-001.nt": (T0, ['<urn:a> <urn:p> <urn:b> .', '<urn:a> <urn:p> <urn:b> .']),
    "dumps/c-003.nt": (T0 + dt.timedelta(days=1), ['<urn:a> <urn:q> "x" .', 'bad']),
    "dumps/c-002.nt": (T0 + dt.timedelta(days=3), ['<urn:b> <urn:p> <urn:a> .']),
    "dumps/_tmp.nt": (T0, ['<urn:z> <urn:p> <urn:z> .']),
}


def _inputs(spark):
    lines = [(f, i + 1, 0, v) for f, (_, vals) in FILES.items() for i, v in enumerate(vals)]
    lines_df = spark.createDataFrame(lines, "file_name string, line_no bigint, byte_offset bigint, value string")
    listing = spark.createDataFrame(
        [(f, 1, t) for f, (t, _) in FILES.items()], "file_name string, byte_size bigint, modified_at timestamp_ntz"
    )
    return lines_df, listing


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_runs_fold_each_file_once(spark, scratch):
    lines, listing = _inputs(spark)
    state = os.path.join(scratch, "terms")
    for day in (1, 2, 2, 5, 6):
        table = incremental.fold_term_stats(
            spark, lines, listing, state, landed_before=T0 + dt.timedelta(days=day)
        )
    expected = stats.term_position_counts(parse_ntriples(scan_dump_lines(lines)))
    assert _rows(table) == _rows(expected)
    assert incremental.StoredTable(spark, state).version() == 3


def test_failed_run_is_redone(spark, scratch):
    lines, listing = _inputs(spark)
    state = os.path.join(scratch, "subjects")
    incremental.fold_subject_counts(spark, lines, listing, state, landed_before=T0 + dt.timedelta(days=1))
    store = incremental.StoredTable(spark, state)
    # a run that wrote its table but died before the commit marker
    partial = store.table().limit(0)
    partial.write.parquet(os.path.join(state, "table", "v=2", "unfinished"))
    assert store.version() == 1
    table = incremental.fold_subject_counts(spark, lines, listing, state)
    expected = stats.subject_triple_counts(parse_ntriples(scan_dump_lines(lines)))
    assert _rows(table) == _rows(expected)


def test_upsert_first_and_last_file(spark, scratch):
    lines, listing = _inputs(spark)
    state = os.path.join(scratch, "upsert")
    for day in (1, 2, 4, 4):
        table = incremental.upsert_statements(
            spark, lines, listing, state, landed_before=T0 + dt.timedelta(days=day)
        )
    got = {(r.subject, r.predicate, r.object): (r.occurrences, r.first_file, r.last_file) for r in table.collect()}
    assert got[("<urn:a>", "<urn:p>", "<urn:b>")] == (2, "dumps/c-001.nt", "dumps/c-001.nt")
    assert got[("<urn:b>", "<urn:p>", "<urn:a>")] == (1, "dumps/c-002.nt", "dumps/c-002.nt")
    assert len(got) == 3


def _daily_files(spark, days):
    """A made-up dump: one small file a day, each with a statement of its own and one that all share."""
    names = [(f"dumps/d-{day:03d}.nt", T0 + dt.timedelta(days=day)) for day in range(days)]
    lines = [(name, n, 0, f"<urn:{s}> <urn:p> <urn:o> .") for name, _ in names for n, s in ((1, name[6:-3]), (2, "shared"))]
    return (
        spark.createDataFrame(lines, "file_name string, line_no bigint, byte_offset bigint, value string"),
        spark.createDataFrame([(name, 1, t) for name, t in names], "file_name string, byte_size bigint, modified_at timestamp_ntz"),
    )


def test_runs_do_not_store_the_whole_table_again(spark, scratch):
    lines, listing = _daily_files(spark, 10)
    for day in range(1, 11):
        table = incremental.fold_subject_counts(spark, lines, listing, scratch, landed_before=T0 + dt.timedelta(days=day))
    assert _rows(table) == [*((f"<urn:d-{day:03d}>", 1) for day in range(10)), ("<urn:shared>", 10)]
    store = incremental.StoredTable(spark, scratch)
    assert store.pieces(10) == [10, 9, 8] and store.files().count() == 10
    # two rows a run, but nine where eight runs are merged
    assert [store.rows("table", [version]).count() for version in range(1, 11)] == [2] * 7 + [9] + [2] * 2


def test_upserts_keep_first_and_last_file_over_many_runs(spark, scratch):
    lines, listing = _daily_files(spark, 9)
    for day in range(1, 10):
        table = incremental.upsert_statements(spark, lines, listing, scratch, landed_before=T0 + dt.timedelta(days=day))
    shared = table.where("subject = '<urn:shared>'").select("occurrences", "first_file", "last_file")
    assert _rows(shared) == [(9, "dumps/d-000.nt", "dumps/d-008.nt")] and table.count() == 10
    assert incremental.StoredTable(spark, scratch).rows("table", [9]).count() == 2


def test_stored_statements_are_sorted_only_after_the_shuffle(spark, scratch):
    lines, listing = _daily_files(spark, 9)
    for day in range(1, 10):
        table = incremental.upsert_statements(spark, lines, listing, scratch, landed_before=T0 + dt.timedelta(days=day))
    above, below = table._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in above and "Sort" not in below and "Aggregate" not in below


def test_upserts_count_repeats_within_a_run_and_skip_files_without_statements(spark, scratch):
    # made-up lines: a statement that comes three times a day, a line that is none, a blank line
    day_lines = ["<urn:a> <urn:p> <urn:b> ."] * 3 + ["bad", ""]
    names = [f"dumps/e-{day:03d}.nt" for day in range(10)]
    rows = [(name, n, 0, v) for name in names[1:] for n, v in enumerate(day_lines, 1)] + [(names[0], 1, 0, "bad")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, byte_offset bigint, value string")
    landed = [(name, 1, T0 + dt.timedelta(days=day)) for day, name in enumerate(names)]
    listing = spark.createDataFrame(landed, "file_name string, byte_size bigint, modified_at timestamp_ntz")
    for day in (1, 2, 4, 5, 6, 7, 8, 9, 10):
        table = incremental.upsert_statements(spark, lines, listing, scratch, landed_before=T0 + dt.timedelta(days=day))
    assert _rows(table) == [("<urn:a>", "<urn:p>", "<urn:b>", 27, names[1], names[9])]


def test_scan_looks_for_each_new_file(spark, scratch):
    lines, listing = _daily_files(spark, 12)
    lines.write.parquet(os.path.join(scratch, "lines"))
    stored = spark.read.parquet(os.path.join(scratch, "lines"))
    # the first and the last name, between which all other files lie
    ends = listing.where(F.col("file_name").isin("dumps/d-000.nt", "dumps/d-011.nt"))
    found = stored.where(incremental._in_files(ends))
    pushed = found._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "In(file_name, [dumps/d-000.nt,dumps/d-011.nt])" in pushed
    assert found.count() == 4
    many = stored.where(incremental._in_files(listing))
    assert many.count() == stored.count() == 24
    assert incremental._in_files(listing.limit(0)) is None


def test_many_new_files_are_found_by_the_range_of_their_names(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "NAMED_FILES", 3)
    lines, listing = _daily_files(spark, 6)
    for day in (4, 6):
        table = incremental.fold_subject_counts(spark, lines, listing, scratch, landed_before=T0 + dt.timedelta(days=day))
    assert _rows(table) == [*((f"<urn:d-{day:03d}>", 1) for day in range(6)), ("<urn:shared>", 6)]


def test_a_run_that_takes_in_no_other_is_not_merged(spark, scratch):
    def merge(rows):
        raise AssertionError("the counts of one run have each key once already")

    store = incremental.StoredTable(spark, scratch, merge)
    rows = spark.createDataFrame([("<urn:a>", 2), ("<urn:b>", 1)], "subject string, n bigint")
    store.commit(1, rows, spark.createDataFrame([("dumps/a.nt",)], "file_name string"))
    assert _rows(store.table(1)) == [("<urn:a>", 2), ("<urn:b>", 1)]


def test_runs_leave_no_shuffle_files(spark, scratch):
    def shuffle_files():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        names = disk.getAllFiles().mkString("\n").split("\n")
        return {os.path.basename(name) for name in names if "/shuffle_" in name}

    rows = spark.range(100).select(F.col("id").cast("string").alias("subject"), F.lit(1).cast("bigint").alias("n")).repartition(3)
    files = spark.createDataFrame([("dumps/a.nt",)], "file_name string")
    store = incremental.StoredTable(spark, scratch, lambda df: df.groupBy("subject").agg(F.sum("n").alias("n")))
    before = shuffle_files()
    store.commit(1, rows, files)
    for _ in range(50):  # they are deleted in the background
        if shuffle_files() <= before:
            break
        time.sleep(0.2)
    assert shuffle_files() <= before and store.table(1).count() == 100
