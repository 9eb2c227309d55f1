"""Batch jobs: written text formats, order, round trips and reruns."""

from __future__ import annotations

import glob
import gzip
import os
import subprocess
import sys

import pytest

from pyspark.sql import functions as F
from ntscope.operators import ingest, stats
from ntscope.plans import jobs
from ntscope.sources.outputs import JobOutput

# Made-up statements; one subject holds a comma and one literal a tab.
LINES = [
    '<urn:s,1> <urn:p> "a\tb" .',
    '<urn:s,1> <urn:q> <urn:o> .',
    '<urn:t> <urn:p> <urn:o> .',
    '<urn:t> <urn:p> <urn:o> .',
    '<urn:u> <urn:r> "é" .',
    'junk line',
]


def _lines(spark):
    rows = [("dumps/a.nt", i + 1, v) for i, v in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def _text(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_rerun_replaces_output_when_asked(spark, scratch):
    out = os.path.join(scratch, "terms")
    triples = ingest.parse_ntriples(_lines(spark))
    jobs.term_stats(triples, out, mode="overwrite")
    first = _text(out)
    jobs.term_stats(triples, out, mode="overwrite")
    assert _text(out) == first


def test_existing_output_is_kept_by_default(spark, scratch):
    out = os.path.join(scratch, "terms")
    triples = ingest.parse_ntriples(_lines(spark))
    jobs.term_stats(triples, out)
    first = _text(out)
    with pytest.raises(Exception, match="already exists"):
        jobs.term_stats(triples, out)
    assert _text(out) == first


def test_ranking_lines_highest_first(spark, scratch):
    out = os.path.join(scratch, "ranking")
    jobs.predicate_ranking(ingest.tokenize_triples(_lines(spark)), out)
    text = _text(out)
    assert text[0] == "<urn:p>\t3"
    assert [int(t.rsplit("\t", 1)[1]) for t in text] == sorted(
        (int(t.rsplit("\t", 1)[1]) for t in text), reverse=True
    )


def test_two_stage_subject_ranking(spark, scratch):
    top = jobs.top_subjects(
        ingest.tokenize_triples(_lines(spark)), scratch + "/s1", scratch + "/s2", 2
    )
    got = sorted((r.subject, r.n, r.rank) for r in top.collect())
    assert got == [("<urn:s,1>", 2, 1), ("<urn:t>", 2, 1), ("<urn:u>", 1, 2), ("junk", 1, 2)]


def test_ingest_writes_both_tables(spark, scratch):
    st, rj = jobs.ntriples_ingest(_lines(spark), scratch + "/ingest")
    assert jobs.read_statement_table(spark, st).count() == 5
    assert [r.value for r in jobs.read_rejected_table(spark, rj).collect()] == ["junk line"]


def test_ingest_without_statements_or_rejected_lines(spark, scratch):
    st, rj = jobs.ntriples_ingest(_lines(spark).where("line_no <= 2"), scratch + "/good")
    assert jobs.read_rejected_table(spark, rj).count() == 0
    st, rj = jobs.ntriples_ingest(_lines(spark).where("line_no = 6"), scratch + "/bad")
    assert jobs.read_statement_table(spark, st).count() == 0
    assert jobs.read_statement_table(spark, st).columns == ingest.TRIPLE_COLUMNS


def test_terms_with_control_characters_are_returned_exactly(spark, scratch):
    # made-up terms that text files cannot give back as they are
    rows = [("\ufeff<urn:a>", "<urn:p>", '"x\ry"'), ("<urn:b>", "<urn:p>", '"z"')]
    triples = spark.createDataFrame(rows, "subject string, predicate string, object string")
    terms = {r.term for r in jobs.term_stats(triples, scratch + "/terms").collect()}
    assert terms == {"\ufeff<urn:a>", "<urn:b>", "<urn:p>", '"x\ry"', '"z"'}
    top = jobs.top_subjects(triples, scratch + "/s1", scratch + "/s2")
    assert {r.subject for r in top.collect()} == {"\ufeff<urn:a>", "<urn:b>"}


def test_rerun_becomes_the_current_output(spark, scratch):
    output = JobOutput(spark, scratch + "/job")
    assert output.current() is None
    triples = ingest.parse_ntriples(_lines(spark))
    output.run(lambda out: jobs.term_stats(triples.limit(1), out))
    first = output.current()
    output.run(lambda out: jobs.term_stats(triples, out))
    with pytest.raises(ZeroDivisionError):
        output.run(lambda out: 1 / 0)
    assert output.current() != first and '"a\tb",0,0,1' in _text(output.current())
    assert os.path.exists(first)


def test_ranking_reads_the_saved_counts(spark, scratch):
    jobs.subject_counts(ingest.tokenize_triples(_lines(spark)), scratch + "/counts")
    os.makedirs(scratch + "/changed")
    with open(scratch + "/changed/part-0", "w", encoding="utf-8") as file:
        file.write("\n".join(_text(scratch + "/counts")).replace("<urn:u>,1", "<urn:u>,9"))
    top = jobs.rank_saved_counts(spark, scratch + "/changed", scratch + "/top", 1)
    assert [(r.subject, r.n) for r in top.collect()] == [("<urn:u>", 9)]


def test_sum_laws_on_real_tables(spark, small_dir):
    from ntscope.plans.tables import statements

    st = statements(spark, small_dir)
    total = st.count()
    terms = stats.term_position_counts(st).agg(
        *[F.sum(c) for c in ("subject_count", "predicate_count", "object_count")]
    ).first()
    assert list(terms) == [total, total, total]
    assert stats.predicate_counts(st).agg(F.sum("n")).first()[0] == total
    joined = stats.subject_distinct_predicates(st).join(
        stats.subject_triple_counts(st).withColumnRenamed("n", "m"), "subject"
    )
    assert joined.where((F.col("n") < 1) | (F.col("n") > F.col("m"))).count() == 0
