"""Both ingest modes on hand-made edge-case lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ntscope.operators import ingest, stats
from ntscope.sources.dump import glob_to_regex, scan_dump_lines

# Made-up statements covering the awkward cases of raw dump text.
EDGE_LINES = [
    '<urn:a> <urn:p> <urn:b> .',
    '<urn:a> <urn:p> <urn:b> .',
    '<urn:a> <urn:q> "two words"@en-GB . # note',
    '<urn:b>\t<urn:p>   _:x .',
    '_:x <urn:q> "tight".',
    '<urn:p> <urn:q> "7"^^<urn:int> .',
    '<urn:c,d> <urn:p> "né \\"x\\" # y" .',
    '',
    '   ',
    '# a comment',
    '<urn:lonely>',
    '<urn:b> <urn:q> "open ended .',
    '<urn:b> <urn:bad iri> <urn:a> .',
]


@pytest.fixture()
def edge(spark):
    rows = [("f.nt", i + 1, v) for i, v in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string")


def test_token_mode(edge):
    t = {r.line_no: r for r in ingest.tokenize_triples(edge).collect()}
    assert len(t) == 11
    assert t[3].object == '"two'
    assert t[5].object == '"tight".'
    assert (t[11].predicate, t[11].object) == (None, None)
    assert (t[10].subject, t[10].predicate, t[10].object) == ("#", "a", "comment")


def test_ntriples_mode(edge):
    st = {r.line_no: r for r in ingest.parse_ntriples(edge).collect()}
    assert sorted(st) == [1, 2, 3, 4, 5, 6, 7]
    assert st[3].object == '"two words"@en-GB'
    assert st[5].object == '"tight"'
    assert st[7].object == '"né \\"x\\" # y"'
    assert st[4].object == "_:x"
    rejected = sorted(r.line_no for r in ingest.rejected_lines(edge).collect())
    assert rejected == [11, 12, 13]


def test_every_line_has_one_kind(edge):
    kinds = {r.line_no: r.kind for r in ingest.classify_lines(edge).collect()}
    assert [kinds[i] for i in (8, 9, 10)] == ["skipped"] * 3
    assert len(kinds) == len(EDGE_LINES)


def test_term_counts_in_both_modes(edge):
    token = {r.term: r for r in stats.term_position_counts(ingest.tokenize_triples(edge)).collect()}
    assert len(token) == 17
    assert (token["<urn:p>"].subject_count, token["<urn:p>"].predicate_count,
            token["<urn:p>"].object_count) == (1, 4, 0)
    assert (token["<urn:b>"].subject_count, token["<urn:b>"].object_count) == (3, 2)
    nt = {r.term: r for r in stats.term_position_counts(ingest.parse_ntriples(edge)).collect()}
    assert len(nt) == 10
    assert (nt["<urn:b>"].subject_count, nt["<urn:b>"].object_count) == (1, 2)


def test_predicate_and_subject_counts(edge):
    pc = {r.predicate: r.n for r in stats.predicate_counts(ingest.tokenize_triples(edge)).collect()}
    assert pc == {"<urn:p>": 4, "<urn:q>": 4, "<urn:bad": 1, "a": 1}
    sd = {r.subject: r.n for r in stats.subject_distinct_predicates(ingest.tokenize_triples(edge)).collect()}
    st = {r.subject: r.n for r in stats.subject_triple_counts(ingest.tokenize_triples(edge)).collect()}
    assert (st["<urn:a>"], sd["<urn:a>"]) == (3, 2)
    assert (st["<urn:lonely>"], sd["<urn:lonely>"]) == (1, 0)


def test_parity_counts_blank_lines_under_empty_subject(edge):
    firsts = ingest.first_token_subjects(edge)
    counts = {r.subject: r.n for r in stats.key_counts(firsts, "subject").collect()}
    assert counts[""] == 2
    assert sum(counts.values()) == len(EDGE_LINES)


def test_vertical_tab_and_nbsp_are_content(spark):
    rows = [("f", 1, "\u000b"), ("f", 2, " "), ("f", 3, " \t\f\r")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    kept = sorted(r.line_no for r in ingest.drop_blank_lines(df).collect())
    assert kept == [1, 2]


def test_scan_rule_and_bom(spark):
    rows = [
        ("dumps/a.nt", 1, "﻿<urn:a> <urn:p> <urn:b> ."),
        ("dumps/a.nt", 2, "﻿keep"),
        ("dumps/a.nt~", 1, "x"),
        ("dumps/z.nt.gz", 1, "x"),
        ("dumps/_h", 1, "x"),
        ("dumps/.h", 1, "x"),
        ("dumps/sub/n.nt", 1, "x"),
        ("other/a.nt", 1, "x"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {(r.file_name, r.line_no): r.value for r in scan_dump_lines(df).collect()}
    assert set(got) == {("dumps/a.nt", 1), ("dumps/a.nt", 2), ("dumps/a.nt~", 1), ("dumps/z.nt.gz", 1)}
    assert got[("dumps/a.nt", 1)].startswith("<urn:a>")
    assert got[("dumps/a.nt", 2)] == "﻿keep"
    only_nt = {r.file_name for r in scan_dump_lines(df, glob="*.nt").collect()}
    assert only_nt == {"dumps/a.nt"}


def test_glob_translation():
    assert glob_to_regex("*.nt") == "[^/]*\\.nt"
    assert glob_to_regex("a?c") == "a[^/]c"


def test_megabyte_literal_parses(spark):
    big = '<urn:a> <urn:p> "' + ("x\\\" y " * 200_000) + '"@en .'
    df = spark.createDataFrame([("f", 1, big)], "file_name string, line_no bigint, value string")
    [row] = ingest.parse_ntriples(df).collect()
    assert row.object.endswith('"@en') and len(row.object) == len(big) - len("<urn:a> <urn:p> ") - 2
