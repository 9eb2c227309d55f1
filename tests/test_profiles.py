"""Literal, vocabulary and link profiles on hand-made statements."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ntscope.functions.ntriples import iri_namespace, literal_datatype, literal_language
from ntscope.operators import ingest, profiles

# Made-up statements: tags in several cases, escaped quotes and '@' or '^^'
# inside literal text, an IRI without '#', repeats and a blank-node subject.
LINES = [
    '<urn:s1> <https://v.example/core#label> "chat"@fr .',
    '<urn:s1> <https://v.example/core#label> "cat"@EN .',
    '<urn:s2> <https://v.example/core#label> "cat"@en .',
    '<urn:s2> <https://v.example/core#label> "mail a@b.example" .',
    '<urn:s2> <https://v.example/core#label> "say \\"hi\\"@en" .',
    '<urn:s3> <https://v.example/core#count> "7"^^<https://v.example/dt#int> .',
    '<urn:s3> <https://v.example/core#count> "7"^^<https://v.example/dt#int> .',
    '<urn:s3> <https://v.example/core#count> "8"^^<https://v.example/dt#int> .',
    '<urn:s3> <https://v.example/core#count> "x^^<y>" .',
    '<urn:s1> <https://other.example/terms/link> <urn:s2> .',
    '<urn:s1> <https://other.example/terms/link> <urn:gone> .',
    '<urn:s2> <https://other.example/terms/link> <urn:gone> .',
    '_:b <https://other.example/terms/link> <urn:s3> .',
    '_:b <urn:plain> _:c .',
    '<urn:s3> <https://other.example/terms/link> <https://v.example/core#label> .',
]


@pytest.fixture()
def triples(spark):
    rows = [("f.nt", i + 1, v) for i, v in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    return ingest.parse_ntriples(lines)


def test_literal_functions(spark):
    df = spark.createDataFrame(
        [('"a"@en-GB',), ('"x\\"@y"',), ('"b"^^<urn:t>',), ("<urn:i>",), ('"c"',)], "t string"
    )
    got = df.select(
        literal_language(F.col("t")).alias("lang"), literal_datatype(F.col("t")).alias("dt")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("en-gb", None), (None, None), (None, "<urn:t>"), (None, None), (None, None)
    ]


def test_namespace(spark):
    df = spark.createDataFrame(
        [("<https://a.example/v#p>",), ("<https://a.example/v/p>",), ("<urn:p>",),
         ("<https://a.example/x#y/z>",)],
        "p string",
    )
    got = [r[0] for r in df.select(iri_namespace(F.col("p"))).collect()]
    assert got == ["<https://a.example/v#>", "<https://a.example/v/>", "<urn:p>",
                   "<https://a.example/x#>"]


def test_language_profile(triples):
    got = {
        (r.predicate.rsplit("#", 1)[-1], r.form, r.language): r.statements
        for r in profiles.literal_language_profile(triples).collect()
    }
    assert got == {
        ("label>", "language", "fr"): 1,
        ("label>", "language", "en"): 2,
        ("label>", "plain", None): 2,
        ("count>", "datatype", None): 3,
        ("count>", "plain", None): 1,
    }


def test_datatype_profile(triples):
    rows = [tuple(r) for r in profiles.datatype_profile(triples).collect()]
    assert rows == [
        ("<https://v.example/core#count>", "<https://v.example/dt#int>", 3, 2)
    ]


def test_vocabulary_usage(triples):
    got = {r.namespace: (r.statements, r.predicates)
           for r in profiles.vocabulary_usage(triples).collect()}
    assert got == {
        "<https://v.example/core#>": (9, 2),
        "<https://other.example/terms/>": (5, 1),
        "<urn:plain>": (1, 1),
    }


def test_dangling_references(triples):
    got = {r.object: r.occurrences for r in profiles.dangling_references(triples).collect()}
    # <urn:s2> and <urn:s3> are described; blank nodes are not IRIs.
    assert got == {"<urn:gone>": 2, "<https://v.example/core#label>": 1}


def test_host_and_length_functions(spark):
    from ntscope.functions.ntriples import iri_host, literal_length

    df = spark.createDataFrame(
        [("<https://KB.example.org/id/1>",), ("<http://u:p@h.example:8080/x>",), ("<urn:x:y>",),
         ("_:b",), ('"ab\\"c"@en',), ('""',)],
        "t string",
    )
    got = [tuple(r) for r in df.select(iri_host(F.col("t")), literal_length(F.col("t"))).collect()]
    assert got == [("kb.example.org", None), ("h.example", None), (None, None), (None, None),
                   (None, 5), (None, 0)]


def test_literal_length_profile(triples):
    got = {r.predicate.rsplit("#", 1)[-1]: (r.literals, r.min_length, r.max_length)
           for r in profiles.literal_length_profile(triples).collect()}
    assert got == {"label>": (5, 3, 16), "count>": (4, 1, 6)}


def test_linkset_counts(spark):
    # made-up links across hosts; a host written in upper case is the same host
    lines = [
        "<https://a.example/1> <urn:p> <https://b.example/2> .",
        "<https://a.example/1> <urn:q> <https://b.example/3> .",
        "<https://a.example/1> <urn:p> <https://b.example/3> .",
        "<https://a.example/1> <urn:p> <https://A.EXAMPLE/4> .",
        "<https://b.example/2> <urn:p> <urn:z> .",
        "_:x <urn:p> <https://b.example/2> .",
    ]
    rows = [("f.nt", i + 1, v) for i, v in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = [tuple(r) for r in profiles.linkset_counts(ingest.parse_ntriples(df)).collect()]
    assert got == [("a.example", "b.example", 3, 2)]
