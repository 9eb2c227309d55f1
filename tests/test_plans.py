"""The physical plans have the shape the operators are designed for."""

from __future__ import annotations

from ntscope.operators import profiles, stats
from ntscope.plans import reports
from ntscope.plans.tables import statements


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_folder_prefix_and_prunes_columns(spark, tiny_dir):
    p = plan(reports.predicate_counts(spark, tiny_dir))
    assert "StringStartsWith(file_name,dumps/)" in p
    assert "byte_offset" not in p.split("ReadSchema")[1].split("\n")[0]


def test_statistics_run_without_python(spark, tiny_dir):
    st = statements(spark, tiny_dir)
    for df in (stats.term_position_counts(st), stats.predicate_profile(st),
               stats.characteristic_sets(st), stats.subject_distinct_predicates(st)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p


def test_partial_aggregation_before_shuffle(spark, tiny_dir):
    p = plan(stats.subject_triple_counts(statements(spark, tiny_dir)))
    assert "partial_count" in p


def test_profiles_are_single_aggregations_without_python(spark, tiny_dir):
    st = statements(spark, tiny_dir)
    for op in (profiles.literal_language_profile, profiles.datatype_profile,
               profiles.vocabulary_usage, profiles.dangling_references,
               profiles.literal_length_profile, profiles.linkset_counts):
        p = plan(op(st))
        assert "Python" not in p and "ArrowEval" not in p, op.__name__
        assert "Join" not in p, op.__name__
        assert "partial_" in p, op.__name__


def test_dangling_references_shuffle_once(spark, tiny_dir):
    p = plan(profiles.dangling_references(statements(spark, tiny_dir)))
    assert p.count("Exchange") == 1
