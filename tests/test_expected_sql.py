"""Every named query matches its DuckDB statement on the test tables."""

from __future__ import annotations

import os

import pytest

from ntscope.plans import expected_sql as X
from ntscope.plans import reports as R
from tests.compare import assert_same, duck
from tests.conftest import tables_root

CASES = [
    (R.scan_dump_lines, X.SCAN_DUMP_LINES),
    (R.scan_dump_lines_glob, X.SCAN_DUMP_LINES_GLOB),
    (R.drop_blank_lines, X.DROP_BLANK_LINES),
    (R.tokenize_triples, X.TOKENIZE_TRIPLES),
    (R.parse_ntriples, X.PARSE_NTRIPLES),
    (R.rejected_ntriples_lines, X.REJECTED_NTRIPLES_LINES),
    (R.term_positions, X.TERM_POSITIONS),
    (R.terms_at_position, X.TERMS_AT_POSITION),
    (R.subject_predicate_pairs, X.SUBJECT_PREDICATE_PAIRS),
    (R.load_saved_counts_query, X.LOAD_SAVED_COUNTS),
    (R.ntriples_ingest_job, X.NTRIPLES_INGEST_JOB),
    (R.token_triples_ingest_job, X.TOKEN_TRIPLES_INGEST_JOB),
    (R.term_stats_job, X.TERM_STATS_JOB),
    (R.term_stats_ntriples_job, X.TERM_STATS_NTRIPLES_JOB),
    (R.predicate_ranking_job, X.PREDICATE_RANKING_JOB),
    (R.top_predicates_job, X.TOP_PREDICATES_JOB),
    (R.subject_counts_job, X.SUBJECT_COUNTS_JOB),
    (R.top_subjects_job, X.TOP_SUBJECTS_JOB),
    (R.top_subjects_by_predicates_job, X.TOP_SUBJECTS_BY_PREDICATES_JOB),
    (R.saved_counts_ranking_job, X.SAVED_COUNTS_RANKING_JOB),
    (R.predicate_counts, X.PREDICATE_COUNTS),
    (R.subject_triple_counts, X.SUBJECT_TRIPLE_COUNTS),
    (R.subject_distinct_predicates, X.SUBJECT_DISTINCT_PREDICATES),
    (R.subject_counts_parity, X.SUBJECT_COUNTS_PARITY),
    (R.count_groups, X.COUNT_GROUPS),
    (R.flatten_count_groups, X.FLATTEN_COUNT_GROUPS),
    (R.top_predicates_with_ties, X.TOP_PREDICATES_WITH_TIES),
    (R.top_subjects_by_triples, X.TOP_SUBJECTS_BY_TRIPLES),
    (R.top_subjects_by_predicates_with_ties, X.TOP_SUBJECTS_BY_PREDICATES_WITH_TIES),
    (R.top_objects, X.TOP_OBJECTS),
    (R.top_objects_per_predicate, X.TOP_OBJECTS_PER_PREDICATE),
    (R.subject_predicate_counts, X.SUBJECT_PREDICATE_COUNTS),
    (R.characteristic_sets, X.CHARACTERISTIC_SETS),
    (R.predicate_profile, X.PREDICATE_PROFILE),
    (R.term_kind_counts, X.TERM_KIND_COUNTS),
    (R.degree_histogram, X.DEGREE_HISTOGRAM),
    (R.multi_position_terms, X.MULTI_POSITION_TERMS),
    (R.duplicate_statements, X.DUPLICATE_STATEMENTS),
    (R.literal_language_profile, X.LITERAL_LANGUAGE_PROFILE),
    (R.datatype_profile, X.DATATYPE_PROFILE),
    (R.vocabulary_usage, X.VOCABULARY_USAGE),
    (R.dangling_references, X.DANGLING_REFERENCES),
    (R.literal_length_profile, X.LITERAL_LENGTH_PROFILE),
    (R.linkset_counts, X.LINKSET_COUNTS),
    (R.compare_count_runs, X.COMPARE_COUNT_RUNS),
    (R.saved_counts_check, X.SAVED_COUNTS_CHECK),
    (R.dump_file_inventory, X.DUMP_FILE_INVENTORY),
    (R.dump_summary_report, X.DUMP_SUMMARY_REPORT),
    (R.class_link_summary, X.CLASS_LINK_SUMMARY),
    (R.class_property_coverage, X.CLASS_PROPERTY_COVERAGE),
    (R.predicate_cooccurrence, X.PREDICATE_COOCCURRENCE),
    (R.clean_dump_release_job, X.CLEAN_DUMP_RELEASE_JOB),
    (R.same_as_merge_job, X.SAME_AS_MERGE_JOB),
    (R.term_dictionary_job, X.TERM_DICTIONARY_JOB),
    (R.dataset_description_job, X.DATASET_DESCRIPTION_JOB),
    (R.late_dump_files, X.LATE_DUMP_FILES),
    (R.incremental_term_stats_merge, X.INCREMENTAL_TERM_STATS_MERGE),
    (R.incremental_subject_counts_merge, X.INCREMENTAL_SUBJECT_COUNTS_MERGE),
    (R.statement_table_upsert, X.STATEMENT_TABLE_UPSERT),
]

FOLDERS = [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(tables_root(), f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_query_matches_sql(spark, folder, query, sql):
    tables_dir = os.path.join(tables_root(), folder)
    assert_same(query(spark, tables_dir), duck(tables_dir), sql)
