"""Named queries over a tables folder.

Every function takes ``(spark, tables_dir)``, reads the folder's tables and
returns a lazy DataFrame. Jobs that write outputs put them under the
session's shared working folder (see ``ntscope.session.work_dir``), in one
folder per job and input, where the newest finished run is the current output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ntscope.operators import approx, dominance, graph, identifying, inclusions, ingest, neighbourhoods, profiles, quality, ranking, reach, sampling, schema, stats
from ntscope.operators.shapes import Shape
from ntscope.plans import incremental, jobs, publishing, resource_store
from ntscope.plans.tables import count_lines, dump_lines, listing, statements, table, token_triples
from ntscope.session import input_token, work_dir
from ntscope.sources import sinks
from ntscope.sources.dump import is_scanned
from ntscope.sources.outputs import JobOutput
from ntscope.sources.saved_counts import load_saved_counts, run_totals

#: Names of the knowledge base's own vocabulary.
CORE = "<https://vocab.example.net/core#{}>".format
#: What its classes and predicates imply: (relation, term, implied).
CORE_SCHEMA = [
    ("subclass", "Person", "Agent"),
    ("subclass", "Organisation", "Agent"),
    ("subclass", "Agent", "Thing"),
    ("subclass", "Document", "Work"),
    ("subclass", "Work", "Document"),
    ("subpredicate", "knows", "relatedTo"),
    ("subpredicate", "homepage", "seeAlso"),
    ("subpredicate", "seeAlso", "relatedTo"),
    ("domain", "isbn", "Document"),
    ("domain", "seeAlso", "Thing"),
    ("range", "author", "Agent"),
    ("range", "locatedIn", "Place"),
]
#: What its statements must satisfy before a dump is published.
CORE_SHAPES = [
    Shape("minCount", CORE("name"), CORE("Person")),
    Shape("maxCount", CORE("created")),
    Shape("uniqueLang", CORE("label")),
    Shape("class", CORE("memberOf"), CORE("Organisation")),
]

CURRENT_RUN = "saved/subject-counts/"
PREVIOUS_RUN = "saved/subject-counts-prev/"


def output(spark: SparkSession, job: str, tables_dir: str) -> JobOutput:
    """Where a job keeps its outputs for one input; ``current()`` is the newest."""
    return JobOutput(spark, work_dir(spark, job, input_token(tables_dir)))


# Scans and ingest -----------------------------------------------------------


def scan_dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the visible top-level files of the dump folder."""
    return dump_lines(spark, tables_dir)


def scan_dump_lines_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dump lines of files named ``*.nt`` only (no backups or archives)."""
    return dump_lines(spark, tables_dir, glob="*.nt")


def drop_blank_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines without the empty and whitespace-only ones."""
    return ingest.drop_blank_lines(dump_lines(spark, tables_dir))


def tokenize_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First three whitespace tokens of every non-blank dump line."""
    return token_triples(spark, tables_dir)


def parse_ntriples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole N-Triples statements of the dump lines."""
    return statements(spark, tables_dir)


def rejected_ntriples_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that are neither statements nor blank or comment lines."""
    return ingest.rejected_lines(dump_lines(spark, tables_dir))


def term_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per statement term with its position."""
    return ingest.term_positions(statements(spark, tables_dir))


def terms_at_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicate occurrences of the statements."""
    return ingest.terms_at_position(ingest.term_positions(statements(spark, tables_dir)), 1)


def subject_predicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject and predicate of each token-mode triple."""
    return ingest.subject_predicate_pairs(token_triples(spark, tables_dir))


def load_saved_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of all saved count lines; unparsable lines are quarantined."""
    rows, quarantine = load_saved_counts(count_lines(spark, tables_dir), None, "subject")
    output(spark, "load_saved_counts", tables_dir).run(lambda out: sinks.write_table(quarantine, out))
    return rows


def ntriples_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statement and rejected-line tables; return the statement table."""
    lines = dump_lines(spark, tables_dir)
    statements_path, _ = output(spark, "ntriples_ingest", tables_dir).run(lambda out: jobs.ntriples_ingest(lines, out))
    return jobs.read_statement_table(spark, statements_path)


def token_triples_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token-mode triple table and return it."""
    lines = dump_lines(spark, tables_dir)
    path = output(spark, "token_ingest", tables_dir).run(lambda out: jobs.token_ingest(lines, out))
    return spark.read.parquet(path)


# Term count and ranking jobs -------------------------------------------------


def term_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-mode term counts per position, written as ``term,s,p,o`` lines."""
    triples = token_triples(spark, tables_dir)
    return output(spark, "term_stats", tables_dir).run(lambda out: jobs.term_stats(triples, out))


def term_stats_ntriples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-term counts per position, written as ``term,s,p,o`` lines.

    One pass parses the dump and saves its statements, and the rejected lines apart from them.
    """

    def write(out: str) -> DataFrame:
        parsed, _ = jobs.ntriples_ingest(dump_lines(spark, tables_dir), f"{out}/lines")
        return jobs.term_stats(jobs.read_statement_table(spark, parsed), f"{out}/counts")

    return output(spark, "term_stats_ntriples", tables_dir).run(write)


def predicate_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second token ranked by count, with no limit."""
    triples = token_triples(spark, tables_dir)
    return output(spark, "predicate_ranking", tables_dir).run(lambda out: jobs.predicate_ranking(triples, out))


def top_predicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 most frequent predicates of the statements."""
    triples = statements(spark, tables_dir)
    return output(spark, "top_predicates", tables_dir).run(lambda out: jobs.top_predicates(triples, out, 10))


def subject_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token-mode line counts per subject, saved as ``subject,n`` lines."""
    triples = token_triples(spark, tables_dir)
    return output(spark, "subject_counts", tables_dir).run(lambda out: jobs.subject_counts(triples, out))


def top_subjects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages of the token-mode subject ranking, ties kept."""
    triples = token_triples(spark, tables_dir)
    return output(spark, "top_subjects", tables_dir).run(
        lambda out: jobs.top_subjects(triples, f"{out}/counts", f"{out}/ranking", 10)
    )


def top_subjects_by_predicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 subjects with the most distinct predicates."""
    triples = statements(spark, tables_dir)
    return output(spark, "top_subjects_by_predicates", tables_dir).run(lambda out: jobs.top_subjects_by_predicates(triples, out, 10))


def saved_counts_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top count values of the current saved run, ties kept."""
    lines = count_lines(spark, tables_dir)
    return output(spark, "saved_counts_ranking", tables_dir).run(
        lambda out: jobs.saved_counts_ranking(lines, CURRENT_RUN, f"{out}/ranking", f"{out}/quarantine", 10)
    )


# Counts and rankings ---------------------------------------------------------


def predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per predicate."""
    return stats.predicate_counts(statements(spark, tables_dir))


def subject_triple_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per subject."""
    return stats.subject_triple_counts(statements(spark, tables_dir))


def subject_distinct_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predicates per subject."""
    return stats.subject_distinct_predicates(statements(spark, tables_dir))


def subject_counts_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per first token over all dump lines, blank lines under ''."""
    firsts = ingest.first_token_subjects(dump_lines(spark, tables_dir))
    return stats.key_counts(firsts, "subject")


def count_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each predicate count with the sorted predicates that have it."""
    return ranking.count_groups(predicate_counts(spark, tables_dir), "predicate")


def flatten_count_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count groups expanded back to predicate rows."""
    return ranking.flatten_groups(count_groups(spark, tables_dir), "predicate")


def top_predicates_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicates with one of the ten highest counts."""
    return ranking.top_k_with_ties(predicate_counts(spark, tables_dir), 10)


def top_subjects_by_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with one of the ten highest statement counts."""
    return ranking.top_k_with_ties(subject_triple_counts(spark, tables_dir), 10)


def top_subjects_by_predicates_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with one of the ten highest distinct-predicate counts."""
    return ranking.top_k_with_ties(subject_distinct_predicates(spark, tables_dir), 10)


def top_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects with one of the ten highest occurrence counts."""
    return ranking.top_k_with_ties(stats.object_counts(statements(spark, tables_dir)), 10)


def top_objects_per_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent objects of every predicate."""
    pairs = statements(spark, tables_dir).groupBy("predicate", "object").agg(
        F.count(F.lit(1)).alias("n")
    )
    return ranking.top_k_per_group(pairs, "predicate", "object", 3).select(
        "predicate", "rank", "object", "n"
    )


def subject_predicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements per subject and predicate."""
    return stats.subject_predicate_counts(statements(spark, tables_dir))


def characteristic_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects grouped by their exact predicate sets."""
    return stats.characteristic_sets(statements(spark, tables_dir))


def predicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements, distinct subjects and distinct objects per predicate."""
    return stats.predicate_profile(statements(spark, tables_dir))


def term_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement terms per position and kind."""
    return stats.term_kind_counts(statements(spark, tables_dir))


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects per statement count."""
    return stats.degree_histogram(subject_triple_counts(spark, tables_dir))


def multi_position_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms used in two or more positions."""
    return stats.multi_position_terms(stats.term_position_counts(statements(spark, tables_dir)))


def duplicate_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that occur more than once."""
    return stats.duplicate_statements(statements(spark, tables_dir))


# Profiles -------------------------------------------------------------------


def literal_language_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal objects per predicate, form and language tag."""
    return profiles.literal_language_profile(statements(spark, tables_dir))


def datatype_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed literal objects per predicate and datatype."""
    return profiles.datatype_profile(statements(spark, tables_dir))


def vocabulary_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements and distinct predicates per predicate namespace."""
    return profiles.vocabulary_usage(statements(spark, tables_dir))


def literal_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal objects per predicate with their shortest, longest and mean lengths."""
    return profiles.literal_length_profile(statements(spark, tables_dir))


def linkset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link statements and distinct predicates per pair of different IRI hosts."""
    return profiles.linkset_counts(statements(spark, tables_dir))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IRI objects never described as a subject, with their occurrence counts."""
    return profiles.dangling_references(statements(spark, tables_dir))


# Saved runs and validation --------------------------------------------------


def compare_count_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current and previous saved subject-count runs compared key by key."""
    lines = count_lines(spark, tables_dir)
    current, _ = load_saved_counts(lines, CURRENT_RUN, "subject")
    previous, _ = load_saved_counts(lines, PREVIOUS_RUN, "subject")
    return quality.compare_runs(run_totals(current), run_totals(previous))


def saved_counts_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current saved run against token-mode subject counts of the dump."""
    saved, _ = load_saved_counts(count_lines(spark, tables_dir), CURRENT_RUN, "subject")
    computed = stats.subject_triple_counts(token_triples(spark, tables_dir))
    return quality.check_counts(run_totals(saved), computed)


def dump_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file: read or not, and its line, statement and rejected counts."""
    return quality.file_inventory(listing(spark, tables_dir), table(spark, tables_dir, "nt_lines"))


def dump_summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row summary of the ingest of the dump."""
    return quality.ingest_summary(dump_lines(spark, tables_dir))


# Estimates --------------------------------------------------------------------


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects, predicates, objects and terms."""
    return approx.approx_distinct_terms(statements(spark, tables_dir))


def approx_distinct_subjects_per_predicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects of every predicate."""
    return approx.approx_distinct_per_group(
        statements(spark, tables_dir), "predicate", "subject", "distinct_subjects"
    )


def approx_top_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicates carrying at least 1% of the statements, with estimated counts."""
    work_dir(spark)
    return approx.heavy_hitters(statements(spark, tables_dir), "predicate", 0.01, 0.001)


def approx_top_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects carrying at least 0.5% of the statements, with estimated counts."""
    work_dir(spark)
    return approx.heavy_hitters(statements(spark, tables_dir), "subject", 0.005, 0.001)


def approx_subject_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 1.0 of subject out-degree."""
    return approx.count_quantiles(subject_triple_counts(spark, tables_dir), [0.5, 0.9, 0.99, 1.0])


# Graph ------------------------------------------------------------------------


def resource_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resource labelled with the smallest resource of its component."""
    work_dir(spark)
    return graph.connected_components(statements(spark, tables_dir))


def resource_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the resources over subject-to-object links."""
    work_dir(spark)
    return graph.pagerank(statements(spark, tables_dir))


def resource_reach_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of resources that each one's links lead to, and their closeness."""
    work_dir(spark)
    return reach.reach_estimates(statements(spark, tables_dir))


def resource_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every linked resource."""
    work_dir(spark)
    return neighbourhoods.clustering(statements(spark, tables_dir))


def resource_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core number of every linked resource, high in the densely linked part of the graph."""
    work_dir(spark)
    return neighbourhoods.core_numbers(statements(spark, tables_dir))


# Schema -----------------------------------------------------------------------


def class_link_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links per subject class, predicate and object class."""
    work_dir(spark)
    return schema.class_link_summary(statements(spark, tables_dir))


def class_property_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which predicates the instances of each class use, and what share of them does."""
    work_dir(spark)
    return schema.class_property_coverage(statements(spark, tables_dir))


def predicate_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects that use both predicates, per pair of predicates."""
    return schema.predicate_cooccurrence(statements(spark, tables_dir))


def predicate_value_inclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of predicates where at least half of the first one's values also occur under the second."""
    work_dir(spark)
    return inclusions.value_inclusions(statements(spark, tables_dir))


def class_identifying_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest sets of predicates whose values tell the members of a class apart."""
    work_dir(spark)
    return identifying.identifying_predicates(statements(spark, tables_dir).select("subject", "predicate", "object").checkpoint())


def class_weighted_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hundred instances of each class, much-described ones more likely, with what each stands for."""
    work_dir(spark)
    return sampling.class_sample(statements(spark, tables_dir), 100, seed=1)


# Publishing -------------------------------------------------------------------


def schema_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statements that follow from the dump and its vocabulary's schema, written apart from the dump."""
    schema_rows = [(relation, CORE(term), CORE(implied)) for relation, term, implied in CORE_SCHEMA]
    known = spark.createDataFrame(schema_rows, "relation string, term string, implied string")
    triples = statements(spark, tables_dir)
    return output(spark, "schema_inference", tables_dir).run(lambda out: publishing.add_inferred(triples, known, out))


def shape_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every violation of the vocabulary's shapes; the report written beside says whether the dump conforms."""
    triples = statements(spark, tables_dir)
    return output(spark, "shape_validation", tables_dir).run(lambda out: publishing.validate(triples, CORE_SHAPES, out))


def resource_description_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All statements about each resource and all links to it, saved for lookups by resource."""
    triples = statements(spark, tables_dir)
    name = f"resource_store_{input_token(tables_dir).rpartition('-')[2]}"
    return output(spark, "resource_store", tables_dir).run(lambda out: resource_store.save_store(triples, out, name))


def clean_dump_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct statement once, written as sorted N-Triples files."""
    triples = statements(spark, tables_dir)
    return output(spark, "clean_release", tables_dir).run(lambda out: publishing.clean_release(triples, out))


def same_as_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statements after resources linked as identical are merged."""
    triples = statements(spark, tables_dir)
    return output(spark, "same_as_merge", tables_dir).run(lambda out: publishing.merge_same_as(triples, out))


def term_dictionary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct statements as term ids, with the dictionary written beside them."""
    triples = statements(spark, tables_dir)
    return output(spark, "term_dictionary", tables_dir).run(lambda out: publishing.encode_terms(triples, out))


def typed_literals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text, language, datatype and value of every valid literal; the others are quarantined."""
    triples = statements(spark, tables_dir)
    return output(spark, "typed_literals", tables_dir).run(lambda out: publishing.decode_literals(triples, out))


def dataset_description_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of the dataset, its predicates and its classes, also written in VoID."""
    triples = statements(spark, tables_dir)
    return output(spark, "dataset_description", tables_dir).run(lambda out: publishing.describe_dataset(triples, out))


# Scheduled incremental runs ---------------------------------------------------


def _daily_cutoffs(spark: SparkSession, tables_dir: str) -> list:
    """The start of the day after every day on which a scanned file landed, in order."""
    files = listing(spark, tables_dir).where(is_scanned(F.col("file_name")))
    next_day = F.date_trunc("day", "modified_at") + F.expr("INTERVAL 1 DAY")
    return [r[0] for r in files.select(next_day.alias("c")).distinct().orderBy("c").collect()]


def _daily_runs(spark: SparkSession, tables_dir: str, job: str, fold) -> DataFrame:
    """Run ``fold`` once per landing day, as a daily schedule would, then once more.

    The last run finds nothing new and leaves the table as it is, and so does a
    later call for the same tables, as the state has one folder per job and input.
    """
    state = work_dir(spark, job, input_token(tables_dir))
    lines = table(spark, tables_dir, "nt_lines")
    files = listing(spark, tables_dir)
    for cutoff in _daily_cutoffs(spark, tables_dir):
        fold(spark, lines, files, state, landed_before=cutoff)
    return fold(spark, lines, files, state)


def incremental_term_stats_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs folding new files into a stored term count table."""
    return _daily_runs(spark, tables_dir, "incremental_term_stats", incremental.fold_term_stats)


def incremental_subject_counts_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs folding new files into a stored per-subject count table."""
    return _daily_runs(
        spark, tables_dir, "incremental_subject_counts", incremental.fold_subject_counts
    )


def statement_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily runs merging new files into a table of distinct statements."""
    return _daily_runs(spark, tables_dir, "statement_upsert", incremental.upsert_statements)


def late_dump_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned files that landed after a later-named file, with how many overtook them."""
    work_dir(spark)
    files = listing(spark, tables_dir).where(is_scanned(F.col("file_name"))).select(
        "file_name", "modified_at"
    )
    counted = dominance.overtakers(
        spark,
        files,
        [F.asc("file_name")],
        [F.asc("modified_at"), F.asc("file_name")],
        "overtaken_by",
    )
    return counted.where(F.col("overtaken_by") > 0)
