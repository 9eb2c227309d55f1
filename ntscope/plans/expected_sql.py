"""DuckDB statements of what the named queries return.

Each constant states one query's result in plain SQL over views named after
the input tables (``nt_lines``, ``dump_files``, ``count_lines``). The tests
run them with DuckDB and compare the rows with the Spark queries, so the SQL
is written for clarity, not speed. DuckDB's regex engine has no possessive
quantifiers; it needs none, as it never backtracks.
"""

from __future__ import annotations

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12)"

_IRI = r'<[^\x00-\x20<>"]*>'
_BNODE = r'_:[^\x00-\x20<>"#]*[^\x00-\x20<>"#.]'
_LIT = r'"[^"\\]*(?:\\.[^"\\]*)*"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^' + _IRI + ")?"
STATEMENT_PATTERN = (
    r"(?s)\A[ \t]*(" + _IRI + "|" + _BNODE + r")[ \t]*(" + _IRI + r")[ \t]*("
    + _IRI + "|" + _BNODE + "|" + _LIT + r")[ \t]*\.[ \t]*(?:#.*)?\z"
)
SKIPPED_PATTERN = r"(?s)\A(?:[ \t\n\r\f]*\z|[ \t]*#)"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# The dump lines: visible files directly in dumps/, byte-order mark removed.
DUMP_LINES = f"""
dump_lines AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
              ELSE value END AS value
  FROM nt_lines
  WHERE regexp_matches(file_name, '^dumps/[^/_.][^/]*$')
)"""

CLASSIFIED = DUMP_LINES + f""",
classified AS (
  SELECT file_name, line_no, value,
         CASE WHEN regexp_matches(value, {_q(STATEMENT_PATTERN)}) THEN 'statement'
              WHEN regexp_matches(value, {_q(SKIPPED_PATTERN)}) THEN 'skipped'
              ELSE 'rejected' END AS kind
  FROM dump_lines
),
statements AS (
  SELECT file_name, line_no,
         regexp_extract(value, {_q(STATEMENT_PATTERN)}, 1) AS subject,
         regexp_extract(value, {_q(STATEMENT_PATTERN)}, 2) AS predicate,
         regexp_extract(value, {_q(STATEMENT_PATTERN)}, 3) AS object
  FROM classified WHERE kind = 'statement'
)"""

TOKENS = DUMP_LINES + f""",
token_lines AS (
  SELECT file_name, line_no,
         regexp_split_to_array(ltrim(value, {_WS}), '[ \\t\\n\\r\\f]+') AS tk
  FROM dump_lines WHERE regexp_matches(value, '[^ \\t\\n\\r\\f]')
),
tokens AS (
  SELECT file_name, line_no,
         nullif(tk[1], '') AS subject, nullif(tk[2], '') AS predicate, nullif(tk[3], '') AS object
  FROM token_lines
)"""

POSITIONS = CLASSIFIED + """,
positions AS (
  SELECT file_name, line_no, 0 AS pos, subject AS term FROM statements
  UNION ALL SELECT file_name, line_no, 1, predicate FROM statements
  UNION ALL SELECT file_name, line_no, 2, object FROM statements
)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body


SCAN_DUMP_LINES = with_ctes(DUMP_LINES, "SELECT * FROM dump_lines")

SCAN_DUMP_LINES_GLOB = with_ctes(
    DUMP_LINES, "SELECT * FROM dump_lines WHERE ends_with(file_name, '.nt')"
)

DROP_BLANK_LINES = with_ctes(
    DUMP_LINES, "SELECT * FROM dump_lines WHERE regexp_matches(value, '[^ \\t\\n\\r\\f]')"
)

TOKENIZE_TRIPLES = with_ctes(TOKENS, "SELECT * FROM tokens")

PARSE_NTRIPLES = with_ctes(CLASSIFIED, "SELECT * FROM statements")

REJECTED_NTRIPLES_LINES = with_ctes(
    CLASSIFIED, "SELECT file_name, line_no, value FROM classified WHERE kind = 'rejected'"
)

TERM_POSITIONS = with_ctes(POSITIONS, "SELECT * FROM positions")

TERMS_AT_POSITION = with_ctes(POSITIONS, "SELECT * FROM positions WHERE pos = 1")

SUBJECT_PREDICATE_PAIRS = with_ctes(TOKENS, "SELECT file_name, line_no, subject, predicate FROM tokens")

_COUNT_LINES = """
saved AS (
  SELECT file_name, line_no, value,
         regexp_extract(value, '(?s)\\A(.*),([0-9]+)\\z', 1) AS subject,
         try_cast(regexp_extract(value, '(?s)\\A(.*),([0-9]+)\\z', 2) AS BIGINT) AS n,
         regexp_matches(value, '(?s)\\A(.*),([0-9]+)\\z') AS shaped
  FROM count_lines
),
parsed AS (SELECT file_name, line_no, subject, n FROM saved WHERE shaped AND n IS NOT NULL)"""

LOAD_SAVED_COUNTS = with_ctes(_COUNT_LINES, "SELECT * FROM parsed")

TERM_STATS_BODY = """
SELECT term,
       count(*) FILTER (WHERE pos = 0) AS subject_count,
       count(*) FILTER (WHERE pos = 1) AS predicate_count,
       count(*) FILTER (WHERE pos = 2) AS object_count
FROM positions WHERE term IS NOT NULL GROUP BY term"""

TERM_STATS_NTRIPLES_JOB = with_ctes(POSITIONS, TERM_STATS_BODY)

TERM_STATS_JOB = with_ctes(
    TOKENS
    + """,
positions AS (
  SELECT 0 AS pos, subject AS term FROM tokens
  UNION ALL SELECT 1, predicate FROM tokens
  UNION ALL SELECT 2, object FROM tokens
)""",
    TERM_STATS_BODY,
)

NTRIPLES_INGEST_JOB = PARSE_NTRIPLES
TOKEN_TRIPLES_INGEST_JOB = TOKENIZE_TRIPLES

PREDICATE_RANKING_JOB = with_ctes(
    TOKENS,
    """SELECT predicate, n, row_number() OVER (ORDER BY n DESC, predicate) AS position
FROM (SELECT predicate, count(*) AS n FROM tokens WHERE predicate IS NOT NULL GROUP BY predicate)""",
)

PREDICATE_COUNTS = with_ctes(
    CLASSIFIED, "SELECT predicate, count(*) AS n FROM statements GROUP BY predicate"
)

TOP_PREDICATES_JOB = with_ctes(
    CLASSIFIED,
    """SELECT predicate, n, row_number() OVER (ORDER BY n DESC, predicate) AS position
FROM (SELECT predicate, count(*) AS n FROM statements GROUP BY predicate)
ORDER BY n DESC, predicate LIMIT 10""",
)

SUBJECT_COUNTS_JOB = with_ctes(TOKENS, "SELECT subject, count(*) AS n FROM tokens GROUP BY subject")

TOP_SUBJECTS_JOB = with_ctes(
    TOKENS,
    """SELECT subject, n, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT subject, count(*) AS n FROM tokens GROUP BY subject)
QUALIFY dense_rank() OVER (ORDER BY n DESC) <= 10""",
)

TOP_SUBJECTS_BY_PREDICATES_JOB = with_ctes(
    CLASSIFIED,
    """SELECT subject, n, row_number() OVER (ORDER BY n DESC, subject) AS position
FROM (SELECT subject, count(DISTINCT predicate) AS n FROM statements GROUP BY subject)
ORDER BY n DESC, subject LIMIT 10""",
)

SAVED_COUNTS_RANKING_JOB = with_ctes(
    _COUNT_LINES,
    """SELECT file_name, line_no, subject, n,
       CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM parsed WHERE starts_with(file_name, 'saved/subject-counts/')
QUALIFY dense_rank() OVER (ORDER BY n DESC) <= 10""",
)

COMPARE_COUNT_RUNS = with_ctes(
    _COUNT_LINES
    + """,
cur AS (SELECT subject, sum(n)::BIGINT AS n FROM parsed
        WHERE starts_with(file_name, 'saved/subject-counts/') GROUP BY subject),
prev AS (SELECT subject, sum(n)::BIGINT AS n FROM parsed
         WHERE starts_with(file_name, 'saved/subject-counts-prev/') GROUP BY subject)""",
    """SELECT coalesce(cur.subject, prev.subject) AS subject, cur.n AS current_n,
       prev.n AS previous_n, cur.n - prev.n AS delta
FROM cur FULL OUTER JOIN prev ON cur.subject = prev.subject""",
)

SUBJECT_TRIPLE_COUNTS = with_ctes(
    CLASSIFIED, "SELECT subject, count(*) AS n FROM statements GROUP BY subject"
)

SUBJECT_DISTINCT_PREDICATES = with_ctes(
    CLASSIFIED, "SELECT subject, count(DISTINCT predicate) AS n FROM statements GROUP BY subject"
)

SUBJECT_COUNTS_PARITY = with_ctes(
    DUMP_LINES,
    f"""SELECT coalesce(nullif(regexp_split_to_array(ltrim(value, {_WS}), '[ \\t\\n\\r\\f]+')[1], ''), '')
         AS subject, count(*) AS n
FROM dump_lines GROUP BY 1""",
)

COUNT_GROUPS = with_ctes(
    CLASSIFIED,
    """SELECT n, list_sort(list(predicate)) AS terms
FROM (SELECT predicate, count(*) AS n FROM statements GROUP BY predicate) GROUP BY n""",
)

FLATTEN_COUNT_GROUPS = PREDICATE_COUNTS


def _ties(counts_sql: str, key: str) -> str:
    return f"""SELECT {key}, n, CAST(dense_rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM ({counts_sql}) QUALIFY dense_rank() OVER (ORDER BY n DESC) <= 10"""


TOP_PREDICATES_WITH_TIES = with_ctes(
    CLASSIFIED, _ties("SELECT predicate, count(*) AS n FROM statements GROUP BY predicate", "predicate")
)

TOP_SUBJECTS_BY_TRIPLES = with_ctes(
    CLASSIFIED, _ties("SELECT subject, count(*) AS n FROM statements GROUP BY subject", "subject")
)

TOP_SUBJECTS_BY_PREDICATES_WITH_TIES = with_ctes(
    CLASSIFIED,
    _ties("SELECT subject, count(DISTINCT predicate) AS n FROM statements GROUP BY subject", "subject"),
)

TOP_OBJECTS = with_ctes(
    CLASSIFIED, _ties("SELECT object, count(*) AS n FROM statements GROUP BY object", "object")
)

TOP_OBJECTS_PER_PREDICATE = with_ctes(
    CLASSIFIED,
    """SELECT predicate, CAST(rank AS INTEGER) AS rank, object, n FROM (
  SELECT predicate, object, n,
         row_number() OVER (PARTITION BY predicate ORDER BY n DESC, object) AS rank
  FROM (SELECT predicate, object, count(*) AS n FROM statements GROUP BY predicate, object))
WHERE rank <= 3""",
)

SUBJECT_PREDICATE_COUNTS = with_ctes(
    CLASSIFIED,
    "SELECT subject, predicate, count(*) AS n FROM statements GROUP BY subject, predicate",
)

CHARACTERISTIC_SETS = with_ctes(
    CLASSIFIED,
    """SELECT predicates, count(*) AS subjects, sum(statements)::BIGINT AS statements FROM (
  SELECT subject, list_sort(list(DISTINCT predicate)) AS predicates, count(*) AS statements
  FROM statements GROUP BY subject) GROUP BY predicates""",
)

PREDICATE_PROFILE = with_ctes(
    CLASSIFIED,
    """SELECT predicate, count(*) AS statements, count(DISTINCT subject) AS distinct_subjects,
       count(DISTINCT object) AS distinct_objects
FROM statements GROUP BY predicate""",
)

TERM_KIND_COUNTS = with_ctes(
    POSITIONS,
    """SELECT CAST(pos AS INTEGER) AS pos,
       CASE WHEN starts_with(term, '<') THEN 'iri' WHEN starts_with(term, '_:') THEN 'blank'
            WHEN starts_with(term, '"') THEN 'literal' END AS kind,
       count(*) AS n
FROM positions GROUP BY 1, 2""",
)

DEGREE_HISTOGRAM = with_ctes(
    CLASSIFIED,
    """SELECT n, count(*) AS subjects
FROM (SELECT subject, count(*) AS n FROM statements GROUP BY subject) GROUP BY n""",
)

MULTI_POSITION_TERMS = with_ctes(
    POSITIONS,
    f"""SELECT * FROM ({TERM_STATS_BODY})
WHERE (subject_count > 0)::INT + (predicate_count > 0)::INT + (object_count > 0)::INT >= 2""",
)

DUPLICATE_STATEMENTS = with_ctes(
    CLASSIFIED,
    """SELECT subject, predicate, object, count(*) AS occurrences, count(DISTINCT file_name) AS files
FROM statements GROUP BY subject, predicate, object HAVING count(*) > 1""",
)

DUMP_SUMMARY_REPORT = with_ctes(
    CLASSIFIED,
    """SELECT
  (SELECT count(DISTINCT file_name) FROM dump_lines) AS files_read,
  (SELECT count(*) FROM dump_lines) AS lines,
  (SELECT count(*) FROM classified WHERE kind = 'skipped') AS skipped_lines,
  (SELECT count(*) FROM statements) AS statements,
  (SELECT count(*) FROM classified WHERE kind = 'rejected') AS rejected_lines,
  (SELECT count(DISTINCT subject) FROM statements) AS distinct_subjects,
  (SELECT count(DISTINCT predicate) FROM statements) AS distinct_predicates,
  (SELECT count(DISTINCT object) FROM statements) AS distinct_objects,
  (SELECT count(DISTINCT t) FROM (SELECT subject AS t FROM statements UNION ALL
     SELECT predicate FROM statements UNION ALL SELECT object FROM statements)) AS distinct_terms""",
)

DUMP_FILE_INVENTORY = """
WITH lines AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
              ELSE value END AS value
  FROM nt_lines
),
kinds AS (
  SELECT file_name,
         count(*) AS line_count,
         count(*) FILTER (WHERE regexp_matches(value, """ + _q(STATEMENT_PATTERN) + """)) AS statement_count,
         count(*) FILTER (WHERE NOT regexp_matches(value, """ + _q(STATEMENT_PATTERN) + """)
                          AND NOT regexp_matches(value, """ + _q(SKIPPED_PATTERN) + """)) AS rejected_count
  FROM lines GROUP BY file_name
)
SELECT d.file_name, regexp_matches(d.file_name, '^dumps/[^/_.][^/]*$') AS is_read,
       coalesce(k.line_count, 0) AS line_count, coalesce(k.statement_count, 0) AS statement_count,
       coalesce(k.rejected_count, 0) AS rejected_count, d.byte_size, d.modified_at
FROM dump_files d LEFT JOIN kinds k USING (file_name)"""

LATE_DUMP_FILES = """
WITH f AS (SELECT file_name, modified_at FROM dump_files
           WHERE regexp_matches(file_name, '^dumps/[^/_.][^/]*$'))
SELECT a.file_name, a.modified_at, count(*) AS overtaken_by
FROM f a JOIN f b ON b.file_name > a.file_name AND b.modified_at < a.modified_at
GROUP BY a.file_name, a.modified_at"""

SAVED_COUNTS_CHECK = with_ctes(
    _COUNT_LINES
    + ",\n"
    + TOKENS.strip()
    + """,
saved_n AS (SELECT subject, sum(n)::BIGINT AS n FROM parsed
            WHERE starts_with(file_name, 'saved/subject-counts/') GROUP BY subject),
computed_n AS (SELECT subject, count(*) AS n FROM tokens GROUP BY subject)""",
    """SELECT coalesce(s.subject, c.subject) AS subject, s.n AS saved_n, c.n AS computed_n,
       CASE WHEN s.n IS NULL THEN 'missing_saved' WHEN c.n IS NULL THEN 'missing_computed'
            WHEN s.n = c.n THEN 'match' ELSE 'mismatch' END AS status
FROM saved_n s FULL OUTER JOIN computed_n c ON s.subject = c.subject""",
)

LANDED = CLASSIFIED + """,
landed AS (
  SELECT s.*, d.modified_at FROM statements s JOIN dump_files d USING (file_name)
)"""


STATEMENT_TABLE_UPSERT = with_ctes(
    LANDED,
    """SELECT subject, predicate, object, count(*) AS occurrences,
       arg_min(file_name, (modified_at, file_name)) AS first_file,
       arg_max(file_name, (modified_at, file_name)) AS last_file
FROM landed GROUP BY subject, predicate, object""",
)

INCREMENTAL_TERM_STATS_MERGE = TERM_STATS_NTRIPLES_JOB
INCREMENTAL_SUBJECT_COUNTS_MERGE = SUBJECT_TRIPLE_COUNTS

# Literal profiles: the annotation after a literal's closing quote.
_LITERALS = CLASSIFIED + r""",
literals AS (
  SELECT predicate, object,
         regexp_extract(object, '(?s)\A"(?:[^"\\]|\\.)*"(.*)\z', 1) AS suffix
  FROM statements WHERE starts_with(object, '"')
)"""

LITERAL_LANGUAGE_PROFILE = with_ctes(
    _LITERALS,
    """SELECT predicate,
       CASE WHEN starts_with(suffix, '@') THEN 'language'
            WHEN starts_with(suffix, '^^') THEN 'datatype' ELSE 'plain' END AS form,
       CASE WHEN starts_with(suffix, '@') THEN lower(substr(suffix, 2)) END AS language,
       count(*) AS statements
FROM literals GROUP BY ALL""",
)

DATATYPE_PROFILE = with_ctes(
    _LITERALS,
    """SELECT predicate, substr(suffix, 3) AS datatype, count(*) AS statements,
       count(DISTINCT object) AS distinct_values
FROM literals WHERE starts_with(suffix, '^^') GROUP BY ALL""",
)

VOCABULARY_USAGE = with_ctes(
    CLASSIFIED,
    """SELECT CASE WHEN contains(predicate, '#') THEN regexp_extract(predicate, '^(.*#)', 1) || '>'
            WHEN contains(predicate, '/') THEN regexp_extract(predicate, '^(.*/)', 1) || '>'
            ELSE predicate END AS namespace,
       count(*) AS statements, count(DISTINCT predicate) AS predicates
FROM statements GROUP BY ALL""",
)

DANGLING_REFERENCES = with_ctes(
    CLASSIFIED,
    """SELECT object, count(*) AS occurrences
FROM statements o
WHERE starts_with(object, '<')
  AND NOT EXISTS (SELECT 1 FROM statements s WHERE s.subject = o.object)
GROUP BY object""",
)

LITERAL_LENGTH_PROFILE = with_ctes(
    _LITERALS,
    """SELECT predicate, count(*) AS literals,
       min(length(object) - length(suffix) - 2) AS min_length,
       max(length(object) - length(suffix) - 2) AS max_length,
       avg(length(object) - length(suffix) - 2) AS avg_length
FROM literals GROUP BY predicate""",
)

_HOST = r"lower(nullif(regexp_extract({t}, '^<[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#>@]*@)?([^/?#>:]+)', 1), ''))"

LINKSET_COUNTS = with_ctes(
    CLASSIFIED + """,
hosts AS (
  SELECT """ + _HOST.format(t="subject") + """ AS subject_host,
         CASE WHEN starts_with(object, '<') THEN """ + _HOST.format(t="object") + """ END AS object_host,
         predicate
  FROM statements
)""",
    """SELECT subject_host, object_host, count(*) AS statements,
       count(DISTINCT predicate) AS predicates
FROM hosts
WHERE subject_host IS NOT NULL AND object_host IS NOT NULL AND subject_host <> object_host
GROUP BY subject_host, object_host""",
)

_CLASSES = CLASSIFIED + """,
typed AS (
  SELECT DISTINCT subject, object AS class FROM statements
  WHERE predicate = '<https://vocab.example.net/core#type>' AND NOT starts_with(object, '"')
)"""

CLASS_LINK_SUMMARY = with_ctes(
    _CLASSES,
    """SELECT coalesce(a.class, '') AS subject_class, predicate, coalesce(b.class, '') AS object_class,
       count(*) AS links
FROM statements s LEFT JOIN typed a ON s.subject = a.subject LEFT JOIN typed b ON s.object = b.subject
WHERE predicate <> '<https://vocab.example.net/core#type>' AND NOT starts_with(object, '"')
GROUP BY ALL""",
)

CLASS_PROPERTY_COVERAGE = with_ctes(
    _CLASSES + """,
used AS (SELECT subject, predicate, count(DISTINCT object) AS objects FROM statements GROUP BY ALL),
sizes AS (SELECT class, count(*) AS instances FROM typed GROUP BY class)""",
    """SELECT class, predicate, instances, count(*) AS with_predicate,
       count(*) / instances AS coverage, max(objects) AS max_objects
FROM typed JOIN used USING (subject) JOIN sizes USING (class) GROUP BY class, predicate, instances""",
)

PREDICATE_COOCCURRENCE = with_ctes(
    CLASSIFIED + ", used AS (SELECT DISTINCT subject, predicate FROM statements)",
    """SELECT a.predicate AS predicate_a, b.predicate AS predicate_b, count(*) AS subjects
FROM used a JOIN used b ON a.subject = b.subject AND a.predicate < b.predicate GROUP BY ALL""",
)

CLEAN_DUMP_RELEASE_JOB = with_ctes(
    CLASSIFIED,
    """SELECT DISTINCT subject || ' ' || predicate || ' '
       || replace(replace(object, chr(10), '\\n'), chr(13), '\\r') || ' .' AS value
FROM statements""",
)

SAME_AS_MERGE_JOB = "WITH RECURSIVE " + CLASSIFIED.strip() + """,
links AS (
  SELECT subject AS a, object AS b FROM statements
  WHERE predicate = '<https://vocab.example.net/core#sameAs>' AND NOT starts_with(object, '"')
),
reached(term, other) AS (
  SELECT a, a FROM links UNION SELECT b, b FROM links
  UNION SELECT term, CASE WHEN other = a THEN b ELSE a END FROM reached JOIN links ON other = a OR other = b
),
mapping AS (SELECT term, min(other) AS canonical FROM reached GROUP BY term)
SELECT coalesce(a.canonical, subject) AS subject, predicate, coalesce(b.canonical, object) AS object,
       count(*) AS occurrences
FROM statements LEFT JOIN mapping a ON subject = a.term LEFT JOIN mapping b ON object = b.term
WHERE predicate <> '<https://vocab.example.net/core#sameAs>' OR starts_with(object, '"')
GROUP BY ALL"""

TERM_DICTIONARY_JOB = with_ctes(
    POSITIONS + """,
terms AS (SELECT term, row_number() OVER (ORDER BY term) AS id FROM (SELECT DISTINCT term FROM positions))""",
    """SELECT DISTINCT s.id AS subject_id, p.id AS predicate_id, o.id AS object_id
FROM statements JOIN terms s ON subject = s.term JOIN terms p ON predicate = p.term JOIN terms o ON object = o.term""",
)

DATASET_DESCRIPTION_JOB = with_ctes(
    _CLASSES + """,
totals AS (
  SELECT (SELECT count(*) FROM (SELECT DISTINCT subject, predicate, object FROM statements)) AS triples,
         count(DISTINCT subject) AS "distinctSubjects", count(DISTINCT object) AS "distinctObjects",
         count(DISTINCT predicate) AS properties, (SELECT count(DISTINCT class) FROM typed) AS classes
  FROM statements
),
properties AS (
  SELECT predicate, count(DISTINCT (subject, object)) AS triples, count(DISTINCT subject) AS "distinctSubjects",
         count(DISTINCT object) AS "distinctObjects"
  FROM statements GROUP BY predicate
)""",
    """SELECT 'dataset' AS part, '' AS resource, measure, value
FROM (UNPIVOT totals ON triples, "distinctSubjects", "distinctObjects", properties, classes INTO NAME measure VALUE value)
UNION ALL SELECT 'property', predicate, measure, value
FROM (UNPIVOT properties ON triples, "distinctSubjects", "distinctObjects" INTO NAME measure VALUE value)
UNION ALL SELECT 'class', class, 'entities', count(*) FROM typed GROUP BY class""",
)
