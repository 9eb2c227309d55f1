"""Column expressions for reading N-Triples lines.

Two reading modes exist. Token mode takes the first three whitespace tokens
of a line and never rejects anything. N-Triples mode matches a lenient form
of the N-Triples line grammar and keeps whole terms, so literals with spaces
survive intact. Every function here returns a ``Column`` built from Spark's
own expressions, so it runs inside whole-stage code generation.

Each Spark regex function decodes its whole input string once, and literals
can be a megabyte long, so the parser runs one regex per line and then cuts
the result with byte-level string functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters of token mode: space, tab, line feed, carriage return, form feed.
# Vertical tab and no-break space are not delimiters.
TOKEN_DELIMITERS = " \t\n\r\f"
_WS_CLASS = "[ \\t\\n\\r\\f]"
_TOKEN_CLASS = "[^ \\t\\n\\r\\f]"

# The N-Triples line grammar, lenient: escapes are neither checked nor
# decoded and IRIs need not be absolute.
IRI = r'<[^\x00-\x20<>"]*+>'
BNODE = r'_:[^\x00-\x20<>"#]*[^\x00-\x20<>"#.]'
LITERAL = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"(?:@[A-Za-z]+(?:-[A-Za-z0-9]+)*|\^\^' + IRI + r")?"
STATEMENT = (
    r"(?s)\A[ \t]*(" + IRI + "|" + BNODE + r")[ \t]*(" + IRI + r")[ \t]*("
    + IRI + "|" + BNODE + "|" + LITERAL + r")[ \t]*\.[ \t]*(?:#.*)?\z"
)

# Lines that are neither statements nor errors: empty, blank, or a comment
# whose first character other than space or tab is '#'.
SKIPPED = r"(?s)\A(?:[ \t\n\r\f]*\z|[ \t]*#)"

BOM = "\ufeff"


def has_content(value: Column) -> Column:
    """True when the line has a character other than the token delimiters."""
    return value.rlike(_TOKEN_CLASS)


def strip_bom(value: Column, line_no: Column) -> Column:
    """Remove a byte-order mark that starts the first line of a file."""
    return F.when(
        (line_no == 1) & value.startswith(BOM), F.substr(value, F.lit(2))
    ).otherwise(value)


def first_tokens(value: Column, n: int = 3) -> list[Column]:
    """The first ``n`` whitespace tokens of a line; null where missing.

    One split with a limit stops after ``n`` cuts, so a long tail is never
    tokenized.
    """
    parts = F.split(F.ltrim(value, F.lit(TOKEN_DELIMITERS)), _WS_CLASS + "+", n + 1)
    return [F.nullif(F.get(parts, i), F.lit("")) for i in range(n)]


def first_token_or_empty(value: Column) -> Column:
    """The first whitespace token, or '' for a line without one."""
    return F.coalesce(first_tokens(value, 1)[0], F.lit(""))


def rewrite_statement(value: Column) -> Column:
    """A statement line rewritten to ``subject predicate object``; other lines unchanged.

    Subjects and predicates cannot hold a space, so the first two spaces of
    the rewrite cut the terms apart, and the rewrite always differs from a
    matching line (it lacks the final dot), so comparing it with the input
    tells whether the line matched.
    """
    return F.regexp_replace(value, F.lit(STATEMENT), F.lit("$1 $2 $3"))


def split_rewritten(rewritten: Column) -> tuple[Column, Column, Column]:
    """``(subject, predicate, object)`` of a rewritten statement line."""
    subject = F.substring_index(rewritten, " ", 1)
    predicate = F.substring_index(F.substring_index(rewritten, " ", 2), " ", -1)
    obj = F.substr(rewritten, F.length(subject) + F.length(predicate) + F.lit(3))
    return subject, predicate, obj


def statement_terms(value: Column) -> tuple[Column, Column, Column, Column]:
    """Match a line against the N-Triples grammar in one expression.

    Returns ``(is_statement, subject, predicate, object)``; the terms are
    verbatim and null unless the line is a statement. Each use repeats the
    match, so DataFrame code should compute ``rewrite_statement`` once into a
    column and split that (as ``ntscope.operators.ingest`` does).
    """
    rewritten = rewrite_statement(value)
    is_statement = rewritten != value
    s, p, o = split_rewritten(rewritten)
    return is_statement, F.when(is_statement, s), F.when(is_statement, p), F.when(is_statement, o)


def line_kind(value: Column, is_statement: Column) -> Column:
    """'statement', 'skipped' (blank or comment) or 'rejected'."""
    return (
        F.when(is_statement, F.lit("statement"))
        .when(value.rlike(SKIPPED), F.lit("skipped"))
        .otherwise(F.lit("rejected"))
    )


def term_kind(term: Column) -> Column:
    """'iri', 'blank' or 'literal' from a term's first characters."""
    return (
        F.when(term.startswith("<"), F.lit("iri"))
        .when(term.startswith("_:"), F.lit("blank"))
        .when(term.startswith('"'), F.lit("literal"))
    )


def is_resource(term: Column) -> Column:
    """True for IRIs and blank nodes, the terms that are graph nodes."""
    return term.startswith("<") | term.startswith("_:")


def literal_suffix(term: Column) -> Column:
    """What follows a literal's closing quote: '', '@tag' or '^^<datatype>'.

    Quotes inside a literal are escaped and a datatype IRI holds none, so the
    text after the last quote is the suffix. The search runs from the end of
    the term, so a megabyte literal costs no more than a short one. Null for
    IRIs and blank nodes.
    """
    return F.when(term.startswith('"'), F.substring_index(term, '"', -1))


def literal_language(term: Column) -> Column:
    """The language tag of a literal in lower case, or null.

    Language tags are case-insensitive (BCP 47), so '@EN' and '@en' are one
    language.
    """
    suffix = literal_suffix(term)
    return F.when(suffix.startswith("@"), F.lower(F.substr(suffix, F.lit(2))))


def literal_datatype(term: Column) -> Column:
    """The datatype IRI of a typed literal, brackets kept, or null."""
    suffix = literal_suffix(term)
    return F.when(suffix.startswith("^^"), F.substr(suffix, F.lit(3)))


def literal_form(term: Column) -> Column:
    """'language', 'datatype' or 'plain' for a literal; null for other terms."""
    suffix = literal_suffix(term)
    return (
        F.when(suffix.startswith("@"), F.lit("language"))
        .when(suffix.startswith("^^"), F.lit("datatype"))
        .when(suffix.isNotNull(), F.lit("plain"))
    )


def iri_namespace(iri: Column) -> Column:
    """The namespace of an IRI term: its text up to the last '#', else the last '/'.

    The result keeps the angle brackets, as in ``<https://example.org/v#>``.
    An IRI with neither character is its own namespace.
    """
    after_hash = F.substring_index(iri, "#", -1)
    after_slash = F.substring_index(iri, "/", -1)
    local = F.when(F.instr(iri, "#") > 0, after_hash).when(F.instr(iri, "/") > 0, after_slash)
    cut = F.substr(iri, F.lit(1), F.length(iri) - F.length(local))
    return F.when(local.isNull(), iri).otherwise(F.concat(cut, F.lit(">")))


# An IRI term with an authority: scheme, '://', optional user info, host.
_IRI_HOST = r"^<[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#>@]*@)?([^/?#>:]+)"


def iri_host(term: Column) -> Column:
    """The lower-case host of an IRI term with an authority, or null.

    Host names are case-insensitive, so ``KB.example.org`` and
    ``kb.example.org`` are one host. IRIs without an authority (``urn:``,
    ``mailto:``), blank nodes and literals have no host.
    """
    # the regex sits inside the IRI branch only: Spark decodes a string
    # whole before matching, which would be costly for long literals
    host = F.lower(F.regexp_extract(term, _IRI_HOST, 1))
    return F.when(term.startswith("<"), F.nullif(host, F.lit("")))


def literal_length(term: Column) -> Column:
    """Characters between a literal's quotes, escapes counted as written; null for other terms."""
    suffix = literal_suffix(term)
    return F.when(suffix.isNotNull(), F.length(term) - F.length(suffix) - F.lit(2))
