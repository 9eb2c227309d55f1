"""Column expressions that decode N-Triples literals into values.

Escapes are resolved piece by piece with array functions, and only in literals
that hold a backslash. Numbers and times follow the XML Schema types integer,
decimal and dateTime.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ntscope.functions.ntriples import literal_suffix

# Escapes that name a character: not a surrogate, nor beyond the last code point.
_FOUR = "[0-9A-Fa-f]{4}"
_NO_SURROGATE = "(?![dD][89A-Fa-f])" + _FOUR
_ESCAPE = rf"\\(?:[tbnrf\"'\\]|u{_NO_SURROGATE}|U0000{_NO_SURROGATE}|U000[1-9A-Fa-f]{_FOUR}|U0010{_FOUR})"
_VALID = rf"\A[^\\]*+(?:{_ESCAPE}[^\\]*+)*+\z"
_PIECES = rf"(?s)\\u{_FOUR}|\\U{_FOUR}{_FOUR}|\\.|[^\\]++"
_SHORT = {"t": "\t", "b": "\b", "n": "\n", "r": "\r", "f": "\f"}

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
_DATE_TIME = (
    r"\A(-?(?:[1-9][0-9]{3,}|0[0-9]{3}))-([0-9]{2})-([0-9]{2})"
    r"T(?:((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])(?:\.([0-9]+))?|24:00:00(?:\.0+)?)"
    r"(?:Z|([+-](?:0[0-9]|1[0-3]):[0-5][0-9]|[+-]14:00))?\z"
)


def _character(piece: Column) -> Column:
    """The text that one piece stands for."""
    code = F.lpad(F.substr(piece, F.lit(3)), 8, "0")
    # The letter before the character keeps U+FEFF from being taken as a byte-order mark.
    code = F.when(piece.rlike(r"\A\\[uU]"), code).otherwise(F.lit("00000000"))
    named = F.substr(F.decode(F.unhex(F.concat(F.lit("00000041"), code)), "UTF-32"), F.lit(2))
    second = F.substr(piece, F.lit(2))
    result = F.when(~piece.startswith("\\"), piece).when(piece.rlike(r"\A\\[uU]"), named)
    for letter, character in _SHORT.items():
        result = result.when(second == letter, F.lit(character))
    return result.otherwise(second)


def literal_text(term: Column) -> Column:
    """The characters of a literal with escapes resolved; null if an escape is invalid."""
    inner = F.substr(term, F.lit(2), F.length(term) - F.length(literal_suffix(term)) - F.lit(2))
    pieces = F.when(inner.rlike(_VALID), F.regexp_extract_all(inner, F.lit(_PIECES), F.lit(0)))
    return F.when(~inner.contains("\\"), inner).otherwise(F.array_join(F.transform(pieces, _character), ""))


def integer_value(text: Column) -> Column:
    """The value of an integer; null if it is invalid or too large for a double."""
    return _finite(F.when(text.rlike(_INTEGER), text.try_cast("double")))


def decimal_value(text: Column) -> Column:
    """The value of a decimal; null if it is invalid or too large for a double."""
    return _finite(F.when(text.rlike(_DECIMAL), text.try_cast("double")))


def _finite(number: Column) -> Column:
    return F.when(F.abs(number) < float("inf"), number)


def date_time_value(text: Column) -> Column:
    """A dateTime in UTC, cut to microseconds; null if invalid or outside years 1 to 9999."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATE_TIME, i)

    clock, offset = F.split(part(4), ":"), part(6)
    midnight = part(4) == ""  # 24:00:00 is the start of the next day
    seconds = F.concat(F.get(clock, F.lit(2)), F.lit("."), F.rpad(F.substring(part(5), 1, 6), 6, "0"))

    def number(value: Column, kind: str = "int") -> Column:
        return F.when(midnight, F.lit(0).cast(kind)).otherwise(value.try_cast(kind))

    local = F.try_make_timestamp_ntz(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"),
        number(F.get(clock, F.lit(0))), number(F.get(clock, F.lit(1))), number(seconds, "decimal(16,6)"),
    )
    sign = F.when(offset.startswith("-"), 1).otherwise(-1)
    hours = F.coalesce(F.substring(offset, 2, 2).try_cast("int"), F.lit(0)) * sign
    minutes = F.coalesce(F.substring(offset, 5, 2).try_cast("int"), F.lit(0)) * sign
    utc = local + F.make_dt_interval(F.when(midnight, 1).otherwise(0), hours, minutes)
    near = F.length(part(1)) <= 5  # years further off would not fit a timestamp
    return F.when(text.rlike(_DATE_TIME) & near, F.when(F.year(utc).between(1, 9999), utc))
