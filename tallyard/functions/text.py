"""Column expressions for parsing and normalizing text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    length,
    lit,
    lower,
    lpad,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    when,
)

# ASCII whitespace. The non-breaking space is deliberately excluded.
WHITESPACE = " \t\n\r\f\v"


def full_match(text: Column, pattern: str) -> Column:
    """Test whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern`` to ``data_type``; return null otherwise."""
    return when(full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer, also accepting values like ``30000.0``; return null for anything else."""
    return regexp_extract(text, r"\A(-?[0-9]+)(?:\.0+)?\z", 1).try_cast(data_type)


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros; unlike ``lpad``, never truncate longer strings."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def extract_first_match(text: Column, *patterns: str) -> Column:
    """Return group 1 of the first pattern with a non-empty capture, or an empty string.

    In the patterns, ``.`` matches any character except a line feed.
    """
    captures = [regexp_extract(text, f"(?d){pattern}", 1) for pattern in patterns]
    nullable_captures = [nullif(capture, lit("")) for capture in captures[:-1]]
    return coalesce(*nullable_captures, captures[-1], lit(""))


def normalize_line_breaks(text: Column) -> Column:
    """Collapse consecutive line breaks into one line feed and trim surrounding whitespace."""
    return btrim(regexp_replace(text, r"[\r\n]+", "\n"), lit(WHITESPACE))


def words(text: Column) -> Column:
    """Split text on whitespace, preserving case and punctuation."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def token_sort_name(name: Column) -> Column:
    """Normalize a name to its lowercase alphanumeric tokens, sorted and joined by spaces."""
    tokens = regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0)
    return array_join(sort_array(transform(tokens, lower)), " ")
