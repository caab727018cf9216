"""Column expressions for processing words and lines, using built-in Spark functions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_SPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates an expression inside a lambda for every element, which would make per-word
    processing quadratic.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, by default the words delimited by ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Empty text yields one empty line."""
    return F.split(text, "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def normalise_line(line: Column) -> Column:
    """Lowercase and trim the line, collapsing whitespace to single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, _IRREGULAR_SPACE_PATTERN, " ")))


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based `line_numbers`. A null array leaves the text unchanged."""

    def concat_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), line_numbers)
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        bind(split_lines(text), concat_remaining_lines)
    )
