"""Column expressions for builder and organisation labels."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def abbreviate(key_col: str, prefix_len: int = 8, suffix_len: int = 6) -> Column:
    """Abbreviate a key as 'prefix..suffix'. The two overlap for short keys: 'abc..abc'."""
    return F.concat(
        F.left(key_col, F.lit(prefix_len)),
        F.lit(".."),
        F.right(key_col, F.lit(suffix_len)),
    )


def null_if_empty(col_name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(col_name, F.lit(""))


def org_label(alias_col: str, description_col: str, key_col: str) -> Column:
    """Label a key with its alias, falling back to its description, then its abbreviation."""
    return F.coalesce(alias_col, null_if_empty(description_col), abbreviate(key_col))


def label_source(alias_col: str, description_col: str) -> Column:
    """Return the source used by `org_label`: 'alias', 'description' or 'key'."""
    return (
        F.when(F.isnotnull(alias_col), "alias")
        .when(null_if_empty(description_col).isNotNull(), "description")
        .otherwise("key")
    )


def normalise_key(key_col: str) -> Column:
    """Trim spaces from a key, lowercase its ASCII letters and strip a leading '0x'."""
    lowercased = F.translate(F.trim(key_col), ascii_uppercase, ascii_lowercase)
    return F.regexp_replace(lowercased, r"\A0x", "")


def name_stem(col_name: str) -> Column:
    """Extract and lowercase the first run of ASCII letters, or return '' if there is none."""
    return F.lower(F.regexp_extract(col_name, "[A-Za-z]+", 0))
