"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum line hash in each window of `run_lines` lines is a fingerprint, so two identical runs of
that length are guaranteed to share one. Only positions with a shared fingerprint are compared
further. Uses only built-in DataFrame functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktally.llm.documents import (
    DOC_KEY,
    annotate_documents,
    select_keyed_texts,
    find_later_occurrences,
    find_duplicates,
)
from blocktally.llm.text import (
    WORD_PATTERN,
    bind,
    index_range,
    split_lines,
    normalise_line,
    remove_lines,
)
from blocktally.workspace import materialise

MIN_RUN_LINES = 3


def remove_repeated_runs(docs: DataFrame, run_lines: int = MIN_RUN_LINES) -> DataFrame:
    """Remove duplicate runs of `run_lines` or more lines, returning every row of `docs`.

    A run is a duplicate if it occurs in an earlier document or earlier in the same one, so the
    first occurrence of every line is kept. Comparison ignores case and spacing. Blank lines neither
    count towards a run nor break it, and those inside a duplicate run are removed with it.

    Adds `removed_lines` (zero-based line numbers in the original text) and `n_lines_removed`. Null
    text stays null, and a fully duplicated text is left with no words. See `documents` for the
    handling of duplicate rows, null ids, column name conflicts and empty tables.
    """
    if run_lines < 1:
        raise ValueError("A run has at least one line")
    matches = find_duplicates(
        materialise(compute_fingerprints(docs, run_lines)), "fingerprint"
    )
    runs = materialise(_extend_matches(matches, run_lines))
    removals = (
        find_later_occurrences(runs, "run", "first_line")
        .select(
            *DOC_KEY, F.explode(F.sequence("first_line", "last_line")).alias("number")
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        line_numbers = F.coalesce(removal.numbers, F.array())
        return {
            "text": remove_lines(F.col("text").cast("string"), removal.numbers),
            "removed_lines": line_numbers,
            "n_lines_removed": F.size(line_numbers).cast("long"),
        }

    return annotate_documents(docs, materialise(removals), build_output_columns)


def compute_fingerprints(docs: DataFrame, run_lines: int = MIN_RUN_LINES) -> DataFrame:
    """Return (DOC_KEY, fingerprint, around) for each line with a window's rightmost minimum hash.

    `around` holds the (hash, number) of that line and of every line sharing a window with it.
    """

    def hash_line(line: Column, line_number: Column) -> Column:
        entry = F.struct(
            F.xxhash64(normalise_line(line)).alias("hash"), line_number.alias("number")
        )
        return F.when(line.rlike(WORD_PATTERN), entry)

    def winnow(lines: Column) -> Column:
        def find_min_index(start: Column) -> Column:
            reversed_hashes = F.reverse(
                F.array(*(lines[start + i].hash for i in range(run_lines)))
            )
            pos_from_end = F.array_position(
                reversed_hashes, F.array_min(reversed_hashes)
            ).cast("int")
            return start + run_lines - pos_from_end

        def build_fingerprint(index: Column) -> Column:
            context_indices = F.sequence(
                F.greatest(index - run_lines + 1, F.lit(0)),
                F.least(index + run_lines, F.size(lines)) - 1,
            )
            context_lines = F.transform(context_indices, lambda i: lines[i])
            return F.struct(
                lines[index].hash.alias("fingerprint"), context_lines.alias("around")
            )

        min_indices = F.transform(
            index_range(F.size(lines) - run_lines + 1), find_min_index
        )
        return F.transform(F.array_distinct(min_indices), build_fingerprint)

    lines = F.array_compact(F.transform(split_lines(F.col("text")), hash_line))
    return select_keyed_texts(docs).select(*DOC_KEY, F.inline(bind(lines, winnow)))


def _extend_matches(matches: DataFrame, run_lines: int) -> DataFrame:
    """Return (DOC_KEY, run, first_line, last_line) for every full run containing a matched line.

    Occurrences of a fingerprint still match if their runs have the same hash, so no pairwise
    comparison is needed. A longer match has a fingerprint in each of its windows, and the
    overlapping runs cover it completely.
    """
    lines = F.slice("around", F.col("shift") + 1, run_lines)
    return matches.select(
        "*", F.explode(index_range(F.size("around") - run_lines + 1)).alias("shift")
    ).select(
        *DOC_KEY,
        F.xxhash64(lines.hash).alias("run"),
        lines[0].number.alias("first_line"),
        lines[run_lines - 1].number.alias("last_line"),
    )
