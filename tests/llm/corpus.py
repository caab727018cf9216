"""Small synthetic text corpora, including the edge-case rows that operators must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktally.llm.documents import key_columns
from blocktally.specs import statement
from tests.comparison import assert_same_table, run_sql
from tests.tables import make_df

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """
    place digest row original count key found line number content start end shard part position
    virtual_slot kept n_words leaks contaminated licenses removed_lines removed_spans ids score
    value path set_id component_id copy odd.name
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "\n\n",
    "word",
    "two words",
    "Ünïcode ΟΔΟΣ İstanbul e\u0301 漢字 😀 a\u00a0b c\u2028d \x00 \x1c \ufeffmark \ufffe",
    "it's we'LL 12,345.6 <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> </w>",
    "a" * 3000,
]


class TextGenerator:
    """Seeded generator of synthetic words, mixed with a few high-frequency stop words."""

    def __init__(self, seed: int = 0):
        self.draw = random.Random(seed)

    def word(self) -> str:
        if self.draw.random() < 0.35:
            return self.draw.choice(["the", "of", "and", "to", "in"])
        syllables = "ba ke mi no ru sa te vo zu lé gor ish".split()
        return "".join(self.draw.choices(syllables, k=self.draw.randint(2, 4)))

    def sentence(self, n_words: int = 10) -> str:
        return " ".join(self.word() for _ in range(n_words)).capitalize() + "."

    def lines(self, n_lines: int, n_words: int = 10) -> list[str]:
        return [self.sentence(n_words) for _ in range(n_lines)]

    def text(self, n_lines: int = 8) -> str:
        return "\n".join(self.lines(n_lines))

    def reworded(self, text: str, edit_rate: float) -> str:
        """Apply a substitution, deletion or insertion at each word with probability `edit_rate`."""

        def edit(word: str) -> str:
            choices = [self.word(), self.word(), "", f"{word} {self.word()}"]
            return self.draw.choice(choices) if self.draw.random() < edit_rate else word

        return " ".join(filter(None, map(edit, text.split(" "))))


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build edge-case rows, including a very long text, duplicate rows and ids, and nulls."""
    text_gen = TextGenerator(99)
    duplicate_row = (first_id - 1, text_gen.text(), "odd")
    return [
        *((first_id + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)),
        duplicate_row,
        duplicate_row,
        (first_id - 2, text_gen.text(), "odd"),
        (first_id - 2, text_gen.text(), "odd"),
        (first_id - 3, text_gen.text(3000), None),
        (None, text_gen.text(), None),
        (None, None, None),
    ]


def make_numbered_rows(texts: list[str], source: str = "web") -> list[tuple]:
    """Build (doc_id, text, source) rows with sequential ids starting at 0."""
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a randomly ordered (doc_id, text, source) DataFrame and add `CONFLICTING_COLUMNS`."""
    rows = random.Random(0).sample(rows, len(rows))
    df = make_df(spark, "doc_id bigint, text string, source string", rows).coalesce(3)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def collect_ordered_docs(docs: DataFrame) -> list[tuple]:
    """Collect (doc_id, text) for every row, sorted by document key."""
    return [
        tuple(row)
        for row in docs.select("doc_id", "text").orderBy(*key_columns()).collect()
    ]


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `result` matches the reference SQL query on the columns the query returns."""
    expected = run_sql(
        statement("blocktally.llm", query_name), data_dir, also=["documents"]
    )
    assert_same_table(result.select(*expected.column_names), expected)
