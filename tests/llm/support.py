"""Small test corpora with edge cases that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key row score ids size count label text_hash digest spans n_tokens component_id root seed"
).split()

# Synthetic data: Unicode scripts and marks, contractions, special tokens, whitespace, long repeats.
EDGE_CASE_TEXTS = [
    "",
    " ",
    " \t\r\n  \u00a0 \u2003\x1c\x85 ",
    "It's, they'RE; we'll   go!!! 's's 'tis\n\n  ok ",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ ẞ e\u0301 \u0301 ﬁ Ｆｕｌｌ ½ ٣٤ 12345",
    "森の中で 한국어 हिन्दी 🙂👩‍👩‍👧 \x00\ufeff\ufffd a\ua7ce's \U00010940x",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "a" * 5_001,
    "=" * 3_000 + " " * 3_000 + "ab" * 3_000,
]


def make_documents(rows: Iterable[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text[, source])`` rows, adding conflicting column names."""
    docs_df = table(DOCUMENT_SCHEMA, [(*row, None)[:3] for row in rows])
    metadata_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return with_conflicting_columns(docs_df.withColumns(metadata_columns))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def make_edge_case_rows(long_text: str) -> list[tuple]:
    """Return the edge case texts and ``long_text`` as rows, with nulls and duplicate rows and ids."""
    rows = [(None, "no id"), (-1, None), (-2, "same id"), (-2, "other text")]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *rows,
        (-3, long_text),
        (-3, long_text),
        (None, long_text[1:]),
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdgklmnprst", k=6)) for _ in range(num_words)
    )
