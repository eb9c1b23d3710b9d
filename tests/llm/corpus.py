"""Small test corpora and simple reference implementations. All text is synthetic."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm.tables import CORPUS_TABLES
from tests.support import make_dataframe

# Edge cases: null, blank, unusual whitespace, non-Latin scripts and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "ONE",
    "two\N{NO-BREAK SPACE}words here",
    "Ünïcödé İstanbul ΟΔΟΣ 漢字 😀 e\N{COMBINING ACUTE ACCENT}\N{LINE SEPARATOR} x\x85 \ny",
    "nul\x00 inside\x00\x00 and \x1c separators \x1f",
    "a" * 5000,
    "<|endoftext|> it's | a ~ b  \n",
    "12345 !!! ...",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document",
    "page",
    "score",
    "kept",
    "n_words",
    "words",
    "lines",
    "line",
    "numbers",
    "doc",
    "variant",
    "component_id",
    "row_hash",
    "queue",
    "start",
    "ids",
    "edits",
    "tree",
    "host",
    "new",
    "verdict",
    "rejected_by",
    "votes",
    "draw",
    "at",
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, width: int) -> frozenset[tuple[str, ...]]:
    words = split_words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def meets_jaccard_threshold(
    left: frozenset, right: frozenset, percent: int = 80
) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def prose(rng: random.Random, num_words: int, vocab_size: int = 50_000) -> str:
    """Generate sentences of random synthetic words."""
    words = []
    for i in range(num_words):
        word = "".join(
            "bacedifolu"[int(digit)] for digit in f"{rng.randrange(vocab_size):03}"
        )
        words.append((word.capitalize() if i % 9 == 0 else word) + "." * (i % 9 == 8))
    return " ".join(words)


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    """Replace ``num_changes`` randomly chosen words in ``text`` with new ones."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = prose(rng, 1, 10**9).lower()
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from rows of id, text, and optionally language and source."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return make_dataframe(spark, CORPUS_TABLES["documents"], rows_with_length).coalesce(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def to_string_array(texts: Iterable[str | None]) -> pa.Array:
    return pa.array(list(texts), pa.string())


def load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids
