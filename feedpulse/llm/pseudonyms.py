"""Keyed, format-preserving pseudonymisation of PII.

Card numbers, IBANs, social security numbers, phone numbers, IP addresses, dates, email addresses
and access tokens are each permuted within their format. The mapping is deterministic across
documents and executors, needs no lookup table or shuffle, and is collision-free. Anyone who has
the key can reverse it.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.edits import EDIT_ARROW_TYPE, EDITS_SCHEMA, Edit, splice
from feedpulse.llm.feistel import FeistelCipher
from feedpulse.llm.personal_formats import (
    CANDIDATE_PATTERN,
    PII_FORMATS,
    PREFILTER_PATTERN,
)
from feedpulse.llm.tables import read_corpus
from feedpulse.sources.tables import Tables

# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF_KEY = "spark.feedpulse.llm.pseudonymSecret"
TRIAL_KEY = b"a public key, for trial runs only"

_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "edits": pa.list_(EDIT_ARROW_TYPE),
        "kinds": pa.list_(pa.string()),
    }
)


def trial_pseudonyms(spark: SparkSession, tables: Tables) -> DataFrame:
    """Preview the replacements in each document. The trial key is public, so anyone can reverse them."""
    return pseudonymised_documents(spark, tables, key=TRIAL_KEY)


def pseudonymised_documents(
    spark: SparkSession, tables: Tables, *, key: bytes | None = None
) -> DataFrame:
    """Return each document's pseudonymised text, replacement count and the kinds of PII replaced.

    If ``key`` is not provided, it must be set in the session config under ``SECRET_CONF_KEY``.
    """
    docs_df = read_corpus(spark, tables).select("doc_id", "text")
    return pseudonymise(
        docs_df, key or spark.conf.get(SECRET_CONF_KEY, "").encode()
    ).selectExpr(
        "document.doc_id",
        "text",
        "bigint(size(edits)) AS n_replaced",
        "array_join(sort_array(array_distinct(kinds)), ',') AS kinds",
    )


def pseudonymise(docs_df: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Return each row as a ``document`` struct with its new ``text``, ``edits`` and PII ``kinds``.

    Invalid values, such as numbers with a bad checksum or impossible dates, are left unchanged.
    Text length is preserved, and there is no length limit on texts, addresses or tokens. Null text
    stays null and has no edits. Rows are processed independently regardless of ID, so duplicate
    rows get identical results and empty input gives empty output. Input column names cannot collide
    with output columns. With ``undo``, pseudonyms created with ``key`` are restored to their
    original values.
    """
    if not key:
        raise ValueError(
            f"pseudonyms need a key that is not empty; see {SECRET_CONF_KEY}"
        )
    cipher = FeistelCipher(key, -1 if undo else 1)

    def pseudonymise_text(text: str | None) -> tuple:
        replacements = list(_find_replacements(text or "", cipher))
        edits = [edit for edit, _ in replacements]
        return (
            splice(text, edits) if edits else None,
            edits,
            [kind for _, kind in replacements],
        )

    @F.arrow_udf(f"text string, edits {EDITS_SCHEMA}, kinds array<string>")
    def pseudonymise_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (pseudonymise_text(text.as_py()) for text in texts),
            _RESULT_TYPE,
            size=len(texts),
        )

    # Prefilter in the JVM so that only texts that may contain PII are sent to Python.
    candidate_text = F.when(
        F.col("text").rlike(PREFILTER_PATTERN.pattern), F.col("text")
    )
    return docs_df.select(
        F.struct("*").alias("document"), pseudonymise_udf(candidate_text).alias("new")
    ).selectExpr(
        "document",
        "coalesce(new.text, document.text) AS text",
        "new.edits",
        "new.kinds",
    )


def _find_replacements(text: str, cipher: FeistelCipher) -> Iterator[tuple[Edit, str]]:
    """Yield (edit, kind) for each valid PII value, scanning only lines that match the prefilter."""
    line_end = 0
    while prefilter_match := PREFILTER_PATTERN.search(text, line_end):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        line_end = text.find("\n", pos) % (len(text) + 1)
        while candidate := CANDIDATE_PATTERN.search(text, pos, line_end):
            kind = candidate.lastgroup
            pseudonym = PII_FORMATS[kind][1](
                candidate[0], partial(cipher.move, tweak=kind)
            )
            if pseudonym:
                yield Edit(candidate.start(), len(pseudonym), pseudonym), kind
            pos = candidate.start() + len(pseudonym or " ")
