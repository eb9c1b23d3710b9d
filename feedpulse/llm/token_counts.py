"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree whose leaves are short spans of whole pre-tokens. After an edit,
only the affected leaves, with one character of context, are re-encoded, and their ancestors' sums
are updated. The result is identical to counting the tokens of the whole edited text.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.edits import EDITS_SCHEMA, normalize_edits, splice
from feedpulse.llm.pseudonyms import TRIAL_KEY, pseudonymise
from feedpulse.llm.ragged import Ragged, expand_row_indices
from feedpulse.llm.segment_tree import CHARS, TOKENS, SegmentTree
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.tokens import (
    ENCODE_BATCH_BYTES,
    BatchEncoder,
    segment_offsets,
    broadcast_tokenizer,
)
from feedpulse.sources.tables import Tables

_TREES_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "tree": pa.binary(),
        **dict.fromkeys(
            ("tokens_before", "n_tokens", "n_edits", "chars_reencoded"), pa.int64()
        ),
    }
)
_TREES_DDL = (
    "doc_id bigint, text string, tree binary,"
    " tokens_before bigint, n_tokens bigint, n_edits bigint, chars_reencoded bigint"
)


@dataclass(frozen=True)
class TokenCountConfig:
    """Token counting settings: the ``tokenizers`` file and the number of words per tree leaf."""

    tokenizer: str = "byte_bpe_50k.json"
    leaf_words: int = 32


def tokens_after_pseudonyms(
    spark: SparkSession, tables: Tables, *, key: bytes = TRIAL_KEY
) -> DataFrame:
    """Return each row's token count before and after its personal data is pseudonymised.

    Only counts are returned, so using a public ``key`` leaks nothing.
    """
    docs = read_corpus(spark, tables).select("doc_id", "text")
    docs_with_edits = pseudonymise(docs, key).selectExpr(
        "document.*", "binary(NULL) AS tree", "edits"
    )
    return apply_inline_edits(docs_with_edits).selectExpr(
        "doc_id",
        "tokens_before AS n_tokens",
        "n_tokens AS n_tokens_edited",
        "n_edits",
        "chars_reencoded",
    )


def count_tokens(
    docs: DataFrame,
    edits: DataFrame | None = None,
    counting: TokenCountConfig = TokenCountConfig(),
) -> DataFrame:
    """Build each document's segment tree and apply any ``edits`` with :func:`apply_edits`.

    Persist the result and pass it to that function to apply later edits incrementally.
    """
    initial_df = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("tree"))
    return apply_edits(initial_df, edits, counting)


def apply_edits(
    trees: DataFrame,
    edits: DataFrame | None,
    counting: TokenCountConfig = TokenCountConfig(),
) -> DataFrame:
    """Apply ``edits`` and return each row's ``doc_id``, updated ``text`` and ``tree``, old and new
    token counts (``tokens_before``, ``n_tokens``), ``n_edits`` and ``chars_reencoded``.

    An edit (``doc_id``, ``start``, ``length``, ``replacement``) refers to the input text. Edits are
    deduplicated; see :func:`feedpulse.llm.edits.normalize_edits` for null and overlap handling. An
    edit applies to every row with its id, and a null id matches no rows. A null text has no tokens
    and stays null unless it is edited. Missing trees are built, other columns are ignored, and
    empty input gives empty output. Existing trees must come from the same tokenizer. A text may be
    of any length, but must fit into a task's memory together with its edits.
    """
    df = trees.selectExpr("bigint(doc_id) AS doc_id", "text", "tree")
    if edits is None:
        df = df.withColumn("edits", F.lit(None).cast(EDITS_SCHEMA))
    else:
        distinct_edits = F.collect_set(F.struct("start", "length", "replacement")).cast(
            EDITS_SCHEMA
        )
        edits_by_doc = stored(
            edits.groupBy("doc_id").agg(distinct_edits.alias("edits"))
        )
        df = join_lookup(df, edits_by_doc, ["doc_id"], "left")
    return apply_inline_edits(df, counting)


def apply_inline_edits(
    trees: DataFrame, counting: TokenCountConfig = TokenCountConfig()
) -> DataFrame:
    """Like :func:`apply_edits`, but read each row's edits from its ``edits`` array column.

    There is no join or shuffle, so ids may be null or shared by different texts.
    """
    tokenizer_broadcast = broadcast_tokenizer(trees.sparkSession, counting.tokenizer)
    edits_sql = "IF(size(edits) > 0, edits, NULL) AS edits"
    df = trees.selectExpr("bigint(doc_id) AS doc_id", "text", "tree", edits_sql)

    def update_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_by_text_size(batches, ENCODE_BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_broadcast.value)
            yield _apply_edits_to_batch(batch, encoder, counting.leaf_words)

    return df.mapInArrow(update_partition, _TREES_DDL)


def _build_leaves(
    texts: pa.Array, encoder: BatchEncoder, leaf_words: int
) -> list[np.ndarray]:
    """Return each text's character and token counts, one row per ``leaf_words`` segments."""
    text_bytes = Ragged.from_bytes(texts)
    offsets = segment_offsets(text_bytes)
    first_segments = np.searchsorted(offsets, text_bytes.offsets)
    leaf_counts = -(-np.diff(first_segments) // leaf_words)
    rows, leaf_indices = expand_row_indices(leaf_counts)
    offsets = np.append(
        offsets[first_segments[rows] + leaf_indices * leaf_words],
        len(text_bytes.values),
    )
    leaf_texts = Ragged(text_bytes.values, offsets).to_binary().view(pa.string())
    sizes = np.column_stack(
        [pc.utf8_length(leaf_texts).to_numpy(), encoder.encode(leaf_texts).sizes]
    )
    return np.split(sizes, np.cumsum(leaf_counts))[:-1]


def _apply_edits_to_batch(
    batch: pa.RecordBatch, encoder: BatchEncoder, leaf_words: int
) -> pa.RecordBatch:
    texts = batch["text"]
    initial_leaves = iter(
        _build_leaves(texts.filter(batch["tree"].is_null()), encoder, leaf_words)
    )
    trees = [
        (
            SegmentTree.from_bytes(tree_bytes)
            if tree_bytes
            else SegmentTree.over(next(initial_leaves))
        )
        for tree_bytes in batch["tree"].to_pylist()
    ]
    totals_before = np.array([tree.nodes[1] for tree in trees], np.int64)
    if (totals_before[:, CHARS] != pc.utf8_length(texts).fill_null(0).to_numpy()).any():
        raise ValueError("a text was changed without its tree; set that tree to null")

    is_edited = batch["edits"].is_valid()
    n_edits, chars_reencoded = np.zeros((2, len(batch)), np.int64)
    regions_by_row, snippets, new_texts = {}, [], []
    for row in pc.indices_nonzero(is_edited).to_pylist():
        text = texts[row].as_py()
        edits = normalize_edits(batch["edits"][row].as_py(), len(text or ""))
        regions_by_row[row] = trees[row].regions(edits)
        row_snippets = [
            splice(text or "", r.edits, r.start, r.stop) for r in regions_by_row[row]
        ]
        n_edits[row], chars_reencoded[row] = len(edits), sum(map(len, row_snippets))
        snippets += row_snippets
        new_texts.append(splice(text or "", edits) if edits else text)

    new_leaves = iter(
        _build_leaves(pa.array(snippets, pa.string()), encoder, leaf_words)
    )
    for row, regions in regions_by_row.items():
        trees[row].replace(
            list(zip(regions, islice(new_leaves, len(regions)), strict=True))
        )
    columns = [
        batch["doc_id"],
        pc.replace_with_mask(texts, is_edited, pa.array(new_texts, pa.string())),
        [tree.nodes.tobytes() for tree in trees],
        totals_before[:, TOKENS].copy(),
        [tree.nodes[1, TOKENS] for tree in trees],
        n_edits,
        chars_reencoded,
    ]
    return pa.record_batch(columns, _TREES_ARROW_SCHEMA)
