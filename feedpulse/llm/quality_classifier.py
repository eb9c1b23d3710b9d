"""Document quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document, and a label model estimates their accuracies
from the aggregated vote counts. Its posteriors on a bounded sample serve as soft labels for a
logistic regression over hashed word features. That model then scores the full text of every
document, including those on which the labelling functions abstain.
"""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.dataflow import sample_texts, stored
from feedpulse.llm.label_model import LabelModel, sigmoid
from feedpulse.llm.ragged import Ragged, count_pairs, run_start_mask
from feedpulse.llm.shingles import hash_strings, mix64, split_words
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.text_measures import MEASURES, sql_let, reuse_word_arrays
from feedpulse.sources.tables import Tables

logger = logging.getLogger(__name__)

SAMPLE_SIZE = 20_000
MAX_ITERATIONS = 50
# Vote combinations are counted in memory, and this many functions produce about half a million.
MAX_LABELLING_FUNCTIONS = 12

# Words and shapes hash into separate bucket ranges so that words cannot collide with the few shapes.
_SPELLING_SLOTS, _SLOTS = 1 << 10, 1 << 14
_SLOTS_PER_FEATURE = 1 << 9
_REG_PARAM = 1e-4
_TRAINING_SCHEMA = StructType().add("features", VectorUDT()).add("good", "double")


@dataclass(frozen=True)
class LabellingFunction:
    """Threshold heuristic on the SQL expression ``value``, which may use ``{measure}`` placeholders.

    Votes bad at or beyond ``bad`` and good at or beyond ``good``. Abstains between the two
    thresholds or when the value is null.
    """

    value: str
    bad: float
    good: float

    @property
    def vote(self) -> str:
        """SQL expression for the vote. Requires a non-null ``text`` column."""
        value_sql = self.value.format_map(MEASURES)
        normalised_sql = f"(({value_sql}) - {self.bad}D) / ({self.good}D - {self.bad}D)"
        return sql_let("way", normalised_sql, "IF(way <= 0, -1, IF(way >= 1, 1, 0))")


LABELLING_FUNCTIONS = {
    "length": LabellingFunction("{n_words}", bad=9, good=30),
    "symbols": LabellingFunction(
        "try_divide({n_symbols}, {n_words})", bad=0.2, good=0.02
    ),
    "letters": LabellingFunction(
        "try_divide({n_letters}, length(text))", bad=0.6, good=0.75
    ),
    "stutter": LabellingFunction(
        "try_divide({n_stutters}, {n_words})", bad=0.3, good=0.05
    ),
    "prose": LabellingFunction(
        "try_divide({n_prose_words}, {n_words} + 2)", bad=0.6, good=0.8
    ),
    "sentences": LabellingFunction(
        "{n_sentence_breaks} / ({n_words} + 1)", bad=0.01, good=0.03
    ),
    "variety": LabellingFunction(
        "{n_prose_types} / pow({n_words} + 4, 0.9)", bad=0.7, good=0.9
    ),
}


@dataclass(frozen=True)
class QualityScorer:
    """Linear model over hashed features, with the estimated ``accuracies`` of its labelling functions."""

    weights: np.ndarray
    intercept: float
    accuracies: Mapping[str, float]


def quality_scores(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's probability of being good quality, and whether it is at least 0.5."""
    docs_df = read_corpus(spark, tables).select("doc_id", "text")
    scored_df = score(docs_df, train_scorer(docs_df))
    return scored_df.selectExpr("document.doc_id", "score", "score >= 0.5 AS kept")


def train_scorer(
    docs_df: DataFrame,
    labelling_fns: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    sample_size: int = SAMPLE_SIZE,
    most_steps: int = MAX_ITERATIONS,
) -> QualityScorer:
    """Fit the label model on all documents, then the scorer on at most ``sample_size`` of them.

    Null text is treated as empty, and long text is not truncated. IDs may be null or non-unique.
    Duplicate rows all contribute votes, but are deduplicated for training the scorer. Empty input
    gives a scorer that predicts 0.5 for every text. Logs a warning if training has not converged
    after ``most_steps`` iterations.
    """
    if not 0 < len(labelling_fns) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers")
    vote_counts = with_votes(docs_df, labelling_fns).groupBy("votes").count().toArrow()
    label_model = LabelModel.fit(
        _to_vote_matrix(vote_counts, len(labelling_fns)),
        vote_counts["count"].to_numpy(),
    )
    accuracies = dict(zip(labelling_fns, label_model.accuracies.tolist(), strict=True))

    def build_training_batches(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            soft_labels = label_model.posterior(
                _to_vote_matrix(batch, len(labelling_fns))
            )
            yield pa.record_batch(
                [_to_sparse_vectors(batch["text"], schema), soft_labels], schema
            )

    schema = to_arrow_schema(_TRAINING_SCHEMA)
    sample_df = with_votes(sample_texts(docs_df, sample_size), labelling_fns)
    training_df = stored(sample_df.mapInArrow(build_training_batches, _TRAINING_SCHEMA))
    if training_df.isEmpty():
        return QualityScorer(
            np.zeros(_SLOTS),
            math.log(label_model.shares[1] / label_model.shares[0]),
            accuracies,
        )
    lr = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM,
        standardization=False,
        maxIter=most_steps,
        tol=1e-5,
    )
    # Expand each soft label into two weighted examples. Non-zero weights keep both classes present.
    stack_expr = "stack(2, 1D, greatest(good, 1e-6), 0D, greatest(1 - good, 1e-6)) AS (label, weight)"
    lr_model = lr.fit(training_df.selectExpr("features", stack_expr))
    if lr_model.summary.totalIterations >= most_steps:
        losses = lr_model.summary.objectiveHistory[-2:]
        logger.warning(
            "the scorer was cut off after %d steps, at losses of %s", most_steps, losses
        )
    return QualityScorer(
        lr_model.coefficients.toArray(), lr_model.intercept, accuracies
    )


def score(docs_df: DataFrame, scorer: QualityScorer) -> DataFrame:
    """Return each row as a ``document`` struct with a ``score`` in [0, 1], rounded to six decimals.

    Text that is null or has no words scores 0. Rows are scored independently, and input column
    names cannot collide with output columns.
    """

    def score_texts(texts: pa.Array) -> np.ndarray:
        indices, values = _extract_features(texts)
        dot_products = np.bincount(
            indices.owners, scorer.weights[indices.values] * values, len(texts)
        )
        return np.where(indices.sizes > 0, sigmoid(dot_products + scorer.intercept), 0)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        batches = slice_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([score_texts(batch["text"]) for batch in batches]).round(6)
        )

    return docs_df.select(
        F.struct("*").alias("document"), score_udf("text").alias("score")
    )


def with_votes(
    docs_df: DataFrame,
    labelling_fns: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Return each ``text`` (empty if null) and its ``votes``: 1 for good, -1 for bad, 0 to abstain."""
    votes_sql = f"array({', '.join(fn.vote for fn in labelling_fns.values())})"
    texts_df = docs_df.selectExpr("coalesce(text, '') AS text")
    return texts_df.withColumn("votes", F.expr(reuse_word_arrays(votes_sql)))


def _to_vote_matrix(
    rows: pa.Table | pa.RecordBatch, num_labelling_fns: int
) -> np.ndarray:
    return pc.list_flatten(rows["votes"]).to_numpy().reshape(-1, num_labelling_fns)


def _extract_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's hashed feature indices and values, where value = sqrt(count / word count).

    Each word contributes four features: its hash, its last byte, its shape (case, length and
    whether it repeats the previous word), and the log-scaled word count of its text.
    """
    words, offsets = split_words(texts)
    word_hashes = Ragged(hash_strings(words), offsets)
    word_bytes = Ragged.from_bytes(words)
    row_indices = word_hashes.owners
    shapes = np.frexp(word_bytes.sizes)[1] * 2 + ~(
        run_start_mask(word_hashes.values) | run_start_mask(row_indices)
    )
    for has_case in (pc.utf8_is_upper, pc.utf8_is_lower):
        shapes = shapes * 2 + has_case(words).to_numpy(zero_copy_only=False)
    features = (
        word_bytes.values[word_bytes.offsets[1:] - 1],
        shapes,
        np.frexp(word_hashes.sizes)[1][row_indices],
    )

    feature_hashes = mix64(
        np.arange(len(features) * _SLOTS_PER_FEATURE, dtype=np.uint64)
    )
    feature_buckets = _SPELLING_SLOTS + feature_hashes % (_SLOTS - _SPELLING_SLOTS)
    buckets = [word_hashes.values % _SPELLING_SLOTS]
    buckets += [
        feature_buckets[i * _SLOTS_PER_FEATURE :][feature]
        for i, feature in enumerate(features)
    ]
    rows, columns, counts = count_pairs(row_indices, np.stack(buckets))
    indices = Ragged.of(
        columns.astype(np.int32), np.bincount(rows, minlength=len(texts))
    )
    return indices, np.sqrt(counts / word_hashes.sizes[rows])


def _to_sparse_vectors(texts: pa.Array, schema: pa.Schema) -> pa.Array:
    """Extract features as Arrow structs in MLlib's sparse vector layout."""
    indices, values = _extract_features(texts)
    fields = [np.zeros(len(texts), np.int8), np.full(len(texts), _SLOTS, np.int32)]
    fields += [indices.to_lists(), Ragged(values, indices.offsets).to_lists()]
    vector_type = schema.field("features").type
    return pa.StructArray.from_arrays(fields, vector_type.names).cast(vector_type)
