"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of one to three characters. Each document is assigned the
language whose profile has the smallest out-of-place distance from its own. Case is ignored, and any
character that is not a Unicode letter or mark is treated as a word boundary.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.ragged import Ragged, count_pairs, run_start_mask, run_start_indices
from feedpulse.llm.tables import read_corpus
from feedpulse.sources.tables import Tables

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Several times the number of written languages; exceeding it means the labels are not languages.
MAX_LANGUAGES = 10_000

_MAX_NGRAM_LENGTH = 3
_CODE_POINT_BITS = 21
_BATCH_BYTES = 1 << 19
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double"


@dataclass(frozen=True)
class LanguageProfiles:
    """Up to ``size`` n-grams per language, in descending order of frequency.

    Each n-gram is encoded by packing its code points into an integer, so there are no collisions.
    """

    grams: dict[str, np.ndarray]
    size: int


def language_predictions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training.

    The split is based on a checksum of the id. Documents with a null id are always held out.
    """
    docs = read_corpus(spark, tables).selectExpr(
        "doc_id",
        "text",
        "lang",
        "(crc32(string(doc_id)) % 5 = 0) IS NOT FALSE AS held_out",
    )
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), profiles).select(
        "document.doc_id", "document.held_out", "lang_pred", "score", "margin"
    )


def fit_language_profiles(
    docs: DataFrame, profile_size: int = PROFILE_SIZE
) -> LanguageProfiles:
    """Build n-gram profiles from every ``text`` with a non-null ``lang``, including duplicates.

    Ties in count are broken by n-gram length, then by code points.
    """

    def count_batch_ngrams(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches, _BATCH_BYTES):
            langs = batch["lang"].dictionary_encode()
            code_points, _ = _to_normalized_code_points(batch["text"])
            lang_idx, ngrams, counts = _count_ngrams(
                code_points, langs.indices.to_numpy()
            )
            yield pa.record_batch(
                {"lang": langs.dictionary.take(lang_idx), "gram": ngrams, "n": counts}
            )

    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profile_rows = (
        docs.where("lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(count_batch_ngrams, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(rank, gram))).gram"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it the right column?"
        )
    return LanguageProfiles(
        {lang: np.array(ngrams, np.int64) for lang, ngrams in sorted(profile_rows)},
        profile_size,
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row as a ``document`` struct, with ``lang_pred``, ``score`` and ``margin``.

    The score is 1 minus the ratio of the out-of-place distance to its maximum, and the margin is
    the gap to the second-best score. Ties are broken by language name. Only ``text`` is used. If it
    is null or has no letters, or there are no profiles, the result is ``und`` with a score and
    margin of 0. Rows are scored independently and texts are never truncated. Empty input gives an
    empty result. Input column names cannot collide with the output columns.
    """

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        batches = slice_by_text_size([pa.record_batch({"text": texts})], _BATCH_BYTES)
        return pa.concat_arrays(
            [_predict_languages(batch["text"], profiles) for batch in batches]
        )

    predictions = docs.select(
        F.struct("*").alias("document"), predict("text").alias("verdict")
    )
    return predictions.select("document", "verdict.*")


def _to_normalized_code_points(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return lowercased code points with one space around words, and a mask of texts with letters."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    raw = Ragged.of(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), [*map(len, padded)]
    )
    alphabet = np.flatnonzero(np.bincount(raw.values))
    translation_table = np.full(alphabet[-1] + 1, ord(" "), np.int32)
    is_letter = np.zeros(len(translation_table), bool)
    for point in alphabet.tolist():
        if (category := unicodedata.category(chr(point))[0]) in "LM":
            translation_table[point], is_letter[point] = (
                ord(chr(point).lower()[0]),
                category == "L",
            )
    code_points = translation_table[raw.values]
    keep_mask = (code_points != ord(" ")) | run_start_mask(code_points)
    keep_mask[raw.offsets[:-1]] = True
    has_letter = np.logical_or.reduceat(is_letter[raw.values], raw.offsets[:-1])
    return Ragged(code_points, raw.offsets).where(keep_mask), has_letter


def _count_ngrams(code_points: Ragged, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return (group, n-gram, count) arrays, where ``group_ids`` assigns each text to a group.

    An n-gram may start or end with a space, but cannot have an interior space or be only spaces.
    """
    unigrams = code_points.values.astype(np.int64)
    char_groups = np.repeat(group_ids, code_points.sizes)
    in_word = unigrams != ord(" ")
    bigrams = unigrams[:-1] << _CODE_POINT_BITS | unigrams[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | unigrams[2:]
    ngram_counts = []
    valid_masks = (in_word, in_word[:-1] | in_word[1:], in_word[1:-1])
    for ngrams, is_valid in zip(
        (unigrams, bigrams, trigrams), valid_masks, strict=True
    ):
        encoded = pa.array(ngrams[is_valid]).dictionary_encode()
        vocab = encoded.dictionary.to_numpy()
        groups, codes, counts = count_pairs(
            char_groups[: len(ngrams)][is_valid], encoded.indices.to_numpy()
        )
        ngram_counts.append((groups, vocab[codes], counts))
    return tuple(np.concatenate(column) for column in zip(*ngram_counts, strict=True))


def _predict_languages(texts: pa.Array, profiles: LanguageProfiles) -> pa.Array:
    code_points, has_letter = _to_normalized_code_points(texts)
    doc_idx, ngrams, counts = _count_ngrams(
        code_points, np.arange(len(texts), dtype=np.int32)
    )
    encoded = pa.array(ngrams).dictionary_encode()
    vocab, vocab_idx = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    # Sort once on a composite key to order by document, descending count and n-gram.
    offsets = _MAX_NGRAM_LENGTH * code_points.offsets
    sort_keys = np.sort(
        (offsets[doc_idx + 1] - counts) * len(vocab)
        + vocab_idx[encoded.indices.to_numpy()]
    )
    doc_idx, codes = np.sort(doc_idx), sort_keys % max(len(vocab), 1)
    ranks = np.arange(len(doc_idx)) - run_start_indices(run_start_mask(doc_idx))
    doc_idx, codes, ranks = (
        column[ranks < profiles.size] for column in (doc_idx, codes, ranks)
    )

    max_distance = (
        np.maximum(np.bincount(doc_idx, minlength=len(texts)), 1) * profiles.size
    )
    scores = np.zeros((len(profiles.grams) + 2, len(texts)))
    for lang_idx, profile in enumerate(profiles.grams.values()):
        _, shared_codes, profile_ranks = np.intersect1d(
            vocab, profile, assume_unique=True, return_indices=True
        )
        rank_by_code = np.full(len(vocab), 2 * profiles.size)
        rank_by_code[shared_codes] = profile_ranks
        out_of_place = np.minimum(np.abs(rank_by_code[codes] - ranks), profiles.size)
        scores[lang_idx] = has_letter * (
            1 - np.bincount(doc_idx, out_of_place, len(texts)) / max_distance
        )

    langs = pa.array([*profiles.grams, UNDETERMINED])
    best_idx = np.where(has_letter, scores.argmax(axis=0), len(profiles.grams))
    second_score, best_score = np.sort(scores, axis=0)[-2:]
    return pa.StructArray.from_arrays(
        [langs.take(best_idx), best_score, best_score - second_score],
        ["lang_pred", "score", "margin"],
    )
