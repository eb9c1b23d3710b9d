"""Detect near-duplicate documents with MinHash LSH, odd-sketch filtering and exact verification.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by band key, and
buckets are split into tiles of bounded size. Pairs are generated only within a tile, where sketches
determine which texts to fetch. Grouping needs only enough edges to connect each component, and
these are found in two passes:

1. verify each document against its nearest neighbours within its own tiles;
2. compare documents outside a bucket's largest group with all bucket members from other groups.

This resolves a group of a million near duplicates in linear time, while the second pass ensures
that no candidate that could merge two groups is skipped. Templated pages fill buckets without being
duplicates, so documents with too many unique shingles to match are pruned before that pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.measures import totals
from feedpulse.llm.batches import Batches, slice_by_text_size
from feedpulse.llm.components import find_connected_components, stars
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.odd_sketch import Sketcher
from feedpulse.llm.ragged import (
    Ragged,
    hamming_distances,
    matrix_to_ragged,
    intersection_sizes,
    run_start_mask,
)
from feedpulse.llm.shingles import to_exact_fraction, mix64, build_shingle_sets
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.tiles import (
    MEMBER_KEYS,
    build_cross_group_tiles,
    each_on_its_own,
    map_tiles,
    find_multi_group_buckets,
    assign_diagonal_tiles,
    iter_cross_group_pairs,
)
from feedpulse.sources.schemas import union_by_name
from feedpulse.sources.tables import Tables

_NEAREST_TRIED = 2
# With this many members outside a bucket's largest group, counting shingles beats comparing pairs.
_CROWD = 32
# Long documents take several slots in a tile, so that the tile's shingle sets fit in memory.
_WEIGHT = "ceil(n_shingles / 2048)"
_FINGERPRINT = ["set_sum", "set_check"]


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    A task compares ``tile_size`` members of a bucket against another ``tile_size`` members.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketcher: Sketcher = Sketcher()
    tile_size: int = 512


def near_duplicate_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and a 0.8 Jaccard threshold."""
    groups_df = group_near_duplicates(
        read_corpus(spark, tables), NearDuplicateConfig(shingle_words=2)
    )
    return groups_df.drop("n_rows")


def group_near_duplicates(
    docs_df: DataFrame,
    likeness: NearDuplicateConfig = NearDuplicateConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    connected component), ``kept`` (whether that is its own id) and ``n_rows``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. A text shorter than a shingle counts as one shingle; a null or blank text has none and
    never matches. Rows sharing an id form one document, which can match on any of its texts and
    reports the largest shingle count. ``versions`` supplies additional texts for documents without
    adding to ``n_rows``. Texts are never truncated. Rows with a null id are excluded, empty input
    gives empty output, and other columns are ignored.
    """
    to_exact_fraction(likeness.threshold)
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "text", "true AS is_row")
    if versions is not None:
        texts_df = texts_df.union(versions.selectExpr("doc_id", "text", "false"))
    texts_df = texts_df.where("doc_id IS NOT NULL").withColumn(
        "variant", F.hash("text")
    )
    signatures_df = stored(_compute_signatures(texts_df, likeness))
    distinct_sets_df = stored(
        signatures_df.where("n_shingles > 0")
        .groupBy(*_FINGERPRINT)
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min(F.struct(*MEMBER_KEYS))["variant"].alias("variant"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
    )
    canonical_df = distinct_sets_df.where("copies > 1").selectExpr(
        *_FINGERPRINT, "doc_id AS dst"
    )
    fingerprints_df = signatures_df.selectExpr(*_FINGERPRINT, "doc_id AS src")
    exact_edges_df = join_lookup(
        fingerprints_df, canonical_df, _FINGERPRINT, skewed=True
    ).select("src", "dst")
    components_df = find_connected_components(
        exact_edges_df.union(
            _find_similarity_edges(distinct_sets_df, texts_df.drop("is_row"), likeness)
        )
    )

    doc_stats_df = signatures_df.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count_if("is_row").alias("n_rows")
    )
    return join_lookup(doc_stats_df, components_df, ["doc_id"], "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(component_id, doc_id) = doc_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    likeness: NearDuplicateConfig = NearDuplicateConfig(),
    versions: DataFrame | None = None,
) -> DataFrame:
    """Keep one row with the smallest id from each near-duplicate group, preserving all columns.

    Rows with a null id and documents without words are kept. Ties between rows with the same id
    are broken by content alone, so the result is deterministic across task retries.
    """
    groups_df = group_near_duplicates(docs_df, likeness, versions)
    duplicates_df = stored(
        groups_df.where("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    unique_df = join_lookup(
        docs_df, duplicates_df.select("doc_id"), ["doc_id"], "left_anti"
    ).to(docs_df.schema)
    repeated_ids_df = duplicates_df.where("kept").select("doc_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    tied_rows_df = join_lookup(docs_df, repeated_ids_df, ["doc_id"], "left_semi")
    canonical_row = F.expr("min_by(document, xxhash64(to_json(document))) AS document")
    canonical_df = (
        tied_rows_df.selectExpr("doc_id", "struct(*) AS document")
        .groupBy("doc_id")
        .agg(canonical_row)
    )
    return unique_df.unionByName(canonical_df.select("document.*"))


def _compute_signatures(
    texts_df: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    def build_signatures(batches: Batches) -> Batches:
        sketcher = likeness.sketcher
        for batch in slice_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
            minhashes = sketcher.sample(shingle_sets)
            fingerprints = np.zeros((2, len(shingle_sets)), np.uint64)
            np.add.at(fingerprints[0], shingle_sets.owners, shingle_sets.values)
            np.add.at(fingerprints[1], shingle_sets.owners, mix64(shingle_sets.values))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in (*MEMBER_KEYS, "is_row")},
                    "n_shingles": shingle_sets.sizes,
                    **dict(zip(_FINGERPRINT, fingerprints.view(np.int64), strict=True)),
                    "bands": matrix_to_ragged(
                        sketcher.band_keys(minhashes).view(np.int64)
                    ).to_lists(),
                    "sketch": matrix_to_ragged(sketcher.fold(minhashes)).to_binary(),
                }
            )

    return texts_df.mapInArrow(
        build_signatures,
        "doc_id bigint, variant int, is_row boolean, n_shingles bigint, set_sum bigint,"
        " set_check bigint, bands array<bigint>, sketch binary",
    )


def _find_similarity_edges(
    distinct_sets_df: DataFrame, texts_df: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return edges (``src``, ``dst``) that give the same components as the full similarity graph."""
    banded_df = distinct_sets_df.selectExpr(
        *MEMBER_KEYS, f"{_WEIGHT} AS weight", "explode(bands) AS bucket"
    )
    # Versions of the same document share most of their buckets but need no edges between them.
    is_shared = F.expr("min(doc_id) < max(doc_id) AS is_shared")
    buckets_df = banded_df.groupBy("bucket").agg(
        F.sum("weight").alias("size"), is_shared
    )
    shared_buckets_df = stored(buckets_df.where("is_shared").drop("is_shared"))
    members_df = stored(
        join_lookup(banded_df, shared_buckets_df, ["bucket"], skewed=True)
    )
    candidates_df = stored(members_df.select(*MEMBER_KEYS).distinct())
    sketches_df, texts_df = (
        stored(join_lookup(df, candidates_df, MEMBER_KEYS, "left_semi").distinct())
        for df in (
            distinct_sets_df.select(*MEMBER_KEYS, "n_shingles", "sketch"),
            texts_df,
        )
    )

    def join_sketches(df: DataFrame) -> DataFrame:
        return join_lookup(df, sketches_df, MEMBER_KEYS)

    def verify_candidates(tiles_df: DataFrame) -> DataFrame:
        return stored(
            _links(
                join_lookup(texts_df, stored(join_sketches(tiles_df)), MEMBER_KEYS),
                likeness,
            )
        )

    nearest_df = _find_nearest_candidates(
        join_sketches(assign_diagonal_tiles(members_df, likeness.tile_size)), likeness
    )
    components_df = find_connected_components(verify_candidates(nearest_df))
    multi_group_df, needs_pruning = (
        find_multi_group_buckets(members_df, components_df),
        F.col("outsiders") >= _CROWD,
    )
    if not multi_group_df.where(needs_pruning).isEmpty():
        hot_buckets_df, other_buckets_df = (
            multi_group_df.where(condition).select(banded_df.columns)
            for condition in (needs_pruning, ~needs_pruning)
        )
        multi_group_df = find_multi_group_buckets(
            other_buckets_df.union(
                _prune_bucket_members(hot_buckets_df, sketches_df, texts_df, likeness)
            ),
            components_df,
        )
    cross_group_tiles_df = build_cross_group_tiles(multi_group_df, likeness.tile_size)
    return components_df.toDF("src", "dst").union(
        verify_candidates(
            _find_unresolved_members(join_sketches(cross_group_tiles_df), likeness)
        )
    )


def _prune_bucket_members(
    members_df: DataFrame,
    sketches_df: DataFrame,
    texts_df: DataFrame,
    likeness: NearDuplicateConfig,
) -> DataFrame:
    """Keep members whose Jaccard upper bound meets the threshold. The bound assumes the bucket's
    smallest set contains every shingle that the member shares with any other member."""

    def count_shingles(batches: Batches) -> Batches:
        for batch in slice_by_text_size(batches):
            shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
            hashes, first_indices, counts = np.unique(
                shingle_sets.values, return_index=True, return_counts=True
            )
            key_columns = (
                batch.select(MEMBER_KEYS)
                .take(shingle_sets.owners[first_indices])
                .columns
            )
            yield pa.record_batch(
                [*key_columns, hashes.view(np.int64), counts],
                [*MEMBER_KEYS, "hash", "n"],
            )

    # Pre-aggregate on the map side, so template shingles are not shuffled once for every page.
    member_texts_df = join_lookup(
        texts_df, stored(members_df.select(MEMBER_KEYS).distinct()), MEMBER_KEYS
    )
    unique_shingles_df = (
        member_texts_df.mapInArrow(
            count_shingles, "doc_id bigint, variant int, hash bigint, n bigint"
        )
        .groupBy("hash")
        .agg(
            F.sum("n").alias("unshared"),
            *(F.min(name).alias(name) for name in MEMBER_KEYS),
        )
        .where("unshared = 1")
    )
    sizes_df = sketches_df.selectExpr(*MEMBER_KEYS, "n_shingles AS n")
    counts_df = (
        union_by_name([sizes_df, unique_shingles_df])
        .groupBy(MEMBER_KEYS)
        .agg(*totals("n", "unshared"))
    )
    member_stats_df = stored(join_lookup(members_df, stored(counts_df), MEMBER_KEYS))
    min_sizes_df = stored(
        member_stats_df.groupBy("bucket").agg(F.min("n").alias("least"))
    )
    numerator, denominator = to_exact_fraction(likeness.threshold).as_integer_ratio()
    can_match = (
        f"(n - unshared) * {numerator + denominator} >= (n + least) * {numerator}"
    )
    candidates_df = join_lookup(
        member_stats_df, min_sizes_df, ["bucket"], skewed=True
    ).where(can_match)
    return stored(candidates_df.select(members_df.columns))


def _find_candidate_pairs(
    batch: pa.RecordBatch, likeness: NearDuplicateConfig
) -> Iterator[np.ndarray]:
    """Yield the row indices and Hamming distances of pairs that pass the size and sketch filters."""
    sketcher = likeness.sketcher
    sizes = batch["n_shingles"].to_numpy()
    estimates = sketcher.similarity(np.arange(sketcher.bits + 1))
    is_similar = estimates >= sketcher.least_estimate(likeness.threshold)
    sketches = Ragged.from_bytes(batch["sketch"], np.uint64).values.reshape(
        len(sizes), -1
    )
    for left, right in iter_cross_group_pairs(batch):
        distance = hamming_distances(sketches, left, right)
        size_ratio = np.minimum(sizes[left], sizes[right]) / np.maximum(
            sizes[left], sizes[right]
        )
        is_candidate = is_similar[distance] & (size_ratio >= likeness.threshold)
        yield np.stack(
            [left[is_candidate], right[is_candidate], distance[is_candidate]]
        )


def _find_nearest_candidates(
    tile_sketches_df: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return each document and its nearest earlier neighbours, using one shared tile per pair."""

    def select_nearest(batch: pa.RecordBatch) -> Batches:
        tile_ids = batch["tile"].to_numpy()
        members = batch.select(MEMBER_KEYS).to_struct_array()
        for left, right, distance in _find_candidate_pairs(batch, likeness):
            run_starts = np.flatnonzero(run_start_mask(left))
            distance, right = np.divmod(
                np.minimum.reduceat(distance << 32 | right, run_starts), 2**32
            )
            columns = [
                members.take(left[run_starts]),
                members.take(right),
                tile_ids[right],
                distance,
            ]
            yield pa.record_batch(columns, ["src", "dst", "tile", "distance"])

    member_type = "struct<doc_id: bigint, variant: int>"
    return (
        map_tiles(
            tile_sketches_df,
            select_nearest,
            f"src {member_type}, dst {member_type}, tile bigint, distance bigint",
        )
        .groupBy("src", "dst")
        .agg(F.min("tile").alias("tile"), F.min("distance").alias("distance"))
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY src ORDER BY distance, dst) AS place"
        )
        .where(F.col("place") <= _NEAREST_TRIED)
        .selectExpr("tile", "inline(array(src, dst))")
        .distinct()
        .transform(each_on_its_own)
    )


def _find_unresolved_members(
    tile_sketches_df: DataFrame, likeness: NearDuplicateConfig
) -> DataFrame:
    """Return the members that still have a candidate match in their tile after sketch filtering."""

    def filter_members(batch: pa.RecordBatch) -> Batches:
        has_candidate = np.zeros(len(batch), bool)
        for pairs in _find_candidate_pairs(batch, likeness):
            has_candidate[pairs[:2]] = True
        yield batch.select(schema.names).filter(has_candidate)

    schema = tile_sketches_df.drop("n_shingles", "sketch").schema
    return map_tiles(tile_sketches_df, filter_members, schema)


def _links(with_texts: DataFrame, likeness: NearDuplicateConfig) -> DataFrame:
    """Verify each tile's candidates by exact Jaccard similarity and emit a star graph per component."""

    def verify_pairs(batch: pa.RecordBatch) -> Batches:
        shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        left, right, _ = np.hstack(
            [np.empty((3, 0), np.int64), *_find_candidate_pairs(batch, likeness)]
        )
        overlap = np.zeros(len(left), np.int64)
        tile_bounds = [
            *np.flatnonzero(run_start_mask(batch["tile"].to_numpy())),
            len(batch),
        ]
        for start, stop in pairwise(np.unique(np.searchsorted(left, tile_bounds))):
            overlap[start:stop] = intersection_sizes(
                shingle_sets, left[start:stop], right[start:stop]
            )
        is_match = (
            overlap / (shingle_sets.sizes[left] + shingle_sets.sizes[right] - overlap)
            >= likeness.threshold
        )
        endpoints = [
            batch["doc_id"].take(row_indices[is_match]) for row_indices in (left, right)
        ]
        yield from stars(pa.table(endpoints, ["src", "dst"])).to_batches()

    return map_tiles(with_texts, verify_pairs, "src bigint, dst bigint")
