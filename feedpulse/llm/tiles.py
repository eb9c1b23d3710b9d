"""Split candidate search buckets into tiles of bounded size.

Each row has a ``tile``, the ``MEMBER_KEYS`` columns, the document's current ``component_id``, and
the ``is_probe`` and ``is_target`` flags. Within a tile, each probe is compared with the targets
whose components sort before its own. Sizes are sums of the members' ``weight``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.llm.batches import Batches, slice_by_text_size, align_batches_to_groups
from feedpulse.llm.dataflow import join_lookup, stored
from feedpulse.llm.ragged import iter_range_pairs, run_start_mask, run_start_indices

# Composite key for one text of a document, since a doc_id can have any number of texts.
MEMBER_KEYS = ["doc_id", "variant"]


def assign_diagonal_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign each member of a ``bucket`` of known ``size`` to the single tile for its own block."""
    block_index, _ = _blocks("size", tile_size)
    return each_on_its_own(
        members.select(F.xxhash64("bucket", block_index).alias("tile"), *MEMBER_KEYS)
    )


def each_on_its_own(rows: DataFrame) -> DataFrame:
    """Make each document a singleton component, so it is compared with all others in its tile."""
    return rows.selectExpr(
        "*", "doc_id AS component_id", "true AS is_probe", "true AS is_target"
    )


def find_multi_group_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple ``components``, with the bucket's ``size``,
    its largest component (``main``) and the total weight of its other components (``outsiders``).

    Near-duplicates produce almost the same bucket in every band, so buckets that share a main
    component are merged whenever that reduces the number of pairs to compare.
    """
    component_id = F.coalesce("component_id", "doc_id")
    labelled = join_lookup(members.drop("size"), components, ["doc_id"], "left")
    labelled = labelled.withColumn("component_id", component_id)
    mixed_buckets = stored(
        labelled.groupBy("bucket", "component_id")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("sum(weight) - max(weight) AS outsiders"),
            F.expr("max(struct(weight, component_id)).component_id AS main"),
        )
        .where("outsiders > 0")
    )
    members_by_bucket = stored(
        join_lookup(labelled, mixed_buckets, ["bucket"], skewed=True)
    )
    members_by_main = members_by_bucket.select(
        "main", *MEMBER_KEYS, "component_id", "weight"
    ).distinct()
    merged_buckets = stored(
        members_by_main.groupBy("main")
        .agg(
            F.expr("sum(weight) AS size"),
            F.expr("sum(IF(component_id = main, 0, weight)) AS outsiders"),
        )
        .join(
            mixed_buckets.groupBy("main").agg(
                F.expr("sum(double(size) * outsiders) AS pairs")
            ),
            "main",
        )
        .where("double(size) * outsiders < pairs")
        .selectExpr("main", "xxhash64(main) AS bucket", "size", "outsiders")
    )
    unmerged = join_lookup(
        members_by_bucket,
        merged_buckets.select("main"),
        ["main"],
        "left_anti",
        skewed=True,
    )
    return stored(
        unmerged.unionByName(
            join_lookup(members_by_main, merged_buckets, ["main"], skewed=True)
        )
    )


def build_cross_group_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles pairing each block of a bucket's non-main members with each block of all members."""
    row_index, all_row_indices = _blocks("outsiders", tile_size)
    col_index, all_col_indices = _blocks("size", tile_size)
    targets = members.withColumns(
        {"row": all_row_indices, "col": col_index, "is_probe": F.lit(False)}
    )
    probes = members.where("component_id != main").withColumns(
        {"row": row_index, "col": all_col_indices, "is_probe": F.lit(True)}
    )
    # A null id sorts the main component first, so its members never need to be probes.
    return targets.unionByName(probes).selectExpr(
        "xxhash64(bucket, row, col) AS tile",
        *MEMBER_KEYS,
        "nullif(component_id, main) AS component_id",
        "is_probe",
        "NOT is_probe AS is_target",
    )


def map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to Arrow batches that contain only complete tiles."""

    def process_partition(batches: Batches) -> Batches:
        for batch in align_batches_to_groups(
            slice_by_text_size(batches) if has_text else batches, "tile"
        ):
            yield from func(batch)

    has_text = "text" in rows.columns
    sorted_rows = rows.repartition("tile").sortWithinPartitions(
        "tile", "component_id", "doc_id"
    )
    return sorted_rows.mapInArrow(process_partition, schema)


def iter_cross_group_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the (probe, target) pairs to compare, in chunks."""
    is_probe, is_target, is_main = (
        flags.to_numpy(zero_copy_only=False)
        for flags in (
            tiles["is_probe"],
            tiles["is_target"],
            tiles["component_id"].is_null(),
        )
    )
    is_tile_start = run_start_mask(tiles["tile"].to_numpy())
    is_component_start = run_start_mask(
        tiles["component_id"].fill_null(0).to_numpy()
    ) | run_start_mask(is_main)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    starts = np.searchsorted(targets, run_start_indices(is_tile_start)[probes])
    stops = np.searchsorted(
        targets, run_start_indices(is_tile_start | is_component_start)[probes]
    )
    for probe_indices, target_indices in iter_range_pairs(starts, stops):
        yield probes[probe_indices], targets[target_indices]


def _blocks(size_col: str, tile_size: int) -> tuple[Column, Column]:
    """Split ``size_col`` into blocks; return a member's block index and all indices, exploded."""
    n_blocks = F.ceil(F.col(size_col) / tile_size)
    block_index = F.pmod(F.xxhash64("bucket", *MEMBER_KEYS), n_blocks)
    return block_index, F.explode(F.sequence(F.lit(0), n_blocks - 1))
