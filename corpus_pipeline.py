"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input schema.

Line deduplication can shorten a near-duplicate or contaminated document so much that it is no
longer detected. The next two stages therefore check both the current and the original text.

In every stage, texts are never truncated, empty input yields empty output, and extra columns pass
through regardless of their names. The first stage filters out null and empty texts. The third
stage keeps one row per id; rows with a null id are never dropped as duplicates. Ties are broken by
the lowest id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm.dataflow import stored
from feedpulse.llm.decontamination import drop_contaminated, add_line_dedup_variants
from feedpulse.llm.line_dedup import drop_repeated_lines, get_original_texts
from feedpulse.llm.near_duplicates import drop_near_duplicates
from feedpulse.llm.packing import build_manifest, pack_documents, assemble_sequences
from feedpulse.llm.quality_rules import filter_by_rules
from feedpulse.llm.tables import read_corpus
from feedpulse.session import build_session
from feedpulse.storage import drop_scratch_tables

# Matches the minimum word count in the quality rules.
LEAST_WORDS = 10


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_rules(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, keeping the first, then drop documents that end up too short."""
    return drop_repeated_lines(docs, least_words=LEAST_WORDS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(
        docs, versions=get_original_texts(docs, read_corpus(spark, sf_dir))
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a line-deduplicated variant of one."""
    benchmark_df = add_line_dedup_variants(read_corpus(spark, sf_dir, "benchmark"))
    return drop_contaminated(
        docs,
        benchmark_df,
        versions=get_original_texts(docs, read_corpus(spark, sf_dir)),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences that each preserve the source mix, and return the manifest."""
    return build_manifest(pack_documents(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each stage's output as Parquet in shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


def main() -> None:
    """Write the packed sequences along with the manifest that :func:`run` returns."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the new tables sequences and manifest"
    )
    arguments = parser.parse_args()
    spark = build_session()
    try:
        packed_df = pack_documents(_run_stages(STAGES[:-1], spark, arguments.tables))
        assemble_sequences(packed_df).write.parquet(f"{arguments.output}/sequences")
        build_manifest(packed_df).write.parquet(f"{arguments.output}/manifest")
    finally:
        drop_scratch_tables(spark)


def _run_stages(stages: list[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus(spark, sf_dir)
    for _, stage in stages:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
