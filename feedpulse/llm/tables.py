"""Read corpus tables from a directory or a mapping of DataFrames, with schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm.dataflow import rebalance_scan
from feedpulse.sources.schemas import check_columns
from feedpulse.sources.tables import Tables

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(
    spark: SparkSession, tables: Tables, table_name: str = "documents"
) -> DataFrame:
    """Read a full corpus table, raising an error that names any missing or mistyped column."""
    if isinstance(tables, Mapping):
        df = tables[table_name]
    else:
        df = rebalance_scan(spark.read.parquet(f"{tables}/{table_name}.parquet"))
    check_columns(df, CORPUS_TABLES[table_name], table_name)
    return df
