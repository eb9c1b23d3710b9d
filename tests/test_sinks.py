"""Writes can be retried, interrupted and read back without data loss or duplicates."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from feedpulse.sinks.mart import Mart
from feedpulse.sinks.outbox import RequestOutbox
from feedpulse.sinks.partitioned import RewritableTable
from feedpulse.sinks.snapshots import SnapshotTable
from feedpulse.sinks.tsv import TsvExport
from feedpulse.sources.schemas import MART, TABLES, SchemaError
from feedpulse.sources.tables import read_table
from feedpulse.storage import (
    CHECKPOINT_SETTING,
    Folder,
    output_folder,
    write_scratch_table,
    shared_folder,
)
from tests.support import at, get_file_mtimes, make_dataframe, collect_sorted_rows

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


def mart_row(day: date, value: str | None, views: int = 1) -> tuple:
    return (day, "os", value, views, 0, 0, 0, 0, 0)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "an output"))


def test_mart_load_overwrites_only_target_partition(spark, folder):
    monday_rows = [mart_row(MONDAY, "iOS")] * 2
    Mart(folder).load(
        make_dataframe(spark, MART, [*monday_rows, mart_row(TUESDAY, "stale")])
    )
    mart = Mart(folder, "adopted_mart")
    mart.load(make_dataframe(spark, MART, [mart_row(TUESDAY, None)]), [TUESDAY])
    assert collect_sorted_rows(mart.read()) == [*monday_rows, mart_row(TUESDAY, None)]
    mart.load(make_dataframe(spark, MART, []), [TUESDAY])
    assert collect_sorted_rows(spark.table("adopted_mart").select(*MART)) == monday_rows


def test_new_mart_enforces_schema(spark, folder):
    mart = Mart(folder)
    valid_df = make_dataframe(spark, MART, [mart_row(MONDAY, "iOS")])
    for column, invalid_df in [
        ("likes", valid_df.drop("likes")),
        ("views", valid_df.withColumn("views", F.lit(1.5))),
        ("extra", valid_df.withColumn("extra", F.lit(1))),
    ]:
        with pytest.raises(SchemaError, match=column):
            mart.load(invalid_df, [MONDAY])
    assert mart.read().dtypes == list(MART.items()) and mart.read().isEmpty()


def test_mart_rejects_name_registered_at_another_location(folder):
    Mart(folder / "first", "named_mart")
    with pytest.raises(ValueError, match="named_mart"):
        Mart(folder / "second", "named_mart")


def test_failed_snapshot_write_preserves_previous_version(spark, folder):
    def fail_validation(staged_df):
        raise ValueError("refused")

    table = SnapshotTable(folder, {"id": "bigint"})
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    with pytest.raises(ValueError, match="refused"):
        table.replace(spark.range(5), fail_validation)
    reopened_table = SnapshotTable(folder, {"id": "bigint"})
    reopened_table.replace(reopened_table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(reopened_table.read()) == [(10,), (11,)]


def test_snapshot_writer_deletes_only_its_own_old_versions(spark, folder):
    SnapshotTable(folder, {"id": "bigint"}).replace(spark.range(1))
    table = SnapshotTable(folder, {"id": "bigint"})
    for _ in range(3):
        table.replace(table.read())
    assert list(map(int, folder.names())) == [1, 3, 4]


def test_upsert_matches_null_keys(spark, folder):
    schema = {"key": "string", "value": "int"}
    table = SnapshotTable(folder, schema)
    table.upsert(
        make_dataframe(spark, schema, [(None, 1), ("a", 1), ("b", 1)]), ["key"]
    )
    table.upsert(
        make_dataframe(spark, schema, [(None, 2), ("b", None), ("c", 2)]), ["key"]
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 2),
        ("a", 1),
        ("b", None),
        ("c", 2),
    ]


def test_tsv_export_round_trips_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    schema = {"id": "int", "text": "string", "age": "int"}
    # Generate strings from the characters most likely to break TSV escaping and parsing.
    alphabet = '\\\t\r\n"\0 Nnt0#,é😀\N{BYTE ORDER MARK}'
    texts = [None, *("".join(rng.choices(alphabet, k=n % 6)) for n in range(3000))]
    rows = [(n, text, rng.choice([None, -1])) for n, text in enumerate(texts)]
    export = TsvExport(Folder(spark, str(tmp_path)), schema)
    export.write(make_dataframe(spark, schema, [(-1, "an earlier attempt", 1)]), MONDAY)
    export.write(make_dataframe(spark, schema, rows), MONDAY)
    assert collect_sorted_rows(export.read(MONDAY)) == rows
    for file in tmp_path.rglob("*.csv"):
        header, *lines = file.read_bytes().splitlines()
        assert header == b"id\ttext\tage" and all(
            line.count(b"\t") == 2 for line in lines
        )


def test_overlapping_out_of_order_upserts_match_single_load(spark, awkward, folder):
    requests_df = read_table(spark, awkward, "send_requests")
    full_outbox = RequestOutbox(folder / "once")
    incremental_outbox = RequestOutbox(folder / "parts")
    full_outbox.upsert(requests_df)
    for predicate in ("request_id > 100", "request_id < 300"):
        incremental_outbox.upsert(requests_df.where(predicate))
    assert collect_sorted_rows(incremental_outbox.read()) == collect_sorted_rows(
        full_outbox.read()
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    original_path = shared_folder(spark).path
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    try:
        assert output_folder(spark).path.startswith(str(tmp_path))
        assert all(
            str(tmp_path) in file
            for file in write_scratch_table(spark.range(3)).inputFiles()
        )
    finally:
        spark.conf.set(CHECKPOINT_SETTING, original_path)


def test_single_day_upsert_rewrites_only_its_partition_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    def make_requests(*id_period_pairs: tuple[int, str]):
        rows = [
            (n, "report", period, "text", None, "", at("15 11:00"))
            for n, period in id_period_pairs
        ]
        return make_dataframe(spark, TABLES["send_requests"], rows)

    def clear_partitions_and_fail(table, df):
        table.empty(table.partitions_of(df))
        raise ConnectionError

    outbox = RequestOutbox(Folder(spark, str(tmp_path)))
    outbox.upsert(
        make_requests((1, "2024-01-14"), (2, "2024-01-15"), (3, "2024-01-15 11:00"))
    )
    unaffected_mtimes = get_file_mtimes(
        tmp_path / "notification_outbox" / "day=2024-01-14"
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewritableTable, "replace_partitions", clear_partitions_and_fail)
        outbox.upsert(make_requests((4, "2024-01-15")))
    outbox.upsert(make_requests((4, "2024-01-15")))
    assert collect_sorted_rows(outbox.read().select("request_id", "attempts")) == [
        (1, 1),
        (3, 1),
        (4, 2),
    ]
    assert (
        unaffected_mtimes
        and get_file_mtimes(tmp_path / "notification_outbox" / "day=2024-01-14")
        == unaffected_mtimes
    )
