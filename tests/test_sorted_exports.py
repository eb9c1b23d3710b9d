"""Exports are globally ordered across multiple files without a single-task sort."""

from datetime import date
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from feedpulse.jobs.timeline import get_timeline_export, user_timeline_export
from feedpulse.sinks.sorted import SortedExport
from feedpulse.sinks.tsv import TsvExport
from feedpulse.storage import Folder
from tests.support import at, feed_row, message_row, collect_sorted_rows, write_tables


def test_files_are_balanced_and_sorted_despite_skew(spark, tmp_path):
    # One user accounts for two thirds of the rows, and half of those are identical.
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, xxhash64(id) % 1000, 5) AS user_id",
        "IF(id % 3 = 1, NULL, hash(id)) AS step",
    )
    export = SortedExport(
        Folder(spark, str(tmp_path)), {"user_id": "bigint", "step": "int"}
    )
    export.write(skewed_df, files=9)
    parts = [pq.read_table(urlsplit(file).path).to_pylist() for file in export.files()]
    assert len(parts) == 9 and max(map(len, parts)) < 2 * min(map(len, parts))
    actual = [tuple(row.values()) for part in parts for row in part]
    assert actual == [
        (position, *row)
        for position, row in enumerate(collect_sorted_rows(skewed_df), start=1)
    ]


def test_timeline_export_overwrites_previous_output_with_expected_rows(
    spark, awkward, tmp_path
):
    noon = at("20 12:00")
    feed = [feed_row(1, noon, action) for action in ("😀", "～", "View", "View", None)]
    feed += [feed_row(2, None, post_id=None), feed_row(None, noon)]
    messages = [message_row(1, 1), message_row(None, 2), message_row(-1, None)]
    input_dir = write_tables(
        tmp_path / "given", feed_actions=feed, message_actions=messages
    )
    user_timeline_export(spark, awkward, output_dir=tmp_path)
    expected = [
        (-1, noon, "sent", None, None),
        *(
            (1, noon, "feed", 1, action)
            for action in (None, "View", "View", "～", "😀")
        ),
        (1, noon, "received", 1, None),
        (1, noon, "sent", 1, None),
        (2, None, "feed", None, "view"),
        (2, noon, "received", None, None),
    ]
    for num_files in (1, 20):
        user_timeline_export(spark, input_dir, files=num_files, output_dir=tmp_path)
        exported_df = get_timeline_export(Folder(spark, str(tmp_path))).read()
        assert collect_sorted_rows(exported_df) == [
            (position, *row) for position, row in enumerate(expected, start=1)
        ]


def test_large_tsv_export_is_sorted_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    users_df = session.range(20_000).selectExpr("xxhash64(id) AS user_id")
    TsvExport(Folder(session, str(tmp_path)), {"user_id": "bigint"}).write(
        users_df, date(2024, 1, 21)
    )
    files = sorted(tmp_path.rglob("*.csv"))
    ids = [(int(line),) for file in files for line in file.read_text().splitlines()[1:]]
    assert len(files) >= 4 and ids == collect_sorted_rows(users_df)
