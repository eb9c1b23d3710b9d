"""Mart and report readers always see complete releases, even when a write fails."""

from datetime import date

import pytest

from feedpulse.jobs.releases import ReleaseValidationError, check_slices_agree
from feedpulse.jobs.reports import ReportArchive
from feedpulse.sinks.mart import Mart
from feedpulse.sinks.partitioned import PartitionedTable
from feedpulse.sinks.releases import ReleasedTable
from feedpulse.sources.schemas import MART
from feedpulse.storage import Folder
from tests.support import get_file_mtimes, make_dataframe, collect_sorted_rows

# Fails the last of three tasks, after a delay that lets the others write their files.
FAILING_EXPR = "IF(id < 2, 2L, raise_error('stopped' || reflect('java.lang.Thread', 'sleep', 500L)))"


def days(spark, views: int, *day_numbers: int):
    return make_dataframe(
        spark,
        MART,
        [(date(2024, 1, n), "os", "iOS", views, *[0] * 5) for n in day_numbers],
    )


def collect_views(df) -> dict[int, int]:
    rows = collect_sorted_rows(df.selectExpr("day(event_date)", "views"))
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "it's a mart"))


def test_releases_roll_back_in_reverse_order_without_modifying_files(
    spark, folder, tmp_path
):
    mart = Mart(folder)
    mart.replace(days(spark, 1, 10, 11))
    initial_mtimes = get_file_mtimes(tmp_path)
    initial_df = mart.read()
    mart.load(days(spark, 2, 11, 12), [date(2024, 1, 10)])
    mart.replace(days(spark, 3, 12, 13))
    assert collect_views(initial_df) == {10: 1, 11: 1}
    for expected in [{12: 3, 13: 3}, {11: 2, 12: 2}, {10: 1, 11: 1}]:
        assert collect_views(spark.newSession().table(mart.name)) == expected
        assert collect_views(mart.files.read()) == expected
        Mart(folder).withdraw()
    assert (
        mart.read().isEmpty()
        and initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    with pytest.raises(LookupError):
        mart.withdraw()


def test_release_is_published_atomically(spark, folder, monkeypatch):
    def snapshot_and_touch(marker: Folder) -> bool:
        snapshots.append((collect_views(mart.read()), collect_views(mart.files.read())))
        return original_touch(marker)

    mart = Mart(folder)
    original_touch = Folder.touch
    snapshots = []
    mart.replace(days(spark, 1, 10, 11))
    monkeypatch.setattr(Folder, "touch", snapshot_and_touch)
    mart.files.stage(days(spark, 9, 10))
    mart.files.publish(mart.files.stage(days(spark, 2, 11, 12), whole=True))
    assert len(snapshots) > 5 and all(
        pair == ({10: 1, 11: 1},) * 2 for pair in snapshots
    )
    # The catalog stays stale until the mart is next opened.
    assert collect_views(mart.read()) == {10: 1, 11: 1}
    assert collect_views(Mart(folder).read()) == {11: 2, 12: 2}


def test_existing_partitions_are_registered_and_support_pruning(spark, folder, capsys):
    days(spark, 1, 10, 11).write.partitionBy("event_date").parquet(folder.path)
    mart = Mart(folder)
    mart.load(days(spark, 2, 11))
    assert (
        collect_views(mart.read()) == collect_views(mart.files.read()) == {10: 1, 11: 2}
    )
    assert len(mart.read().where("event_date = '2024-01-11'").inputFiles()) == 1
    mart.withdraw()
    assert collect_views(mart.read()) == {10: 1, 11: 1}


def test_rejects_release_with_inconsistent_dimensions(spark, folder, tmp_path):
    mart = Mart(folder)
    with pytest.raises(ReleaseValidationError, match="2024-01-10"):
        mart.replace(days(spark, 1, 10), check_slices_agree)
    assert mart.read().isEmpty() and not get_file_mtimes(tmp_path, "*.parquet")


def test_failed_overwrite_preserves_report_period(spark, folder):
    def make_charts(y_expr: str):
        return spark.range(3, numPartitions=3).selectExpr(
            "'' panel", "'' series", "'' x", f"{y_expr} y"
        )

    def make_figures(value: int):
        value_exprs = (f"{value}D AS {name}" for name in ("value", "pct_1d", "pct_7d"))
        return spark.range(2).selectExpr(
            "current_date() AS date", "string(id) metric", *value_exprs
        )

    archive = ReportArchive(folder, "app_report")
    period = "2024-01-20 13:45"
    archive.store(period, make_figures(1), make_charts("1D"))
    with pytest.raises(Exception, match="stopped"):
        archive.store(period, make_figures(2), make_charts(f"double({FAILING_EXPR})"))
    assert (
        collect_sorted_rows(archive.figures.read().select("period", "value"))
        == [(period, 1)] * 2
    )
    assert collect_sorted_rows(archive.charts.read().select("y")) == [(1,)] * 3
    assert archive.store(period, make_figures(3).limit(0), make_charts("3D")).isEmpty()


def test_failed_overwrite_preserves_unversioned_partition(spark, folder):
    table = PartitionedTable(folder, {"id": "bigint", "run": "string"}, ["run"])
    table.replace_partition(spark.range(2), run="a:1")
    failing_df = spark.range(3, numPartitions=3).selectExpr(f"{FAILING_EXPR} AS id")
    with pytest.raises(Exception, match="stopped"):
        table.replace_partition(failing_df, run="a:1")
    assert collect_sorted_rows(table.read()) == [(0, "a:1"), (1, "a:1")]
    table.replace_partition(spark.range(0), run="a:1")
    assert table.read().isEmpty()


def test_recent_partitions_are_written_and_read_without_listing_history(
    spark, folder, monkeypatch
):
    def spy_names(listed_folder: Folder) -> list[str]:
        listed_groups.add(listed_folder.path.partition("/_releases/")[2])
        return original_names(listed_folder)

    def publish_release(day: int, value: int) -> None:
        table.publish(table.stage(make_dataframe(spark, schema, [(day, value)])))

    schema = {"day": "int", "value": "int"}
    original_names = Folder.names
    listed_groups = set()
    table = ReleasedTable(folder, schema, "day", releases_per_group=2)
    make_dataframe(spark, schema, [(0, 0)]).write.partitionBy("day").parquet(
        folder.path
    )
    for day in range(1, 7):
        publish_release(day, day)
    monkeypatch.setattr(Folder, "names", spy_names)
    publish_release(6, 60)
    publish_release(6, 600)
    assert collect_sorted_rows(table.read(6)) == [(6, 600)]
    assert table.withdraw() == 8 and collect_sorted_rows(table.read(6)) == [(6, 60)]
    assert listed_groups == {"", "00000008", "00000010"}
    assert collect_sorted_rows(table.read(0, 1, 6, 99)) == [(0, 0), (1, 1), (6, 60)]
    assert collect_sorted_rows(table.read()) == [
        *zip(range(6), range(6), strict=True),
        (6, 60),
    ]
    assert list(table.published()) == list(range(1, 8))
