"""Paths on the cluster's shared storage, and intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Unique to this process, so that no two runs ever share scratch tables.
_SCRATCH_NAME = f"feedpulse-scratch-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A path on any file system that Spark can write to: local, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def create(self) -> str:
        """Create the directory if needed and return its fully qualified URI."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return file_system.makeQualified(path).toString()

    def touch(self) -> bool:
        """Create an empty marker file at this path; return False if it already exists."""
        file_system, path = self._resolve()
        return file_system.createNewFile(path)

    def claim(self) -> "OwnFolder":
        """Return this path as a directory owned by the current job. It must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        return OwnFolder(self.spark, self.path)

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A directory created by the current job. Only these directories can be deleted."""

    def discard(self) -> None:
        """Delete the directory recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> Folder:
    """Return the shared directory configured in ``spark.checkpoint.dir``.

    A checkpoint directory is required except in local mode, which falls back to a temporary one.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if path is None and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(path or tempfile.mkdtemp(prefix="feedpulse-"))
    return Folder(spark, path or sc.getCheckpointDir())


def output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return the directory at ``path``, defaulting to a unique path in shared storage."""
    if path is not None:
        return Folder(spark, str(path))
    return shared_folder(spark) / f"feedpulse-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared storage and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet. Use for large results and iterative self-joins.

    The planner knows a table's actual size. A checkpoint inherits its plan's size estimate, which
    each self-join squares, so after about 20 iterations just multiplying estimates takes minutes.
    """
    return _materialize_parquet(_scratch_folder(rows.sparkSession), rows)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`write_scratch_table` for long-running jobs that deletes its tables on exit."""
    folder = (_scratch_folder(spark) / uuid.uuid4().hex).claim()
    try:
        yield partial(_materialize_parquet, folder)
    finally:
        folder.discard()


def content_digest(rows: DataFrame, observation: Observation | None = None) -> str:
    """Return a short, order-independent digest of the contents of ``rows``.

    Pass the ``observation`` used with :func:`observe_digest` to avoid a second scan.
    """
    metrics = (observation and _get_observed_metrics(observation)) or rows.select(
        *_digest_aggregates(rows)
    ).first()
    return f"{metrics['rows']:x}-{int(metrics['hashes'] or 0) % 2**64:x}"


def observe_digest(rows: DataFrame, observation: Observation) -> DataFrame:
    """Attach digest metrics to ``rows``. The first action computes them and must read all rows."""
    return rows.observe(observation, *_digest_aggregates(rows))


def drop_scratch_tables(spark: SparkSession) -> None:
    """Delete this process's scratch tables. Call only after dependent results are written."""
    _scratch_folder(spark).discard()


def _digest_aggregates(rows: DataFrame) -> list[Column]:
    fields = ", ".join(f"`{name}`, isnull(`{name}`)" for name in rows.columns)
    return [
        F.count("*").alias("rows"),
        F.expr(f"sum(xxhash64({fields})::DECIMAL(20)) AS hashes"),
    ]


def _get_observed_metrics(observation: Observation) -> dict:
    try:
        return observation.get
    except Py4JJavaError:
        # Spark drops an observation when it optimizes away an empty subplan that contains it.
        return {}


def _materialize_parquet(folder: Folder, rows: DataFrame) -> DataFrame:
    path = (folder / uuid.uuid4().hex).path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scratch_folder(spark: SparkSession) -> OwnFolder:
    return OwnFolder(spark, (shared_folder(spark) / _SCRATCH_NAME).path)
