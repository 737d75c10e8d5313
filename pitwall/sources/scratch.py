"""Scratch space on the cluster's shared storage, for results that must survive executor loss."""

import functools
import io
import tempfile
import threading
import uuid
import zipfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from pitwall.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_stages: ContextVar[list | None] = ContextVar("scoped_stages", default=None)
_running_writes: Counter[SparkSession] = Counter()
_running_writes_lock = threading.Lock()
_contexts_with_library: set[SparkContext] = set()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only a local session may leave it unset; it then gets a temporary directory, deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pitwall-")
        fs, hadoop_path = files.resolve_hadoop_path(spark, checkpoint_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in shared storage that is cleaned up when the application exits."""
    return files.join_path(
        _create_application_folder(spark, ensure_checkpoint_dir(spark)),
        uuid.uuid4().hex,
    )


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a columnar scratch table and read it back.

    This truncates the lineage, survives executor loss, enables column pruning in later passes,
    and gives the optimizer accurate size statistics.
    """
    return _materialize_as_orc(rows, new_scratch_path(rows.sparkSession))


def stage_in_buckets(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage rows bucketed and sorted by ``key``, so later joins on it do not shuffle them.

    Spark tracks bucketing only in its catalog. The catalog entry is dropped once it is resolved.
    """
    spark = rows.sparkSession
    table_name = f"pitwall_{uuid.uuid4().hex}"
    path = new_scratch_path(spark)
    _register_stage(spark, path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    try:
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(
                table_name, format="orc", path=fs.makeQualified(hadoop_path).toString()
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside this block or decorated function when it exits.

    Data needed after the block must be published first, or staged with ``stage_result``.
    """
    stages: list[tuple[SparkSession, str]] = []
    token = _scoped_stages.set(stages)
    try:
        yield
    finally:
        _scoped_stages.reset(token)
        for spark, path in stages:
            _remove_stage(spark, path)


def stage_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to stage its result and delete its intermediate staged tables."""

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with temporary_stages():
            result = stage(build(*args, **kwargs))
            result_stage = _scoped_stages.get().pop()
        _register_stage(*result_stage)
        return result

    return wrapper


class RollingStage:
    """Stages each iteration's result, deleting the previous one once the new one is written."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Stage the next iteration's result. The previous result becomes unreadable."""
        spark = rows.sparkSession
        previous_path, self._latest = self._latest, new_scratch_path(spark)
        staged = _materialize_as_orc(rows, self._latest)
        if previous_path is not None:
            _remove_stage(spark, previous_path)
        return staged


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to truncate the lineage, preserving partitioning and order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, wherever it was loaded from."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark)}.zip"
    sc.addPyFile(files.write_bytes(spark, path, buffer.getvalue()))
    _contexts_with_library.add(sc)


def _materialize_as_orc(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    _register_stage(spark, path)
    with _shuffle_cleanup_enabled(spark):
        # For these mostly numeric tables, ORC is smaller and faster to write than Parquet.
        rows.write.orc(path)
    return spark.read.schema(rows.schema).orc(path)


def _register_stage(spark: SparkSession, path: str) -> None:
    if (stages := _scoped_stages.get()) is not None:
        stages.append((spark, path))


def _remove_stage(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after a staging write, since they are never read again.

    Otherwise they fill the executors' disks until garbage collection happens to free them. An
    explicit session setting is not overridden.
    """
    with _running_writes_lock:
        owns_setting = (
            spark in _running_writes
            or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            _running_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _running_writes_lock:
            if owns_setting:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


@functools.cache
def _create_application_folder(spark: SparkSession, shared: str) -> str:
    """Create a per-application directory under ``shared`` that is deleted on exit."""
    app_dir = files.join_path(shared, f"pitwall-{uuid.uuid4().hex}")
    fs, hadoop_path = files.resolve_hadoop_path(spark, app_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return app_dir
