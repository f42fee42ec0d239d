"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Every folder handed out here is new and has a random name. Only such folders are ever removed,
and only by the run that made them.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barolake.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

MAX_OPEN_FILES = 64

# Maps (session, config key) to (original value, reference count of active overrides).
_conf_overrides: dict[tuple[SparkSession, str], tuple[str, int]] = {}
_conf_lock = threading.Lock()

Step = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the library's scratch root. Non-local sessions must set a checkpoint directory."""
    context = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if uri is None:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="barolake-"))
        uri = context.getCheckpointDir()
    return Folder(spark, uri) / "barolake"


def create_unique_folder(parent: Folder, label: str) -> Folder:
    """Create an empty, uniquely named directory that persists after the session ends."""
    folder = parent / f"{label}-{uuid.uuid4().hex}"
    folder.create()
    return folder


def create_session_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty shared directory that is deleted when the application exits."""
    folder = create_unique_folder(get_shared_folder(spark), label)
    file_system, path = folder.resolve()
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(parent: Folder, label: str) -> Iterator[Folder]:
    """Yield an empty directory that is deleted on success and kept for recovery on failure."""
    folder = create_unique_folder(parent, label)
    yield folder
    file_system, path = folder.resolve()
    file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a temporary table that is deleted when the application exits.

    This truncates lineage, tolerates executor loss, and gives downstream steps column pruning
    and accurate size statistics for join planning.
    """
    return _write_and_reload(rows, create_session_folder(rows.sparkSession, "step"))


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Step]:
    """Yield a variant of ``materialize`` whose tables are deleted when the context exits."""
    with temporary_folder(get_shared_folder(spark), "steps") as folder:
        yield lambda rows: _write_and_reload(rows, create_unique_folder(folder, "step"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def measured(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the context so Spark plans joins with accurate statistics.

    If the DataFrame is small, Spark broadcasts it and avoids shuffling the other side of the join.
    """
    with cached(rows):
        rows.count()
        yield rows


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action completes within the context.

    By default, cleanup waits for garbage collection, so files from all steps accumulate on disk.
    """
    with _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers for partitioned writes within the context.

    By default, each task first sorts its rows uncompressed, using far more space than the output.
    With this override, it only sorts the rows remaining once ``MAX_OPEN_FILES`` files are open.
    """
    with _override_conf(spark, _OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value.

    Contexts may overlap across threads, so only the last one to exit restores the original value.
    """
    with _conf_lock:
        original_value, ref_count = _conf_overrides.get((spark, name)) or (
            spark.conf.get(name),
            0,
        )
        spark.conf.set(name, value)
        _conf_overrides[spark, name] = original_value, ref_count + 1
    try:
        yield
    finally:
        with _conf_lock:
            original_value, ref_count = _conf_overrides.pop((spark, name))
            if ref_count > 1:
                _conf_overrides[spark, name] = original_value, ref_count - 1
            else:
                spark.conf.set(name, original_value)


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.mode("append").parquet(folder.uri)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.uri)
