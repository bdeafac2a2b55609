"""Materialize intermediate results on shared storage so that they survive executor loss."""

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, wraps
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from syllabase.folders import Folder
from syllabase.session import SQL_DEFAULTS, run_concurrently, with_defaults

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_folders: ContextVar[list[Folder] | None] = ContextVar(
    "short_lived", default=None
)
_run_folders: dict[str | None, str] = {}
_run_folders_lock = threading.Lock()


def create_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path that all executors can reach. It lasts until the application ends."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back.

    This truncates the lineage, enables column pruning downstream and gives the planner accurate
    size statistics, so the result is only broadcast if it is below the session's threshold.
    """
    path = create_temp_path(rows.sparkSession, "rows")
    if (temp_folders := _scoped_temp_folders.get()) is not None:
        temp_folders.append(Folder(rows.sparkSession, path))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *[partial(materialize, df) for df in dfs]
    )


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the tables materialized inside the `with` block on exit."""
    temp_folders: list[Folder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def stored_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialize its result and clean up intermediates.

    Shuffle files are deleted as soon as the table they feed is written. Intermediate tables are
    deleted when the call ends.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        spark = signature(compute).bind(*args, **kwargs).args[0].sparkSession
        caller_context = copy_context()
        with short_lived(), with_defaults(spark, SQL_DEFAULTS | _SHUFFLE_CLEANUP_CONF):
            return caller_context.run(materialize, compute(*args, **kwargs))

    return wrapper


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with _run_folders_lock:
        if checkpoint_dir not in _run_folders:
            _run_folders[checkpoint_dir] = (
                _create_shared_run_folder(spark, checkpoint_dir)
                if checkpoint_dir
                else _create_local_run_folder(spark)
            )
        return _run_folders[checkpoint_dir]


def _create_shared_run_folder(spark: SparkSession, checkpoint_dir: str) -> str:
    folder = Folder(spark, f"{checkpoint_dir.rstrip('/')}/syllabase-{uuid.uuid4().hex}")
    folder.create_for_this_run()
    return folder.path


def _create_local_run_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="syllabase-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file://{temp_dir.name}"
