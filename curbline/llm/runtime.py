"""Spark runtime helpers: ship this package to executors, limit Arrow batch sizes, and materialise DataFrames."""

from __future__ import annotations

import io
import math
import os
import uuid
import zipfile
from contextlib import ExitStack
from pathlib import Path

from pyspark.sql import DataFrame, GroupedData, SparkSession

from curbline.session import cached, session_settings, get_shuffle_partitions
from curbline.sources import files

BATCH_BYTES = 4 * 2**20
ROWS_PER_FILE = 500_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# A staged table's shuffle files are never read again, but Spark would keep them until garbage collection on the driver.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PACKAGE = Path(__file__).resolve().parents[1]
_apps_with_package: set[str] = set()


def prepare(spark: SparkSession) -> None:
    """Ship this package to the executors once, and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module, module.relative_to(_PACKAGE.parent))
    path = f"{files.get_shared_folder(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    files.write_metadata_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _apps_with_package.add(sc.applicationId)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys`` so Spark does not coalesce small, CPU-heavy Python work into a few tasks."""
    prepare(df.sparkSession)
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def task_count(
    spark: SparkSession, row_count: int, rows_per_task: int = ROWS_PER_FILE
) -> int:
    """Return the number of tasks for ``row_count`` rows, with the session's scan parallelism as the minimum."""
    min_tasks = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(row_count / rows_per_task), int(min_tasks))


def checkpoint(df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Truncate lineage by writing ``df`` to the shared folder, coalesced to suit its row count and the parallelism.

    Shuffle partitions are sized for the corpus, and link and label tables are much smaller. Without coalescing, they
    would produce one nearly empty file per partition.
    """
    with cached(df) as cached_df:
        return files.checkpoint(
            cached_df.coalesce(
                task_count(df.sparkSession, cached_df.count(), rows_per_file)
            )
        )


class Workspace(ExitStack):
    """Manages the intermediate tables of one computation, each staged in a new folder on shared storage.

    The tables are deleted on exit, even after an error, so pass any result through :func:`checkpoint` first.
    """

    def __init__(self) -> None:
        super().__init__()
        self._holders: dict[DataFrame, ExitStack] = {}

    def store(
        self,
        df: DataFrame,
        expected_rows: int | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Materialise ``df``, then delete the staged table passed as ``replacing``, if any.

        ``expected_rows`` is only used to avoid writing a small table as many files.
        """
        if expected_rows is not None:
            df = df.coalesce(task_count(df.sparkSession, expected_rows))
        cleanup_stack = self.enter_context(ExitStack())
        with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            staged_df = cleanup_stack.enter_context(files.staged(df))
        self._holders[staged_df] = cleanup_stack
        if replacing is not None:
            self.discard(replacing)
        return staged_df

    def discard(self, staged_df: DataFrame) -> None:
        """Delete a staged table that is no longer needed."""
        self._holders.pop(staged_df).close()
