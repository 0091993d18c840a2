"""File utilities that work on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark skips new files whose modification time is over a week older than the newest it has seen.
ANY_FILE_AGE = "36500d"

# Name prefix for a fully written staging directory. The rest of the name is that of the sibling it will replace.
_SUCCESSOR = "_successor-"


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    fs = hadoop_path.getFileSystem(_get_hadoop_conf(spark))
    return fs, fs.makeQualified(hadoop_path)


def parent(spark: SparkSession, path: str) -> str:
    """Return the parent directory of ``path``."""
    return _resolve_path(spark, path)[1].getParent().toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than Spark job output.

    Overwriting clears the whole directory, so this protects unrelated files from a mistyped path.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path) or fs.exists(hadoop_path.suffix("/_SUCCESS")):
        return
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not name.startswith(("part-", "_", ".")) and not (
            "=" in name and status.isDirectory()
        ):
            raise FileExistsError(
                f"{path} is not replaced, as it holds {name}, which no job wrote"
            )


def _get_staging_path(spark: SparkSession, path: str) -> str:
    return (
        f"{parent(spark, path)}/{_SUCCESSOR}{_resolve_path(spark, path)[1].getName()}"
    )


def _promote_staging_folder(spark: SparkSession, path: str) -> None:
    """Replace ``path`` with its staging directory, if one exists. Safe to retry after any interruption."""
    if not is_folder(spark, staging_dir := _get_staging_path(spark, path)):
        return
    check_replaceable(spark, path)
    # Clear the target with an empty Spark overwrite only once the staged output is complete.
    overwrite_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    spark.sql("SELECT 0 AS part, 0 AS value LIMIT 0").write.options(
        **overwrite_options
    ).parquet(path, "overwrite", "part")
    move_into_place(spark, staging_dir, path)


def finish_replacements(spark: SparkSession, output: str) -> None:
    """Complete any interrupted ``replace_folder`` on ``output`` or its immediate subdirectories.

    A job that reads its own output should call this first. There must be no concurrent writers.
    """
    _promote_staging_folder(spark, output)
    for staging_dir in expand_glob(spark, f"{escape_glob(output)}/{_SUCCESSOR}*"):
        _promote_staging_folder(
            spark, f"{output}/{staging_dir.rsplit('/', 1)[1].removeprefix(_SUCCESSOR)}"
        )


def replace_folder(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Create the directory ``path`` using ``write``, staging the output first if ``path`` already exists.

    Staging lets a write read the output it replaces, and leaves that output intact if the write fails. If a run
    is interrupted during the swap, the next run completes the swap first.
    """
    check_replaceable(spark, path)
    _promote_staging_folder(spark, path)
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        write(path)
        return
    with scratch_folder(spark, "_unfinished", within=parent(spark, path)) as temp_dir:
        write(f"{temp_dir}/output")
        move_into_place(spark, f"{temp_dir}/output", _get_staging_path(spark, path))
    _promote_staging_folder(spark, path)


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the deepest existing directory in a directory, file or glob path, as a URI-encoded path."""
    fs, hadoop_path = _resolve_path(spark, path)
    while not (hadoop_path.isRoot() or fs.isDirectory(hadoop_path)):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getRawPath().rstrip("/") + "/"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that picks up new files regardless of their modification time."""
    reader = spark.readStream.option("maxFileAge", ANY_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def move_into_place(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory to ``target``, atomically where the file system supports it.

    A file can overwrite a file, and a directory an empty directory. Any other conflict fails without changes.
    """
    rename_option = _get_hadoop_class(spark, "Options$Rename")
    source_path = _resolve_path(spark, source)[1]
    target_path = _resolve_path(spark, target)[1]
    options = spark.sparkContext._gateway.new_array(rename_option, 1)
    options[0] = rename_option.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        target_path.toUri(), _get_hadoop_conf(spark)
    )
    file_context.rename(source_path, target_path, options)


def write_metadata_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a small new file atomically, so readers never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(
            bytearray(content.encode("utf-8") if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, job: str) -> None:
    """Record ``job`` as the owner of a state directory, or raise ``FileExistsError`` if another job owns it."""
    marker_path = f"{folder}/_job.txt"
    fs, hadoop_path = _resolve_path(spark, marker_path)
    if not fs.exists(hadoop_path):
        write_metadata_file(spark, marker_path, job)
    elif (owner := read_metadata_file(spark, marker_path)) != job:
        raise FileExistsError(
            f"{folder} holds the state of {owner}, which {job} cannot continue"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbline-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory to truncate the lineage."""
    spark = rows.sparkSession
    shared_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return rows.checkpoint()


@contextmanager
def staged(rows: DataFrame, partition_by: str | None = None) -> Iterator[DataFrame]:
    """Materialise ``rows`` as a temporary Parquet table in the shared directory for reuse within the context.

    Intended for data as large as the input: unlike a cache, it uses no executor storage and survives executor loss.
    """
    with scratch_folder(rows.sparkSession, "staged") as temp_dir:
        rows.write.mode("append").parquet(temp_dir, partitionBy=partition_by)
        yield rows.sparkSession.read.schema(rows.schema).parquet(temp_dir)


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, within: str | None = None
) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it on exit."""
    path = f"{within or get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
