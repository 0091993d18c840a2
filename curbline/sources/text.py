"""Readers for trip text files that track the arrival order of lines.

Arrival order is defined by file ``path`` and then by position in the file. Spark reads large files as
parallel splits, so a position has two parts: ``split_start``, the byte offset of the split, and
``split_row``, a number that increases by one for each line within the split.

A line's ``file_name`` is its ``path``, unless the line is replayed from an archive and labelled with
its original file name and ``archived_id``.

A byte order mark at the very start of a file is its encoding signature, not part of the first line.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.operators.lookup import broadcast_if_small
from curbline.session import cached
from curbline.sources import files, labels


def _with_file_metadata(text_df: DataFrame, path: str) -> DataFrame:
    """Add each line's file path, relative to the input directory, and the byte offset of its split."""
    base_dir = files.get_base_folder(text_df.sparkSession, path)
    uri = F.col("_metadata.file_path")
    encoded_path = F.substring(
        uri, F.instr(uri, base_dir) + len(base_dir), F.lit(2**31 - 1)
    )
    decoded_path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    relative_path = F.when(uri.contains("%"), decoded_path).otherwise(encoded_path)
    is_labelled = uri.contains(f"{labels.FOLDER_SUFFIX}/")
    archived_id, file_name, line = labels.parse_labelled_line(F.col("value"))
    return text_df.select(
        relative_path.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.when(is_labelled, archived_id).alias("archived_id"),
        F.when(is_labelled, file_name).otherwise(relative_path).alias("file_name"),
        F.when(is_labelled, line).otherwise(F.col("value")).alias("line"),
    )


def with_split_row(lines: DataFrame) -> DataFrame:
    """Add the ``split_row`` column. Must be applied directly to the scan output, before any shuffle."""
    return lines.withColumn("split_row", F.monotonically_increasing_id())


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory tree or glob, each with its ``file_name`` and position."""
    return with_split_row(
        _with_file_metadata(spark.read.text(path, recursiveFileLookup=True), path)
    )


def read_lines_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive in a directory tree. Files must appear atomically.

    Streaming DataFrames cannot number rows, so call ``with_split_row`` on each micro-batch. This
    approach still lets multiple tasks read a large file in parallel.
    """
    return _with_file_metadata(
        files.build_stream_reader(spark, files_per_batch).text(
            input_dir, recursiveFileLookup=True
        ),
        input_dir,
    )


def arrival_order(split_row_col: str = "split_row") -> Column:
    """Return a sort key for arrival order, using ``split_row_col`` as the row position within a split."""
    return F.struct(
        F.col("path").alias("file_name"),
        "split_start",
        F.col(split_row_col).alias("split_row"),
    )


def _compute_split_offsets(lines: DataFrame, after: int) -> DataFrame:
    """Compute the per-split offsets that convert ``split_row`` to ``line_number`` and ``line_id``."""
    splits_df = (
        lines.filter(F.col("archived_id").isNull())
        .groupBy("path", "split_start")
        .agg(F.count("*").alias("size"), F.min("split_row").alias("first_row"))
    )

    # These windows process only one row per split, no more than Spark already tracks to plan the scan.
    def compute_offset(window_spec: Window) -> Column:
        return F.sum("size").over(window_spec) - F.col("size") - F.col("first_row") + 1

    return splits_df.select(
        "path",
        "split_start",
        compute_offset(Window.partitionBy("path").orderBy("split_start")).alias(
            "line_number"
        ),
        (compute_offset(Window.orderBy("path", "split_start")) + after).alias(
            "line_id"
        ),
    )


@contextmanager
def numbered_lines(lines: DataFrame, after: int = 0) -> Iterator[DataFrame]:
    """Yield the lines with a per-file ``line_number`` and a global ``line_id``, valid only within the context.

    ``line_number`` starts at one and ``line_id`` at ``after + 1``; neither depends on how the files
    were split. ``lines`` must be unfiltered. It is computed once and is not shuffled.
    Archived lines keep their original id and have a null ``line_number``, which archives do not record.
    """
    with files.staged(lines) as staged_df, cached(
        _compute_split_offsets(staged_df, after)
    ) as offsets_df:
        yield (
            staged_df.join(
                broadcast_if_small(offsets_df), ["path", "split_start"], "left"
            )
            .withColumn("line_number", F.col("line_number") + F.col("split_row"))
            .withColumn(
                "line_id",
                F.coalesce("archived_id", F.col("line_id") + F.col("split_row")),
            )
            .drop("path", "split_start", "split_row", "archived_id")
        )
