"""Headerless CSV output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbline.sources import files


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or directory written by this module."""
    return spark.read.schema(schema).csv(path, mode="FAILFAST")


def write_csv_folder(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Overwrite ``path`` with a directory of CSV files, written in parallel."""
    writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
    files.replace_folder(
        rows.sparkSession, path, lambda output_dir: writer.csv(output_dir, header=False)
    )


def check_csv_file(spark: SparkSession, path: str) -> None:
    """Validate the target of ``write_csv_file``, raising ``IsADirectoryError`` if ``path`` is a directory."""
    if files.is_folder(spark, path):
        raise IsADirectoryError(f"the report is one file, but {path} is a folder")


def write_csv_file(report: DataFrame, path: str) -> None:
    """Write a report to a single file at ``path``, sorted by its columns from left to right.

    A single task writes the file, so this is intended for window reports, whose size depends on the
    vendors and time span rather than the trip count. The file is staged beside its target and then
    renamed, so a failed run leaves the previous report intact. An empty report produces an empty file.
    """
    spark = report.sparkSession
    check_csv_file(spark, path)
    # Unlike coalesce(1), repartition(1) keeps the upstream aggregation parallel.
    sorted_df = report.repartition(1).sortWithinPartitions(*report.columns)
    with files.scratch_folder(
        spark, "_unfinished", within=files.parent(spark, path)
    ) as temp_dir:
        sorted_df.write.mode("append").option("maxRecordsPerFile", 0).csv(
            temp_dir, header=False
        )
        (part_file,) = files.expand_glob(spark, f"{temp_dir}/part-*")
        files.move_into_place(spark, part_file, path)


def write_empty_csv_file(spark: SparkSession, path: str) -> None:
    """Write an empty report file at ``path`` without running a Spark job."""
    check_csv_file(spark, path)
    with files.scratch_folder(
        spark, "_unfinished", within=files.parent(spark, path)
    ) as temp_dir:
        files.write_metadata_file(spark, f"{temp_dir}/empty", "")
        files.move_into_place(spark, f"{temp_dir}/empty", path)
