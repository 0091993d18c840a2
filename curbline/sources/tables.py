"""Readers and writers for Parquet tables."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from curbline.functions import clock
from curbline.session import get_shuffle_partitions
from curbline.sources import files

MAX_LINES_PER_LOAD = 2**44

# Partition column of a date-partitioned trips table.
PICKUP_DATE = "pickup_date"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``, stored as either a Parquet file or a directory of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_table_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, inferring the schema from the existing files."""
    return (
        files.build_stream_reader(spark, files_per_batch)
        .schema(spark.read.parquet(input_dir).schema)
        .parquet(input_dir)
    )


def as_trips(rows: DataFrame, load: int = 0) -> DataFrame:
    """Validate the timestamp types of batch or streaming trips, and derive ``seq`` from ``line_id`` if missing.

    Line ids restart at one in every load. When combining loads, pass each one's index as ``load``.
    """
    for col_name in ("pickup_ts", "dropoff_ts"):
        if col_name not in rows.columns or not isinstance(
            rows.schema[col_name].dataType, TimestampNTZType
        ):
            raise TypeError(
                f"trips need {col_name} as a wall-clock time without a zone, of type TIMESTAMP_NTZ"
            )
    if "seq" in rows.columns:
        return rows
    return rows.withColumn("seq", F.col("line_id") + load * MAX_LINES_PER_LOAD).drop(
        "line_id", "line_number"
    )


def filter_by_pickup_date(
    trips_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter trips to an inclusive range of local pickup dates, using partition pruning where possible."""
    if PICKUP_DATE in trips_df.columns:
        return trips_df.filter(F.col(PICKUP_DATE).between(start_date, end_date))
    start_ts = datetime.combine(start_date, time.min)
    end_ts = datetime.combine(end_date, time.max)
    return trips_df.filter(
        F.col("pickup_ts").between(clock.wall_clock(start_ts), clock.wall_clock(end_ts))
    )


def read_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with an explicit schema, keeping the schema's column order even for partition columns."""
    reader = spark.read.schema(schema)
    col_names = (
        schema.fieldNames()
        if isinstance(schema, StructType)
        else StructType.fromDDL(schema).names
    )
    return reader.parquet(path).select(*col_names)


def repartition_for_write(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by ``partition_col`` so that each output partition is written by one task.

    Use only for window reports, where every partition is small. The explicit partition count stops Spark
    from coalescing to a single task that would write hundreds of small files.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), partition_col)


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows``, which may be read from it, and return the stored table."""
    files.replace_folder(
        rows.sparkSession,
        path,
        lambda output_dir: rows.write.parquet(output_dir, partitionBy=partition_by),
    )
    return read_with_schema(rows.sparkSession, path, rows.schema)


def overwrite_date_partitions(
    rows: DataFrame, path: str, partition_col: str, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the ``partition_col`` partitions from ``start_date`` to ``end_date``, inclusive.

    Other partitions are untouched. Existing partitions in the range that have no data in ``rows``
    are emptied, which dynamic partition overwrite alone would not do. Returns the whole stored table.
    """
    spark = rows.sparkSession

    def list_data_files() -> set[str]:
        return set(files.expand_glob(spark, f"{path}/{partition_col}=*/part-*"))

    previous_files = list_data_files()
    in_range_df = rows.filter(F.col(partition_col).between(start_date, end_date))
    writer = in_range_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, partitionBy=partition_col)
    for partition_dir in sorted(
        {
            file_path.rsplit("/", 1)[0]
            for file_path in previous_files & list_data_files()
        }
    ):
        if (
            start_date.isoformat()
            <= partition_dir.rsplit("=", 1)[1]
            <= end_date.isoformat()
        ):
            in_range_df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )
    return read_with_schema(spark, path, rows.schema)
