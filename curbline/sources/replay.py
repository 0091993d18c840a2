"""Replay archived tables as a sequence of file deliveries.

The batch and streaming jobs read directories that receive files over time. Replay runs the same jobs
over an archive, to rebuild their output or test new settings on historical data. All rows are
replayed unchanged and in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from curbline.operators.running import compute_range_bounds
from curbline.session import get_shuffle_partitions
from curbline.sources import files, labels
from curbline.sources.text import read_lines_stream

# Two deliveries are enough to exercise a stream restart. Each additional one may cost a scan of the archive.
DELIVERIES = 2

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000


def split_deliveries(
    df: DataFrame, order_by: str, deliveries: int = DELIVERIES
) -> list[DataFrame]:
    """Split a DataFrame into consecutive deliveries of similar size by an integer or timestamp column."""
    order_col = F.col(order_by)
    is_timestamp = isinstance(df.schema[order_by].dataType, TimestampType)
    range_key = F.unix_micros(order_col) if is_timestamp else order_col
    split_points = compute_range_bounds(df, range_key, lambda _: deliveries)
    bounds = [
        F.timestamp_micros(F.lit(point)) if is_timestamp else F.lit(point)
        for point in split_points
    ]
    lower_filters = [F.lit(True), *(order_col >= bound for bound in bounds)]
    upper_filters = [*(order_col < bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def replay_records(
    run_stream: Callable[..., object], *feeds: Sequence[DataFrame]
) -> None:
    """Replay each feed through a file stream, one delivery at a time.

    After each delivery, ``run_stream`` is called with one streaming DataFrame per feed. It must process
    the available data and return, so the stream is stopped and restarted between deliveries.
    """
    spark = feeds[0][0].sparkSession
    with files.scratch_folder(spark, "replay") as replay_dir:
        input_dirs = [f"{replay_dir}/feed-{index}" for index in range(len(feeds))]
        for delivery_index in range(max(len(feed) for feed in feeds)):
            for feed, input_dir in zip(feeds, input_dirs):
                if delivery_index < len(feed):
                    feed[delivery_index].write.mode("append").parquet(input_dir)
            run_stream(
                *(
                    spark.readStream.schema(feed[0].schema).parquet(input_dir)
                    for feed, input_dir in zip(feeds, input_dirs)
                )
            )


def write_in_order(lines: DataFrame, output_dir: str) -> None:
    """Write archived lines as labelled text files of similar size, ordered by ``line_id`` within and across files."""
    partition_args = (
        [MAX_ORDERED_FILES]
        if get_shuffle_partitions(lines.sparkSession) > MAX_ORDERED_FILES
        else []
    )
    sorted_df = lines.repartitionByRange(
        *partition_args, "line_id"
    ).sortWithinPartitions("line_id")
    sorted_df.select(labels.format_labelled_line()).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir + labels.FOLDER_SUFFIX)


@contextmanager
def replayed_files(lines: DataFrame) -> Iterator[str]:
    """Yield a temporary directory containing all archived lines as text files."""
    with files.scratch_folder(lines.sparkSession, "replay") as replay_dir:
        write_in_order(lines, f"{replay_dir}/all")
        yield replay_dir


def replay_text(run_stream: Callable[[DataFrame], object], lines: DataFrame) -> None:
    """Replay archived lines into a watched directory, calling ``run_stream`` on its stream after each delivery."""
    spark = lines.sparkSession
    with files.scratch_folder(spark, "replay") as input_dir:
        for delivery_index, delivery_df in enumerate(
            split_deliveries(lines, "line_id")
        ):
            write_in_order(delivery_df, f"{input_dir}/delivery-{delivery_index:06d}")
            run_stream(read_lines_stream(spark, input_dir))
