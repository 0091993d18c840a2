"""Base classes that manage the output directory, checkpoints and triggers of streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbline.functions import clock
from curbline.operators.rules import ReportRule
from curbline.session import session_settings, get_shuffle_partitions
from curbline.sources.files import claim_folder
from curbline.sources.versioned import VersionedTable

# Window summaries stay small regardless of trip volume, and each state partition writes files in every batch.
SUMMARY_PARTITIONS = 32


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and results in ``folder``.

    A new instance on the same directory resumes from the checkpoint. ``state_partitions``, if set, caps
    the number of Spark state store partitions when the stream first starts. Increment ``state_format``
    whenever a job's storage format changes, so that it rejects incompatible directories.
    """

    rule: ReportRule | None = None
    state_partitions: int | None = None
    state_format = 1

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers by query name, configured except for checkpoint location and trigger."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output produced so far."""

    def title(self) -> str:
        """Return the job type and report name. Only a job with the same title can resume from a directory."""
        return f"{type(self).__name__}({self.rule.name if self.rule else ''})"

    def settings(self) -> dict[str, str]:
        """Return the Spark SQL config overrides for this job's queries."""
        if self.state_partitions is None:
            return {}
        return {
            "spark.sql.shuffle.partitions": str(
                min(self.state_partitions, get_shuffle_partitions(self.spark))
            )
        }

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval ``every``. If omitted, process the available input and stop."""
        format_suffix = (
            f" in format {self.state_format}" if self.state_format > 1 else ""
        )
        claim_folder(self.spark, self.folder, self.title() + format_suffix)
        trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": clock.interval(every)}
        )
        with session_settings(self.spark, self.settings()):
            return [
                writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in self.writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available input and block until done."""
        await_all(self.start(*streams))

    def finish(self) -> None:
        """Flush any pending output after the input has ended and the stream has stopped."""


class MicroBatchJob(StreamJob):
    """A streaming job that updates its tables with ``foreachBatch``.

    Spark retries interrupted batches, so ``apply`` must be idempotent: it reads only what earlier batches
    wrote and writes only under its own batch ID, so a retry overwrites the previous attempt.
    """

    output_mode = "append"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "main": self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        }

    def table(
        self, name: str, keys: Sequence[str], cluster_by: str = "0"
    ) -> VersionedTable:
        """Return a keyed table in the job's directory, versioned by batch ID."""
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys, cluster_by)

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as this batch's partition of an append-only Parquet table in the job's directory."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def appended(self, name: str) -> DataFrame:
        """Read an append-only table, including its ``batch`` partition column."""
        return self.spark.read.parquet(f"{self.folder}/{name}")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def check_order(first_seq: int | None, prev_seq: int | None) -> None:
    """Raise ValueError if ``seq`` does not strictly increase from one batch to the next."""
    if first_seq is not None and prev_seq is not None and first_seq <= prev_seq:
        raise ValueError(
            f"this stream needs rising seq, but {first_seq} arrived after {prev_seq}"
        )
