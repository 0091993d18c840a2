"""Streaming job that archives raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from curbline.sources.tables import read_with_schema
from curbline.streaming.base import StreamJob


class ArchiveStream(StreamJob):
    """Appends the input stream unchanged to the ``rows`` Parquet table, with exactly-once semantics."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        super().__init__(spark, folder)
        self.schema = schema

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "rows": stream_df.writeStream.format("parquet").option(
                "path", f"{self.folder}/rows"
            )
        }

    def result(self) -> DataFrame:
        return read_with_schema(self.spark, f"{self.folder}/rows", self.schema)
