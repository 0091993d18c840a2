"""Write archive files in the form other tools expect: ``.warc``, or ``.warc.gz`` with one gzip member per record."""

from __future__ import annotations

import gzip

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm.runtime import prepare
from curbline.sources import files

RECORD_END = "\r\n\r\n"
SUFFIXES = {"none": ".warc", "gzip": ".warc.gz"}

# Spark appends a separator to each row, so use it as the gzip member's last byte. That is the most significant byte
# of the uncompressed size, which is zero below 16 MiB.
_MEMBER_END = "\0"
_COMPRESSION_LEVEL = 6


def check_target(spark: SparkSession, path: str, compression: str) -> None:
    """Raise an error if ``compression`` is unsupported or ``path`` is an existing directory."""
    if compression not in SUFFIXES:
        raise ValueError(
            f"the compression must be one of {', '.join(SUFFIXES)}, not {compression}"
        )
    if files.is_folder(spark, path):
        raise FileExistsError(f"archives go into a new folder, but {path} exists")


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, first appending an empty member if the last byte is non-zero."""
    compressed = gzip.compress(
        record + RECORD_END.encode(), _COMPRESSION_LEVEL, mtime=0
    )
    return (compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed)[
        :-1
    ]


def _compress_records(records: pa.Array) -> pa.Array:
    return pa.array(
        [_compress_record(record.as_py()) for record in records], pa.binary()
    )


def write_archives(records: DataFrame, path: str, compression: str) -> None:
    """Write the ``record`` column as one archive per non-empty partition, adding each record's trailing blank line.

    Files are written and renamed in a staging directory next to ``path``, which is then moved into place. A failed run
    therefore leaves no partial output that could be mistaken for a complete crawl.
    """
    spark = records.sparkSession
    record = F.col("record")
    separator = RECORD_END
    if compression == "gzip":
        prepare(spark)
        record = F.arrow_udf(_compress_records, "binary")(record.cast("binary")).cast(
            "string"
        )
        separator = _MEMBER_END
    with files.scratch_folder(
        spark, "_unfinished", within=files.parent(spark, path)
    ) as staging_dir:
        records.select(record).write.text(
            f"{staging_dir}/archives", compression="none", lineSep=separator
        )
        for part_file in files.expand_glob(
            spark, f"{files.escape_glob(staging_dir)}/archives/part-*.txt"
        ):
            files.move_into_place(
                spark, part_file, part_file.removesuffix(".txt") + SUFFIXES[compression]
            )
        files.move_into_place(spark, f"{staging_dir}/archives", path)
