"""Build packed training sequences from raw documents: filter by quality and toxicity, deduplicate, then pack.

``run`` returns the packing plan, with a checksum of each chunk's token ids. ``write_sequences`` also stores the ids.

Each stage takes ``(spark, docs, sf_dir)``. The filters return the retained rows unchanged. They are trained on the
labelled documents in the data folder, so rows dropped by an earlier stage do not reduce their training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbline.llm import packing, queries, simhash
from curbline.llm.runtime import vocabulary_path
from curbline.sources import files
from curbline.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the quality rules.

    Null text is treated as empty, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    return queries.quality_model(spark, sf_dir).keep_good(docs)


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with a toxicity probability above 0.5, scoring the full text without truncation.

    Null text is treated as empty, duplicate rows are kept or dropped together, and empty input gives empty output.
    """
    return queries.toxicity_model(spark, sf_dir).keep_clean(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id per group. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text yields only the end token."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_clean),
    ("near_duplicates", keep_one_copy),
    ("packing", pack),
]


def _apply_stages(
    spark: SparkSession, stages: list, sf_dir: str, work_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in stages:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each stage's output as Parquet in the shared folder."""
    return _apply_stages(spark, STAGES, sf_dir, files.new_work_folder(spark, "corpus"))


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """Filter as in ``run``, then overwrite the table at ``path`` with the token ids of each packed sequence."""
    with files.scratch_folder(spark, "corpus") as work_dir:
        filtered_docs = _apply_stages(spark, STAGES[:-1], sf_dir, work_dir)
        chunks = packing.chunk_documents(
            filtered_docs, vocabulary_path(queries.TOKENIZER_FILE)
        )
        return write_table(packing.sequences(packing.pack(chunks)), path)
