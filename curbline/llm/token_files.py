"""Reads and writes a corpus as compressed token ids, in ascending order of ``doc_id``.

A token directory contains two datasets. Each ``blocks`` record holds one range-coded block with its document ids and
lengths. Each ``parts`` record holds a partition's start offset in the token stream. Parquet is only a container for
the blocks: it lets Spark commit them exactly once despite task retries, on any file system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbline.llm import arrays, range_coder, tokens
from curbline.llm.runtime import prepare
from curbline.operators.lookup import broadcast_if_small
from curbline.session import get_shuffle_partitions

_BLOCKS_SCHEMA = "part int, part_offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_PARTS_SCHEMA = "part int, part_start long"
_SAMPLED_IDS_PER_PART = 200


def _count_leading(values: list[int], predicate: Callable[[Column], Column]) -> Column:
    """Count the leading ``values`` that satisfy ``predicate`` by binary search. All matching values must come first."""
    steps = arrays.long_array(
        [2**bit for bit in reversed(range(len(values).bit_length()))]
    ).cast("array<int>")

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(arrays.long_array(values), count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _sort_by_doc_id(docs: DataFrame, num_partitions: int) -> DataFrame:
    """Sort by id, breaking ties by text hash. Rows of a heavily repeated id are spread over several partitions.

    Spark's built-in range partitioning would read all texts again to sample them, so only the ids are sampled here.
    """
    doc_id = F.col("doc_id")
    keyed_df = docs.select(
        doc_id.cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie")
    )
    fraction = min(
        1.0, num_partitions * _SAMPLED_IDS_PER_PART / max(keyed_df.count(), 1)
    )
    sampled_ids = keyed_df.select(doc_id).sample(fraction, seed=0).toArrow()["doc_id"]
    sorted_ids = [
        None
    ] * sampled_ids.null_count + sampled_ids.drop_null().sort().to_pylist() or [None]
    bounds = [
        sorted_ids[len(sorted_ids) * i // num_partitions]
        for i in range(1, num_partitions)
    ]
    num_null_bounds, bounds = bounds.count(None), [
        bound for bound in bounds if bound is not None
    ]
    first = F.when(doc_id.isNull(), 0).otherwise(
        num_null_bounds + _count_leading(bounds, lambda bound: bound < doc_id)
    )
    last = num_null_bounds + _count_leading(bounds, lambda bound: bound <= doc_id)
    partition_id = first + F.shiftright(
        (F.shiftright("tie", 32) + 2**31) * (last - first + 1), 32
    )
    return keyed_df.repartitionById(
        num_partitions, partition_id.cast("int")
    ).sortWithinPartitions("doc_id", "tie")


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
    encoder: tokens.DocumentEncoder,
    end_id: int,
    block_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield the document ids, lengths and token ids of each block. A block ends with the document that fills it."""
    buffer, remaining = [], block_tokens
    for batch in batches:
        for start_row, data, bounds in arrays.iter_text_chunks(batch["text"]):
            ids, id_bounds = encoder.encode(data, bounds, end_id)
            while len(id_bounds) > 1:
                num_docs = min(
                    int(np.searchsorted(id_bounds, id_bounds[0] + remaining)),
                    len(id_bounds) - 1,
                )
                lengths = np.diff(id_bounds[: num_docs + 1])
                buffer.append(
                    (
                        batch["doc_id"].slice(start_row, num_docs),
                        lengths,
                        ids[id_bounds[0] : id_bounds[num_docs]],
                    )
                )
                start_row = start_row + num_docs
                id_bounds = id_bounds[num_docs:]
                remaining = remaining - lengths.sum()
                if remaining <= 0:
                    yield buffer
                    buffer, remaining = [], block_tokens
    if buffer:
        yield buffer


def write(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 2**21,
) -> None:
    """Tokenise each text in full, append ``end_id``, and write a new token directory at ``path``.

    A block ends with the first document that brings it to ``block_tokens``. Every row is written: null ids sort first,
    and rows with the same id are ordered by text hash. A null text is encoded as just ``end_id``. Each text is encoded
    in one pass and needs about thirty times its size in task memory.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = tokens.broadcast_tokenizer(spark, tokenizer_path)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer_broadcast.value)
        offset = 0
        for block_chunks in _iter_token_blocks(batches, encoder, end_id, block_tokens):
            doc_ids, lengths, ids = zip(*block_chunks)
            doc_ids = pa.concat_arrays(doc_ids)
            ids = np.concatenate(ids)
            list_bounds = np.array([0, len(doc_ids)])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "part_offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": arrays.to_lists(doc_ids, list_bounds),
                    "lengths": arrays.to_lists(np.concatenate(lengths), list_bounds),
                    "block": [
                        range_coder.encode_block(
                            ids, max(encoder.vocabulary_size, end_id + 1)
                        )
                    ],
                }
            )
            offset += len(ids)

    sorted_df = _sort_by_doc_id(docs, get_shuffle_partitions(spark))
    blocks_df = sorted_df.select(
        "doc_id", arrays.clean_text().alias("text")
    ).mapInArrow(encode_blocks, _BLOCKS_SCHEMA)
    parquet_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": 16 * 2**20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    blocks_df.write.options(**parquet_options).parquet(f"{path}/blocks")

    # There is only one row per write task, so the unpartitioned window stays small.
    sizes_df = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = range_coder.decode_block(block.as_py())
            bounds = arrays.lengths_to_offsets(lengths.values.to_numpy())
            if bounds[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "a token block does not have the length of its documents"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": arrays.to_binary(ids, bounds).cast(pa.binary()),
                }
            )


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one row per document. A corrupt block fails the job.

    ``start`` is the document's offset in the token stream. ``ids`` holds its ``n_tokens`` token ids, including the
    end-of-document id, as little-endian unsigned 32-bit integers.
    """
    prepare(spark)
    parts_df = broadcast_if_small(
        spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    )
    joined_df = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .join(parts_df, "part")
    )
    blocks_df = joined_df.select(
        (F.col("part_start") + F.col("part_offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    return blocks_df.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )
