"""Queries that run each operator on a full table in a data directory, using production settings.

Token ids are too large to compare between runs, so these queries return their checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.llm import (
    bpe,
    collocations,
    embedding_dedup,
    grid,
    licenses,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    token_files,
    toxicity,
    warc,
    whitening,
)
from curbline.llm.learning import held_out
from curbline.llm.runtime import Workspace, checkpoint, vocabulary_path
from curbline.sources import files
from curbline.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SHARDS = 24
QUERY_SPACING = 50
GRID_STEPS = 1024
GRID_OFFSET = 100_000
WHITENED_COMPONENTS = 8
PHRASES_PER_LANGUAGE = 2000


def _training_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "documents"), read_table(
        spark, data_dir, "labels"
    ).filter(~held_out())


def quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Train the quality classifier on the labelled documents, excluding the held-out set."""
    return quality.fit(*_training_tables(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ClassifierChain:
    """Train the toxicity classifier chain on the labelled documents, excluding the held-out set."""
    return toxicity.fit(
        *_training_tables(spark, data_dir), seed_words=toxicity.SEED_WORDS
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return the chunks of ``docs`` with their token id checksums and positions in packed 2048-token sequences."""
    return packing.pack(
        packing.chunk_documents(docs, vocabulary_path(TOKENIZER_FILE), with_ids=False)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    scored = quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for overall toxicity and for each category with labelled examples.

    ``predicted`` requires a score strictly above 0.5, so a model trained without labels flags nothing as toxic.
    """
    model = toxicity_model(spark, data_dir)
    *subcategories, overall_category = model.categories
    return model.score(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity")[overall_category].alias("score"),
        (F.col("toxicity")[overall_category] > 0.5).cast("int").alias("predicted"),
        *(
            F.col("toxicity")[category].alias(f"p_{category}")
            for category in subcategories
        ),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of four."""
    return simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token ids and read back each one's offset, length and checksum."""
    path = files.new_work_folder(spark, "tokens")
    token_files.write(
        read_table(spark, data_dir, "documents"), path, vocabulary_path(TOKENIZER_FILE)
    )
    return token_files.read(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all documents into 24 shards of similar byte size, co-locating exact duplicates."""
    with Workspace() as workspace:
        records = workspace.store(
            sharding.measure_records(read_table(spark, data_dir, "documents"))
        )
        sharded = sharding.assign_shards(
            records.drop("digest"), sharding.star_links(records, "digest"), SHARDS
        ).rows
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, heuristically minimising the sequence count."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.near_duplicate_groups(
        read_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary_path(RANKS_FILE)
    )


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licence notices found in each document and their positions."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding among all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        embeddings.filter(F.col("vec_id") % QUERY_SPACING == 0), embeddings, k=5
    ).neighbours


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and list the records read back."""
    path = files.new_work_folder(spark, "archives")
    warc.write(read_table(spark, data_dir, "pages"), path)
    return warc.build_inventory(warc.read(spark, path))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise all embeddings to an integer grid with a large offset and whiten their top eight principal components.

    Return one row per vector and component; low-rank data has fewer components. ``deviation`` is the squared distance
    from the mean times n squared. Beyond a few million rows it overflows 64 bits and becomes null, while
    ``wide_deviation`` still holds it as a decimal. ``identity_error`` is measured on the whitened rows. Values that
    overflow the 64-bit integer grid are treated as infinite.
    """
    with Workspace() as workspace:
        rows = workspace.store(
            grid.snap_to_grid(
                read_table(spark, data_dir, "embeddings"), GRID_STEPS, GRID_OFFSET
            )
        )
        model = whitening.fit(rows, WHITENED_COMPONENTS)
        whitened = checkpoint(
            model.transform(rows).select(
                "vec_id", grid.deviation(rows).alias("deviation"), "whitened"
            )
        )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
        F.col("deviation").alias("wide_deviation"),
    )


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language among phrases of two to five words that occur at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts at its lowest-scoring split,
    and ``n`` is the language's total word count.
    """
    ranked = collocations.build_graph(
        read_table(spark, data_dir, "documents")
    ).strongest(PHRASES_PER_LANGUAGE)
    counts = (
        F.col("count").alias("a"),
        F.col("left").alias("l"),
        F.col("right").alias("r"),
    )
    return ranked.select(
        "lang", "rank", "phrase", *counts, "n", "score", "passage_words"
    )
