"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from curbline.llm import queries
from curbline.sources.tables import read_table
from tests.llm.support import collect_multiset


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_and_empty_tables(
    spark, sample_dir, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, sample_dir)
    if name == "packing":
        assert collect_multiset(
            result_df.filter("piece = 0"), "doc_id"
        ) == collect_multiset(odd_docs, "doc_id")
    else:
        assert result_df.columns == odd_docs.columns and collect_multiset(
            result_df
        ) <= collect_multiset(odd_docs)
    assert stage(spark, no_docs, sample_dir).isEmpty()


def test_pipeline_filters_and_deduplicates_while_retaining_clean_documents(
    spark, sample_dir
):
    packed_ids_df = corpus_pipeline.run(spark, sample_dir).select("doc_id").distinct()
    low_quality_df = queries.quality_scores(spark, sample_dir).filter("predicted = 0")
    toxic_df = queries.toxicity_scores(spark, sample_dir).filter("predicted = 1")
    dropped_ids = {row.doc_id for row in low_quality_df.collect() + toxic_df.collect()}
    docs_df = read_table(spark, sample_dir, "documents")
    retained = docs_df.join(packed_ids_df, "doc_id").collect()
    assert (
        dropped_ids
        and not dropped_ids & {row.doc_id for row in retained}
        and len({row.text for row in retained}) == len(retained)
    )

    clean_df = docs_df.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1 AND toxic = 0"),
        "doc_id",
    )
    texts = [
        row.text
        for row in clean_df.filter(~F.col("doc_id").isin(list(dropped_ids))).collect()
    ]
    assert len(texts) >= 0.98 * clean_df.count() and len(
        set(texts) & {row.text for row in retained}
    ) >= 0.95 * len(set(texts))


def test_written_sequences_contain_token_ids_of_retained_documents(
    spark, sample_dir, tmp_path, library_ids
):
    sequences = corpus_pipeline.write_sequences(
        spark, sample_dir, str(tmp_path / "sequences")
    ).collect()
    text_by_id = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    retained_ids = {doc_id for row in sequences for doc_id in row.doc_ids}
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    assert token_counts == Counter(
        token for doc_id in retained_ids for token in library_ids(text_by_id[doc_id])
    )
    assert (
        len(text_by_id) / 2 < len(retained_ids) < len(text_by_id)
        and max(len(row.ids) for row in sequences) == 4 * 2048
    )
