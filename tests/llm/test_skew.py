"""Data skew tests: no task reads all of a group holding half the rows, and intermediate tables are cleaned up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.llm import components, queries, simhash, skew, vectors
from curbline.llm.runtime import Workspace
from curbline.sources.tables import read_table
from tests.llm.support import (
    collect_multiset,
    write_data_folder,
    generate_prose,
    shuffle_reads,
    list_stored_folders,
)

GROUP_SIZE = 40_000


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write a skewed dataset where every other row duplicates the first and the rest form groups of 100."""
    ids = np.arange(2 * GROUP_SIZE)
    group_ids = np.where(ids % 2, 1 + ids // 200, 0)
    texts = pa.array([generate_prose(group_id, 12) for group_id in range(401)])
    matrix = np.random.default_rng(0).normal(size=(401, 32))
    return write_data_folder(
        tmp_path_factory.mktemp("lopsided"),
        documents=pa.table({"doc_id": ids, "text": texts.take(group_ids)}),
        embeddings=pa.table(
            {
                "vec_id": ids,
                "embedding": vectors.from_matrix(matrix[group_ids]),
                "label": 0 * ids,
            }
        ),
    )


def one_of_each_group(spark, folder):
    return simhash.drop_near_duplicates(read_table(spark, folder, "documents"))


@pytest.mark.parametrize(
    "query, key, groups, largest",
    [
        (queries.simhash_groups, "component_id", 401, GROUP_SIZE),
        (one_of_each_group, "text", 401, 1),
        (queries.embedding_groups, "component_id", 401, GROUP_SIZE),
        (
            queries.balanced_shards,
            "shard",
            24,
            pytest.approx(2 * GROUP_SIZE / 24, rel=0.2),
        ),
    ],
)
def test_skewed_group_is_split_across_tasks_and_only_result_is_retained(
    spark, lopsided_dir, tmp_path, query, key, groups, largest
):
    initial_folders = list_stored_folders(spark)
    with shuffle_reads(spark, tmp_path) as reads:
        group_sizes = query(spark, lopsided_dir).toPandas()[key].value_counts()
    assert (len(group_sizes), group_sizes.max()) == (groups, largest)
    assert (
        0 < max(reads) < GROUP_SIZE
        and len(list_stored_folders(spark) - initial_folders) == 1
    )


def test_giant_component_of_distinct_nodes_is_split_across_tasks(spark, work, tmp_path):
    nodes_df = spark.range(2 * GROUP_SIZE).selectExpr("id AS node", "-id AS doc_id")
    edges_df = nodes_df.where("node % 2 = 0").select(
        "node", F.lit(GROUP_SIZE).cast("long").alias("root")
    )
    with shuffle_reads(spark, tmp_path) as reads:
        root_counts = collect_multiset(
            components.components(work, edges_df, links_per_group=2500), "root"
        )
    assert root_counts == {(0,): GROUP_SIZE - 1} and max(reads) < GROUP_SIZE - 1


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_plain_join_and_distributes_hot_key(spark, tmp_path, how):
    skewed_df = spark.range(6000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0L WHEN id % 3 > 0 THEN id END AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    with shuffle_reads(spark, tmp_path / "plain") as plain_join_reads:
        expected = collect_multiset(skewed_df.join(lookup_df, "key", how))
    with shuffle_reads(spark, tmp_path / "spread") as skew_join_reads:
        assert (
            collect_multiset(skew.skew_join(skewed_df, lookup_df, ["key"], how))
            == expected
        )
    assert max(skew_join_reads) < 1000 and max(plain_join_reads) > 3000


def test_workspace_deletes_replaced_tables_immediately_and_cleans_up_on_error(spark):
    initial_folders = list_stored_folders(spark)
    with pytest.raises(ZeroDivisionError), Workspace() as workspace:
        df = workspace.store(spark.range(5))
        for _ in range(3):
            df = workspace.store(df.selectExpr("2 * id AS id"), replacing=df)
        assert (
            len(list_stored_folders(spark) - initial_folders) == 1
            and df.agg(F.sum("id")).first()[0] == 80
        )
        raise ZeroDivisionError
    assert list_stored_folders(spark) == initial_folders
