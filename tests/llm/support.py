"""Synthetic test data builders and brute-force reference helpers."""

import json
import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbline.llm import arrays
from curbline.session import session_settings
from curbline.sources import files

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "toxicity",
    "node",
    "root",
    "rank",
    "key",
    "size",
    "shard",
    "words",
    "ids",
    "count",
    "row",
)

SYLLABLES = (
    "an",
    "be",
    "ción",
    "do",
    "er",
    "für",
    "go",
    "hi",
    "is",
    "jo",
    "ka",
    "lé",
    "mu",
    "no",
    "op",
    "ra",
)

TRICKY_TEXTS = st.lists(
    st.text(
        st.sampled_from(
            "'''   stredvlm aZ09.,!\n\t\r\x0b\x1c\x85\xa0 　éà×ß٣²漢😀́\x00"
        ),
        max_size=30,
    ),
    min_size=1,
    max_size=6,
)


def generate_prose(seed, num_words=120):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words).capitalize()


EDGE_CASE_ROWS = [
    (1, generate_prose(1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n "),
    (5, "word"),
    (6, generate_prose(1)),
    (7, generate_prose(7, 40_000)),
    (8, "x" * 30_000),
    (9, "It's 20°C, we'll go <|endoftext|> 漢字 😀 ÉÀ\x00 K  \n\n"),
    (-10, generate_prose(10, 3)),
    (None, generate_prose(11)),
    (None, None),
    (12, generate_prose(12)),
    (12, generate_prose(12)),
    (12, generate_prose(13)),
    (2**62, generate_prose(14)),
]


def with_clashing_columns(spark, columns):
    """Build a DataFrame from Arrow columns, adding columns that collide with the operators' internal names."""
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents(spark, rows):
    """Build a DataFrame of ``(doc_id, text)`` rows, plus ``CLASHING_COLUMNS``."""
    ids, texts = zip(*rows) if rows else ((), ())
    return with_clashing_columns(
        spark,
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())},
    )


def make_embeddings(spark, rows):
    """Build a DataFrame of ``(vec_id, embedding, label)`` rows, plus ``CLASHING_COLUMNS``."""
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float64()),
        "label": pa.int32(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], types[name])
        for i, name in enumerate(types)
    }
    return with_clashing_columns(spark, columns)


def write_data_folder(folder, **tables):
    """Write each table to ``<name>.parquet``, the layout that the built-in queries expect."""
    for name, table in tables.items():
        pq.write_table(
            table if isinstance(table, pa.Table) else table.toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_ragged_bytes(texts):
    return arrays.to_bytes(pa.array(texts, pa.string()))


def collect_multiset(df, *columns):
    """Collect a DataFrame into a ``Counter`` of row tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def find_connected_components(num_nodes, edges):
    """Return the smallest node ID in the connected component of each node in ``range(num_nodes)``."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_stored_folders(spark):
    """Return the subdirectories of the shared folder that contain a table or a checkpoint."""
    return {
        path.parent for path in Path(files.get_shared_folder(spark)).rglob("part-*")
    }


@contextmanager
def shuffle_reads(spark, folder):
    """Yield a list that is populated on exit with the number of shuffle records read by each task.

    Metrics come from an event log written to ``folder``. Adaptive query execution (including skew join
    handling) and automatic broadcast joins are disabled inside the block.
    """
    folder.mkdir(exist_ok=True)
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    records_read = []
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "reads",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        log_conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.addSparkListener(listener)
    sql_overrides = {"adaptive.enabled": "false", "autoBroadcastJoinThreshold": "-1"}
    sql_overrides |= {"shuffle.partitions": "8", "leafNodeDefaultParallelism": "8"}
    try:
        with session_settings(
            spark, {f"spark.sql.{name}": value for name, value in sql_overrides.items()}
        ):
            yield records_read
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "reads").read_text().splitlines())
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    records_read.extend(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )
