"""Build shards of roughly equal byte size that co-locate linked documents, using balanced label propagation.

Linked documents start in balanced, pseudo-random shards and move towards their neighbours subject to quotas. If a shard
fills up before a whole community (``party``) has moved in, the community moves as one to a shard with free capacity,
displacing smaller communities if needed. A community too large for that fills entire shards. Unlinked documents then
even out the shard sizes. Everything runs as DataFrame operations; the driver only collects totals per shard pair and a
few of the largest communities per shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from curbline.llm import propagation, shard_rooms, skew
from curbline.llm.arrays import long_array
from curbline.llm.runtime import Workspace, checkpoint

RECORD_OVERHEAD = 8
MAX_ROUNDS = 16

# Units larger than the shard capacity divided by this value are placed individually.
_LARGE_UNITS_PER_SHARD = 32
_COMMUNITY_BITS = 4


@dataclass(frozen=True)
class ShardingResult:
    """The sharded ``rows``, with statistics (``polls``) from before label propagation and after each round.

    If ``converged`` is false, more rounds might reduce the cross-shard links. :func:`cut_links` lists those remaining.
    """

    rows: DataFrame
    polls: tuple[propagation.RoundStats, ...]
    converged: bool


def measure_records(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, record ``size``, and the ``text_crc32`` and ``digest`` of its text.

    Null text is treated as empty.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs_df.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )


def star_links(df: DataFrame, key: str) -> DataFrame:
    """Link each document (``src``) to the smallest id sharing its ``key`` (``dst``), avoiding an all-pairs join."""
    groups_df = df.groupBy(key).agg(
        F.min("doc_id").alias("dst"), F.count("*").alias("members")
    )
    hubs_df = groups_df.filter(F.col("members") > 1)
    return skew.skew_join(
        df.select(key, F.col("doc_id").alias("src")), hubs_df, [key]
    ).select("src", "dst")


def _build_placement_units(labels_df: DataFrame, capacity: int) -> DataFrame:
    """Return each linked document's placement ``unit`` and that unit's preferred ``shard``.

    A closed community that fits in a shard forms one unit and prefers the shard holding most of its bytes. Any other
    document forms its own unit if it is ``anchored`` by neighbours in its shard, and can otherwise move at no cost.
    Shards that contain one of the community's links take precedence, so a star graph prefers the shard of its hub.
    """
    community_shards_df = labels_df.groupBy("party", "shard").agg(
        F.sum("size").alias("size"),
        F.bool_and("closed").alias("closed"),
        (F.max("held") > 0).alias("linked"),
    )
    communities_df = community_shards_df.groupBy("party").agg(
        (F.bool_and("closed") & (F.sum("size") <= capacity)).alias("whole"),
        F.max(
            F.struct(
                "linked", "size", F.xxhash64("party", "shard").alias("lot"), "shard"
            )
        ).alias("gathering"),
    )
    is_whole = F.col("whole")
    is_anchored = ~is_whole & (F.col("held") > 0)
    return skew.skew_join(labels_df, communities_df, ["party"]).select(
        "doc_id",
        "party",
        "size",
        "gathering",
        F.when(is_whole, F.xxhash64("party", is_whole))
        .when(is_anchored, F.xxhash64("doc_id", is_whole))
        .alias("unit"),
        F.when(is_whole, F.col("gathering.shard"))
        .when(is_anchored, F.col("shard"))
        .alias("shard"),
        is_anchored.alias("anchored"),
    )


def _with_slices(workspace: Workspace, units_df: DataFrame, capacity: int) -> DataFrame:
    """Group each community's small documents that have no unit into slices: units that can be split at no cost.

    The first slice fills the rest of the community's preferred shard, and each later slice fills its own shard.
    """
    size = F.col("size")
    columns = ("doc_id", "party", "unit", "shard", "anchored", "is_slice")
    flagged_df = units_df.withColumn(
        "is_slice", F.col("unit").isNull() & (size * _LARGE_UNITS_PER_SHARD <= capacity)
    )
    row_count, max_size = flagged_df.agg(
        F.count("*"), F.max(F.when(F.col("is_slice"), size))
    ).first()
    if max_size is None:
        return flagged_df.select(*columns)
    offsets_df = shard_rooms.with_prefix_sum(
        flagged_df.filter("is_slice"), ["party"], shard_rooms.rank("doc_id"), size
    )
    slice_id = F.call_function(
        "div", F.col("gathering.size") + F.col("before"), F.lit(capacity - max_size + 1)
    )
    sliced_df = offsets_df.withColumns(
        {
            "unit": F.xxhash64("party", slice_id, "is_slice"),
            "shard": F.col("gathering.shard"),
        }
    )
    return workspace.store(
        flagged_df.filter("NOT is_slice")
        .select(*columns)
        .union(sliced_df.select(*columns)),
        row_count,
        replacing=units_df,
    )


def _place_large_units(
    large_units: list[Row], free_bytes: list[int]
) -> list[tuple[Row, int | None]]:
    """Pair each large unit with a shard or ``None``, using the first candidate plan that splits the fewest bytes.

    Communities drop their shard preferences if those would fragment the free capacity. If slices would use capacity
    needed to keep a community intact, the smallest slice, or failing that every slice, is placed last.
    """
    sorted_units = sorted(large_units, key=lambda row: (-row.size, row.unit))
    slices = [row.unit for row in sorted_units if row.is_slice]
    plans = []
    for deferred in map(set, ([], slices[-1:], slices)):
        queue = sorted(sorted_units, key=lambda row: row.unit in deferred)
        relaxed_preferences = [
            row.shard if row.anchored or row.is_slice else None for row in queue
        ]
        for preferences in ([row.shard for row in queue], relaxed_preferences):
            plans.append(
                list(
                    zip(
                        queue,
                        shard_rooms.assign_greedily(
                            [row.size for row in queue], preferences, free_bytes
                        ),
                    )
                )
            )

    def count_unassigned_bytes(plan: list[tuple[Row, int | None]]) -> tuple[int, int]:
        unassigned = [row for row, shard in plan if shard is None]
        return sum(row.size for row in unassigned if not row.is_slice), sum(
            row.size for row in unassigned
        )

    return min(plans, key=count_unassigned_bytes)


def _place_units(units_df: DataFrame, num_shards: int, capacity: int) -> DataFrame:
    """Assign a ``shard`` to each ``unit`` that fits, prioritising anchored units, then large units, then the rest.

    Small slices stay unassigned because their documents are more useful for balancing the shards.
    """
    is_large = F.col("size") * _LARGE_UNITS_PER_SHARD > capacity
    small_df = units_df.filter(~is_large & ~F.col("is_slice"))
    free_bytes = [
        capacity - load
        for load in shard_rooms.shard_loads(small_df.filter("anchored"), num_shards)
    ]
    shard_by_unit, used_bytes = {}, [0] * num_shards
    for row, shard in _place_large_units(
        units_df.filter(is_large).collect(), free_bytes
    ):
        if shard is not None:
            shard_by_unit[row.unit] = shard
            used_bytes[shard] += row.size

    sort_key = shard_rooms.rank("unit", priority=~F.col("anchored"), priority_bits=1)
    large_assignments = F.arrays_zip(
        long_array(list(shard_by_unit)),
        long_array(list(shard_by_unit.values())).cast("array<int>"),
    )
    small_assigned_df = shard_rooms.reassign_overflow(
        small_df, sort_key, used_bytes, capacity
    ).select("unit", "shard")
    return small_assigned_df.union(
        units_df.sparkSession.range(1).select(F.inline(large_assignments))
    )


def _assign_remaining_rows(
    workspace: Workspace, df: DataFrame, num_shards: int
) -> DataFrame:
    """Assign the rows that have no ``shard`` yet. Small rows go last to correct the imbalance left by large ones.

    The remaining rows of a community sort together, so they span few shards.
    """
    is_unassigned = F.col("shard").isNull()
    size = F.col("size")
    row_count, mean_size = df.agg(
        F.count("*"), F.coalesce(F.avg(F.when(is_unassigned, size)), F.lit(0))
    ).first()
    group_hash = F.when(F.col("party").isNull(), F.xxhash64("size", "row")).otherwise(
        F.xxhash64("party")
    )
    sort_key = shard_rooms.rank(
        "row",
        priority=F.pmod(group_hash, 2**_COMMUNITY_BITS),
        priority_bits=_COMMUNITY_BITS,
    )
    assigned_df = df.filter(~is_unassigned)
    for subset_df in (
        df.filter(is_unassigned & (size > mean_size)),
        df.filter(is_unassigned & (size <= mean_size)),
    ):
        quotas = shard_rooms.water_fill(
            shard_rooms.shard_loads(assigned_df, num_shards),
            subset_df.agg(F.sum(size)).first()[0] or 0,
        )
        assigned_df = assigned_df.union(
            workspace.store(
                shard_rooms.distribute_rows(subset_df, sort_key, quotas), row_count
            )
        )
    return assigned_df


def assign_shards(
    df: DataFrame, links_df: DataFrame, num_shards: int, max_rounds: int = MAX_ROUNDS
) -> ShardingResult:
    """Assign each row a ``shard`` and a contiguous ``slot`` within it, both zero-based, overwriting those columns.

    ``df`` needs ``doc_id`` and ``size``. It is read several times, so it should be narrow and materialised.
    ``links_df`` needs ``src`` and ``dst``; links are undirected, and duplicates add weight. Balance takes priority:
    connected documents are split if they exceed a shard's capacity, if no shard can fit them alongside larger groups,
    or if the longest path between them has more than ``max_rounds`` links. A very large group of duplicates fills
    entire shards, unless that would split other groups. Row order within a shard is pseudo-random. The result does not
    depend on input partitioning.

    A null or negative size counts as zero. Links to unknown or null ids are ignored. Linked rows that share an id move
    together if a shard can fit them all, and rows with a null id count as unlinked.
    """
    passthrough_cols = [name for name in df.columns if name not in ("shard", "slot")]
    df = df.select(
        "doc_id",
        F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size"),
        F.struct(*(df[f"`{name}`"] for name in passthrough_cols)).alias("row"),
    )
    row_count, total_bytes = df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    capacity = -(-total_bytes // num_shards)
    src, dst = (
        F.col(endpoint).cast(df.schema["doc_id"].dataType)
        for endpoint in ("src", "dst")
    )
    symmetric_edges = F.array(
        *(F.struct(u.alias("src"), v.alias("dst")) for u, v in ((src, dst), (dst, src)))
    )

    with Workspace() as workspace:
        edges_df = (
            links_df.select(F.inline(symmetric_edges))
            .dropna()
            .groupBy("src", "dst")
            .agg(F.count("*").alias("weight"))
        )
        edges_df = workspace.store(edges_df)
        # In the first round, a document with a single neighbour moves towards one with several.
        endpoints_df = edges_df.groupBy(src.alias("doc_id")).agg(
            (F.count_if(src != dst) > 1).alias("steady")
        )
        nodes_df = workspace.store(
            df.groupBy("doc_id")
            .agg(F.sum("size").alias("size"))
            .join(endpoints_df, "doc_id"),
            row_count,
        )
        edges_df = edges_df.filter(src != dst)
        labels_df, round_stats, converged = propagation.propagate_labels(
            workspace, nodes_df, edges_df, num_shards, capacity, max_rounds
        )

        large_row_unit = F.when(
            F.col("size") * _LARGE_UNITS_PER_SHARD > capacity, F.xxhash64("row")
        )
        linked_df = _with_slices(
            workspace,
            workspace.store(_build_placement_units(labels_df, capacity), row_count),
            capacity,
        )
        members_df = skew.skew_join(df, linked_df, ["doc_id"], "left")
        members_df = workspace.store(
            members_df.withColumn("unit", F.coalesce("unit", large_row_unit)), row_count
        )
        aggs = F.sum("size").alias("size"), *(
            F.max(name).alias(name) for name in ("shard", "anchored", "is_slice")
        )
        units_df = workspace.store(
            members_df.filter(F.col("unit").isNotNull()).groupBy("unit").agg(*aggs),
            row_count,
        )
        unit_shards_df = workspace.store(
            _place_units(units_df, num_shards, capacity), row_count
        )
        assigned_df = workspace.store(
            skew.skew_join(members_df.drop("shard"), unit_shards_df, ["unit"], "left"),
            row_count,
            replacing=members_df,
        )
        sharded_df = checkpoint(
            _assign_remaining_rows(workspace, assigned_df, num_shards).select(
                "row", "shard"
            )
        )
    slots_df = shard_rooms.with_prefix_sum(
        sharded_df, ["shard"], shard_rooms.rank("row", "shard"), F.lit(1)
    )
    return ShardingResult(
        slots_df.select("row.*", "shard", F.col("before").alias("slot")),
        tuple(round_stats),
        converged,
    )


def cut_links(sharded_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the cross-shard links with ``src_shard`` and ``dst_shard``. An id in several shards uses the lowest."""
    links_df = links_df.select(
        *(
            F.col(endpoint).cast(sharded_df.schema["doc_id"].dataType)
            for endpoint in ("src", "dst")
        )
    )
    for endpoint in ("src", "dst"):
        lookup_df = sharded_df.groupBy(F.col("doc_id").alias(endpoint)).agg(
            F.min("shard").alias(f"{endpoint}_shard")
        )
        links_df = skew.skew_join(links_df, lookup_df, [endpoint])
    return links_df.filter(F.col("src_shard") != F.col("dst_shard")).select(
        "src", "dst", "src_shard", "dst_shard"
    )
