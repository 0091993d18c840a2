"""Collocation extraction using a weighted de Bruijn graph per language.

Only the longest n-grams are counted in the texts. Each is an edge between two overlapping nodes: its (n-1)-word prefix
and suffix. Every occurrence of a node either continues along an edge or ends a text segment, so its count is its
outgoing weight plus the number of segments ending there. The nodes are the edges of the next graph, down to unigrams.

A node whose entire count passes through one edge is only a fragment of that edge. When this holds on both sides, the
two edges are compacted into one path, so a passage of any length takes a single row.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.llm import skew, walks
from curbline.llm.runtime import Workspace, checkpoint

MAX_WORDS = 5
MIN_COUNT = 100
SCORE_SCALE = 1000

_EXACT_DECIMAL = "decimal(38, 0)"


def _source_node(n_words: int) -> Column:
    """Return the source node of an edge of ``n_words`` words: all but its last word."""
    return F.substring_index("phrase", " ", n_words - 1)


def _target_node(n_words: int) -> Column:
    """Return the target node of an edge of ``n_words`` words: all but its first word."""
    return F.substring_index("phrase", " ", 1 - n_words)


def _ngrams(words_col: str, n: int) -> Column:
    """Return the n-grams of an array of words as space-separated phrases."""
    starts = F.when(
        F.size(words_col) >= n, F.sequence(F.lit(1), F.size(words_col) - n + 1)
    ).otherwise(F.array())
    return F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words_col, start, n))
    )


def _count_edges_and_ends(walk_counts: DataFrame, max_words: int) -> DataFrame:
    """Count each edge of ``max_words`` words and each walk's final node (or the whole walk, if shorter)."""
    tokenized = walk_counts.withColumn("words", F.split("walk", " "))
    end_node = F.substring_index("walk", " ", 1 - max_words)
    phrases = tokenized.select(
        "lang",
        F.explode(F.array_append(_ngrams("words", max_words), end_node)).alias(
            "phrase"
        ),
        "count",
    )
    n_spaces = F.octet_length("phrase") - F.octet_length(
        F.replace("phrase", F.lit(" "))
    )
    return (
        phrases.groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .withColumn("n_words", n_spaces + 1)
    )


def _build_nodes(
    edges: DataFrame, ends: DataFrame, edge_words: int, min_count: int
) -> DataFrame:
    """Compute each node's ``count``, how often it ``ends`` a segment, and its maximum in- and out-edge weights.

    A segment that ends in an edge also ends in that edge's target. An edge below ``min_count`` cannot account for
    a frequent node's entire count, so its weight need not be propagated to its target.
    """
    weight = F.col("count")
    end_count = F.col("ends")
    zero = F.lit(0).cast("long")

    def build_contribution(phrase: Column, *metrics: Column) -> Column:
        names = "phrase", "count", "ends", "heaviest_in", "heaviest_out"
        return F.struct(
            *(value.alias(name) for name, value in zip(names, (phrase, *metrics)))
        )

    source_contribution = build_contribution(
        _source_node(edge_words), weight, zero, zero, weight
    )
    target_contribution = build_contribution(
        _target_node(edge_words), end_count, end_count, weight, zero
    )
    contributions = (
        edges.select("lang", source_contribution.alias("share"))
        .union(
            edges.filter((end_count > 0) | (weight >= min_count)).select(
                "lang", target_contribution
            )
        )
        .union(
            ends.select(
                "lang", build_contribution(F.col("phrase"), weight, weight, zero, zero)
            )
        )
    )
    return (
        contributions.select("lang", "share.*")
        .groupBy("lang", "phrase")
        .agg(
            *(F.sum(name).alias(name) for name in ("count", "ends")),
            *(F.max(name).alias(name) for name in ("heaviest_in", "heaviest_out")),
        )
    )


def _compact_paths(
    workspace: Workspace, edges: DataFrame, nodes: DataFrame, edge_words: int
) -> DataFrame:
    """Merge edges that share a unary node into paths, by pointer jumping towards each path's first edge.

    No segment starts or ends at a unary node, so paths are acyclic and never longer than a segment.
    """
    is_unary = F.least("heaviest_in", "heaviest_out") == F.col("count")
    unary_nodes = nodes.filter(is_unary).select("lang", F.col("phrase").alias("node"))
    in_edges = edges.select(
        "lang", _target_node(edge_words).alias("node"), F.col("phrase").alias("head")
    )
    in_edges = workspace.store(skew.skew_join(in_edges, unary_nodes, ["lang", "node"]))
    out_edges = edges.select(
        "lang", _source_node(edge_words).alias("node"), "phrase", "count"
    )
    is_first = F.col("head").isNull()
    ranked = skew.skew_join(out_edges, in_edges, ["lang", "node"], "left").select(
        "lang",
        "phrase",
        "count",
        F.coalesce("head", "phrase").alias("head"),
        (~is_first).cast("long").alias("distance"),
        is_first.alias("arrived"),
    )
    n_edges = edges.count()
    ranked = workspace.store(ranked, n_edges)
    while not ranked.filter(~F.col("arrived")).isEmpty():
        hop = F.struct("head", "distance", "arrived").alias("hop")
        pointers = ranked.select("lang", F.col("phrase").alias("head"), hop)
        updated = (
            ranked.filter(~F.col("arrived"))
            .join(pointers, ["lang", "head"])
            .select(
                "lang",
                "phrase",
                "count",
                "hop.head",
                F.col("distance") + F.col("hop.distance"),
                "hop.arrived",
            )
        )
        ranked = workspace.store(
            ranked.filter("arrived").union(updated), n_edges, replacing=ranked
        )
    new_words = F.when(F.col("distance") == 0, F.col("phrase")).otherwise(
        F.substring_index("phrase", " ", -1)
    )
    passage = F.concat_ws(
        " ",
        F.sort_array(F.collect_list(F.struct("distance", new_words.alias("added"))))[
            "added"
        ],
    )
    return (
        ranked.groupBy("lang", "head")
        .agg(passage.alias("passage"), F.max("count").alias("count"))
        .drop("head")
    )


def score(
    count: Column, total: Column, left_count: Column, right_count: Column
) -> Column:
    """Return a phrase's lift (observed / expected count) times 1000, rounded down. Products are exact to 38 digits."""
    observed = count.cast(_EXACT_DECIMAL) * total * SCORE_SCALE
    expected = left_count.cast(_EXACT_DECIMAL) * right_count
    return F.call_function("div", observed, expected)


@dataclass(frozen=True)
class PhraseGraph:
    """The subgraph of frequent phrases.

    ``paths`` holds the compacted edges: ``lang``, a ``passage`` of ``max_words`` or more words, and its ``count``.
    ``nodes`` holds the shorter phrases: ``lang``, ``phrase``, ``n_words``, ``count``, and a ``fragment`` flag for those
    that only occur within one longer phrase. ``totals`` holds the total word count ``n`` per ``lang``.
    """

    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame
    max_words: int

    def phrases(self) -> DataFrame:
        """Return each multi-word ``phrase`` that is not a fragment, with its path length in ``passage_words``."""
        short_phrases = self.nodes.filter((F.col("n_words") > 1) & ~F.col("fragment"))
        paths = self.paths.withColumn("words", F.split("passage", " ")).withColumn(
            "passage_words", F.size("words")
        )
        edge = F.explode(_ngrams("words", self.max_words)).alias("phrase")
        longest_phrases = paths.select("lang", edge, "count", "passage_words")
        return longest_phrases.union(
            short_phrases.select("lang", "phrase", "count", "n_words")
        )

    def scored(self) -> DataFrame:
        """Return :meth:`phrases` with the :func:`score` and ``left`` and ``right`` counts of the lowest-scoring split.

        Ties are broken by the earliest split point.
        """
        words = F.split("phrase", " ")
        keys = ["lang", "phrase", "count", "passage_words"]
        splits = self.phrases().withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
        )
        sides = F.slice(words, 1, F.col("cut")), F.slice(
            words, F.col("cut") + 1, self.max_words
        )
        subphrases = F.array(*(F.concat_ws(" ", side) for side in sides))
        parts = splits.select("*", F.posexplode(subphrases).alias("side", "part"))
        counts = self.nodes.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias("part_count")
        )
        part_counts = skew.skew_join(
            parts, skew.skew_join(counts, self.totals, ["lang"]), ["lang", "part"]
        )
        left, right = (
            F.max(F.when(F.col("side") == side, F.col("part_count")))
            for side in range(2)
        )
        split_counts = part_counts.groupBy(*keys, "n", "cut").agg(
            left.alias("left"), right.alias("right")
        )
        split_scores = split_counts.withColumn(
            "score", score(*map(F.col, ("count", "n", "left", "right")))
        )
        min_scores = split_scores.groupBy(*keys, "n").agg(
            F.min(F.struct("score", "cut", "left", "right")).alias("weakest")
        )
        return min_scores.select(*keys, "n", "weakest.*")

    def strongest(self, limit: int) -> DataFrame:
        """Return the top ``limit`` :meth:`scored` rows per language, with a ``rank`` by score, count, then bytes."""
        scored = self.scored()
        sort_key = F.struct(
            -F.col("score"),
            -F.col("count"),
            "phrase",
            F.struct(*scored.columns).alias("row"),
        )
        ranked = skew.smallest_per_key(
            scored.select("lang", sort_key.alias("order")), "lang", "order", limit
        )
        return ranked.select("order.row.*", F.col("rank").cast("long"))


def build_graph(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    max_filter_bits: int = walks.MAX_FILTER_BITS,
) -> PhraseGraph:
    """Compute exact counts of all phrases of up to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Phrases never span the text segments defined by :func:`walks.extract_walks`, and overlapping occurrences count. A
    null language becomes ``und``, null and empty texts have no words, and duplicate rows are each counted. A language
    with no frequent phrases has only its total. A task needs about 30 times a text's size in memory.
    ``max_filter_bits`` affects performance only.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase needs at least two words and one occurrence")
    is_frequent = (F.col("count") >= min_count) & (F.col("phrase") != walks.RARE_WORD)
    with Workspace() as workspace:
        counts = workspace.store(
            _count_edges_and_ends(
                walks.extract_walks(docs, min_count, max_filter_bits), max_words
            )
        )
        edges = counts.filter(F.col("n_words") == max_words).withColumn(
            "ends", F.lit(0).cast("long")
        )
        level, levels = edges, []
        for n_words in range(max_words - 1, 0, -1):
            nodes = _build_nodes(
                level,
                counts.filter(F.col("n_words") == n_words),
                n_words + 1,
                min_count,
            )
            level = workspace.store(nodes, replacing=level if levels else None)
            levels.append(
                workspace.store(
                    level.filter(is_frequent).withColumn("n_words", F.lit(n_words))
                )
            )
        totals = checkpoint(level.groupBy("lang").agg(F.sum("count").alias("n")))
        paths = checkpoint(
            _compact_paths(
                workspace,
                workspace.store(edges.filter(is_frequent), replacing=counts),
                levels[0],
                max_words,
            )
        )
        is_fragment = F.greatest("heaviest_in", "heaviest_out") == F.col("count")
        nodes = reduce(DataFrame.union, levels).select(
            "lang", "phrase", "n_words", "count", is_fragment.alias("fragment")
        )
        return PhraseGraph(paths, checkpoint(nodes), totals, max_words)
