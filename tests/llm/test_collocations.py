"""Tests for phrase counts, paths and collocation scores against brute-force n-gram counting."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbline.llm import collocations, queries, queries_sql, skew, walks
from curbline.session import session_settings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    write_data_folder,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_matches_sql

PASSAGE = " ".join(f"word{i}" for i in range(45))


def make_corpus_df(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.string())
        for i, name in enumerate(["lang", "text"])
    }
    return with_clashing_columns(spark, columns).withColumns(
        dict.fromkeys(["phrase", "seed", "walk", "n"], F.lit(1))
    )


def generate_random_texts(seed, num_texts):
    """Generate random ``(lang, text)`` rows from a small vocabulary with varied separators.

    ``PASSAGE`` and "New York" always appear as complete phrases.
    """
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "a",
        "É",
        "é",
        "b\xa0c",
        "\x00",
        "漢",
        "😀",
        "～",
        "New York",
        "longer-than-1-sixteen-bytes",
    ]
    separators = [" "] * 24 + ["\t", "  \t", *".,;:!?\n\x0b\x0c\r"]

    def sample_word():
        return rng.choices(
            [rng.choice(words), PASSAGE, f"longer-than-{rng.random()}-sixteen-bytes"],
            [90, 2, 8],
        )[0]

    def generate_text():
        return "".join(
            sample_word() + rng.choice(separators) for _ in range(rng.randrange(60))
        ) + rng.choice(["", "a"])

    return [
        (rng.choice(["en", "en", "EN", None, "und"]), generate_text())
        for _ in range(num_texts)
    ]


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            spans = (
                (start, start + n)
                for n in range(1, max_words + 1)
                for start in range(len(words))
            )
            counts.update(
                (lang or "und", *words[start:end])
                for start, end in spans
                if end <= len(words)
            )
    return counts


def reference_collocation_scores(counts, min_count):
    totals = Counter()
    frequent = {key: count for key, count in counts.items() if count >= min_count}
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    subsumed = {
        ((lang, *words[start:end]), count)
        for (lang, *words), count in frequent.items()
        for start in range(len(words))
        for end in range(start + 1, len(words) + (start > 0))
    }
    for (lang, *words), count in frequent.items() - subsumed:
        split_counts = [
            (split, counts[lang, *words[:split]], counts[lang, *words[split:]])
            for split in range(1, len(words))
        ]
        if split_scores := [
            (1000 * count * totals[lang] // (left * right), split, left, right)
            for split, left, right in split_counts
        ]:
            yield lang, " ".join(words), count, totals[lang], *min(split_scores)


@pytest.mark.parametrize(
    "min_count, max_words, sieve_bits",
    [(4, 5, 30), (4, 5, 0), (1, 3, 30), (300, 2, 30)],
)
def test_graph_matches_brute_force_with_and_without_pruning(
    spark, min_count, max_words, sieve_bits
):
    rows = (
        generate_random_texts(min_count, 400)
        + [("odd", text) for _, text in EDGE_CASE_ROWS]
        + [("loop", "ha " * 50 + "x y " * 9)]
    )
    counts = reference_ngram_counts(rows, max_words)
    graph = collocations.build_graph(
        make_corpus_df(spark, rows), min_count, max_words, sieve_bits
    )
    nodes = (
        (key[0], " ".join(key[1:]), count)
        for key, count in counts.items()
        if len(key) <= max_words
    )
    assert collect_multiset(graph.nodes, "lang", "phrase", "count") == Counter(
        node for node in nodes if node[2] >= min_count
    )
    assert (
        collect_multiset(graph.scored().drop("passage_words"))
        == Counter(reference_collocation_scores(counts, min_count))
        != {}
    )


def test_unary_paths_are_compacted_until_branch_or_segment_end(spark):
    rows = (
        [("en", PASSAGE)] * 3
        + [("en", f"p q r s t u v {end}") for end in "xxyy"]
        + [("de", PASSAGE)] * 2
    )
    rows += [("de", "word10 word11 word12 word13")]
    graph = collocations.build_graph(make_corpus_df(spark, rows), min_count=2)
    words = PASSAGE.split()
    assert set(collect_multiset(graph.paths).elements()) == {
        ("en", PASSAGE, 3),
        ("en", "p q r s t u v", 4),
        ("en", "s t u v x", 2),
        ("en", "s t u v y", 2),
        ("de", " ".join(words[:14]), 2),
        ("de", " ".join(words[10:]), 2),
    }
    assert collect_multiset(
        graph.phrases().filter("lang = 'en' AND count = 3"), "passage_words"
    ) == {(45,): 41}


def test_pruning_splits_rare_bigrams_and_preserves_word_count(spark):
    rows = [("en", f"{generate_prose(seed)} of course") for seed in range(200)]
    pruned, unpruned = (
        walks.extract_walks(make_corpus_df(spark, rows), 100, bits).collect()
        for bits in (30, 0)
    )
    word_counts = [
        sum(len(row.walk.split(" ")) * row["count"] for row in walk_rows)
        for walk_rows in (pruned, unpruned)
    ]
    assert word_counts == [200 * 122] * 2 and len(pruned) < len(unpruned) / 20


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**13 + 7
    total = 9 * 10**15 + 1
    left = 3 * 10**13 + 1
    right = 10**14 + 3
    literals = (F.lit(value) for value in (count, total, left, right))
    assert spark.range(1).select(collocations.score(*literals)).first()[
        0
    ] == 1000 * count * total // (left * right)


def test_ranking_is_correct_with_multi_stage_salting(spark):
    df = spark.range(3000).select(
        (F.col("id") % 10 == 0).alias("key"), (-F.col("id")).alias("value")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "130"}):
        ranked = collect_multiset(skew.smallest_per_key(df, "key", "value", 2))
    assert set(ranked.elements()) == {
        (True, 1, -2990),
        (True, 2, -2980),
        (False, 1, -2999),
        (False, 2, -2998),
    }


@pytest.mark.parametrize(
    "rows, least",
    [
        (
            generate_random_texts(0, 3000)
            + [("long", " ".join(f"w{i}" for i in range(2100)))] * 100,
            2100,
        ),
        ([(None, None), ("en", ""), ("en", " .")], 0),
        ([], 0),
    ],
    ids=["ties", "wordless", "empty"],
)
def test_query_matches_reference_sql(spark, tmp_path, rows, least):
    data_dir = write_data_folder(tmp_path, documents=make_corpus_df(spark, rows))
    result_df = queries.strongest_collocations(spark, data_dir)
    assert (
        assert_matches_sql(result_df, data_dir, queries_sql.STRONGEST_COLLOCATIONS)
        >= least
    )


def test_query_matches_reference_sql_on_sample_data(spark, sample_dir):
    result_df = queries.strongest_collocations(spark, sample_dir)
    assert assert_matches_sql(result_df, sample_dir, queries_sql.STRONGEST_COLLOCATIONS)
