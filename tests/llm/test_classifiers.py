"""Tests for the quality rule ensemble and toxicity classifier chain. The low-quality and toxic texts are synthetic."""

import math
import os
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbline.llm import learning, quality, queries, toxicity
from curbline.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    get_executed_plan,
    generate_prose,
)

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: "\n".join([text[:60]] * 12),
    lambda text: " ".join(text.split()[:2] * 50),
)
TOXIC_WORDS = {
    "rude": ("grumblefink", "snarlwort"),
    "menacing": ("smashwick", "crushvane"),
}


def labels(spark, rows, *label_cols):
    return spark.createDataFrame(
        rows, ", ".join(["doc_id long", *(f"{name} int" for name in label_cols)])
    )


@pytest.fixture(scope="module")
def rules(spark):
    rows = [
        (
            i,
            (
                generate_prose(i, 30 + i)
                if i % 3
                else TEXT_CORRUPTIONS[i % 4](generate_prose(i, 30 + i))
            ),
        )
        for i in range(240)
    ]
    label_rows = [(i, int(i % 3 > 0)) for i in range(240)] + [
        (None, 1),
        (5, None),
        (1, 1),
        (9999, 0),
    ]
    return quality.fit(
        make_documents(spark, rows + EDGE_CASE_ROWS[10:]),
        labels(spark, label_rows, "quality"),
    )


def make_toxic_text(seed, category):
    rng = random.Random(seed)
    words = generate_prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS[category]))
    return " ".join(words)


@pytest.fixture(scope="module")
def chain(spark):
    doc_categories = [
        ("rude", "menacing", None, None, None, None)[i % 6] for i in range(300)
    ]
    rows = [
        (i, make_toxic_text(i, category) if category else generate_prose(i))
        for i, category in enumerate(doc_categories)
    ]
    label_rows = [
        (i, int(c == "rude"), int(c == "menacing"), int(c is not None))
        for i, c in enumerate(doc_categories)
    ]
    categories = ["rude", "menacing", "toxic"]
    return toxicity.fit(
        make_documents(spark, rows),
        labels(spark, [*label_rows, (7, None, 0, 1)], *categories),
        categories,
    )


def test_statistics_match_hand_computed_values(spark):
    docs_df = make_documents(spark, [(1, "AB ab ab 12#.\nAB ab ab 12#."), (2, None)])
    text_stats, null_stats = (
        row[0].asDict()
        for row in docs_df.orderBy("doc_id").select(quality.statistics()).collect()
    )
    assert set(null_stats.values()) == {0}
    assert text_stats == pytest.approx(
        {
            "words": 8,
            "word_length": 2.5,
            "words_per_line": 4,
            "capital_share": 0.2,
            "digit_share": 0.2,
            "symbol_share": 0.1,
            "stops_per_word": 0.25,
            "short_word_share": 0.75,
            "distinct_word_share": 3 / 8,
            "top_word_share": 0.5,
            "doubled_word_share": 0.25,
            "repeated_trigram_share": 2 / 6,
            "repeated_line_share": 0.5,
        }
    )


def test_small_rule_ensemble_filters_unseen_low_quality_text(spark, rules):
    rows = [
        (
            i,
            (
                generate_prose(i, 100)
                if i % 2
                else TEXT_CORRUPTIONS[i // 2 % 4](generate_prose(i, 100))
            ),
        )
        for i in range(1000, 1080)
    ]
    assert collect_multiset(rules.keep_good(make_documents(spark, rows)), "doc_id") == {
        (i,): 1 for i in range(1001, 1080, 2)
    }
    assert 0 < len(rules.rules) < 40 and " if " in str(rules.rules[0])


def test_compiled_rule_requires_all_conditions(spark):
    rule = quality.Rule((("words", True, 2.0), ("digit_share", False, 0.0)), 3.0)
    scored_df = quality.RuleEnsemble(-1.0, (rule,)).score(
        make_documents(spark, [(1, "a b c"), (2, "a b"), (3, "a b 3")])
    )
    expected = learning.sigmoid(np.array([2.0, -1.0, -1.0]))
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def reference_statistics(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    trigrams = list(zip(words, words[1:], words[2:]))
    total_word_bytes = sum(map(len, words))

    def count_chars(characters):
        return sum(data.count(character.encode()) for character in characters)

    ratios = {
        "words": (len(words), 1),
        "word_length": (total_word_bytes, len(words)),
        "words_per_line": (len(words), len(lines)),
        "capital_share": (count_chars(string.ascii_uppercase), total_word_bytes),
        "digit_share": (count_chars(string.digits), total_word_bytes),
        "symbol_share": (
            count_chars(set(string.punctuation) - set(".,?'\"-():;")),
            total_word_bytes,
        ),
        "stops_per_word": (count_chars(".?"), len(words)),
        "short_word_share": (sum(len(word) <= 3 for word in words), len(words)),
        "distinct_word_share": (len(set(words)), len(words)),
        "top_word_share": (max(Counter(words).values(), default=0), len(words)),
        "doubled_word_share": (
            sum(a == b for a, b in zip(words, words[1:])),
            len(words),
        ),
        "repeated_trigram_share": (len(trigrams) - len(set(trigrams)), len(trigrams)),
        "repeated_line_share": (len(lines) - len(set(lines)), len(lines)),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in ratios.items()
    }


def test_compiled_rule_scores_match_python_reference(spark, rules):
    rows = (
        EDGE_CASE_ROWS
        + [(i, TEXT_CORRUPTIONS[i % 4](generate_prose(i, i))) for i in range(20, 60)]
        + [(99, generate_prose(99, 400_000))]
    )
    for row in (
        rules.score(make_documents(spark, rows))
        .withColumn("measured", quality.statistics())
        .collect()
    ):
        stats = reference_statistics(row.text)
        matched_rules = (
            rule
            for rule in rules.rules
            if all(
                (stats[name] > threshold) == above
                for name, above, threshold in rule.conditions
            )
        )
        margin = rules.intercept + sum(rule.weight for rule in matched_rules)
        assert row.measured.asDict() == pytest.approx(stats, abs=1e-5)
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_lasso_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2000, 6))
    targets = (rng.random(2000) < learning.sigmoid(2 * features[:, 0] - 1)).astype(
        float
    )
    intercept, weights = learning.fit_logistic(
        features, targets, np.ones(2000), lasso=50
    )
    assert (
        not weights[1:].any()
        and weights[0] == pytest.approx(1.7, abs=0.3)
        and -1.2 < intercept < -0.7
    )


def test_each_chain_model_detects_its_category_and_feeds_later_models(spark, chain):
    rows = [
        (1, make_toxic_text(901, "rude").upper()),
        (2, make_toxic_text(902, "menacing")),
        (3, generate_prose(903, 5000)),
    ]
    rows.append(
        (
            4,
            generate_prose(904, 2000)
            + " "
            + " ".join(f"{word}s" for word in TOXIC_WORDS["rude"] * 10),
        )
    )
    scored_rows = chain.score(make_documents(spark, rows)).orderBy("doc_id").collect()
    assert [[p > 0.5 for p in row.toxicity] for row in scored_rows] == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
        [1, 0, 1],
    ]
    assert [len(model.weights) - len(model.features) for model in chain.links] == [
        0,
        1,
        2,
    ]
    assert (chain.links[-1].weights[-2:] > 0).all()


def test_later_chain_models_train_on_out_of_fold_predictions(spark, monkeypatch):
    calls, original_fit = [], toxicity._fit_link

    def spy_fit(texts, prior_predictions, targets, train_mask, *args):
        calls.append((prior_predictions.shape[1], train_mask))
        return original_fit(texts, prior_predictions, targets, train_mask, *args)

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit)
    docs_df = make_documents(
        spark, [(i, make_toxic_text(i, "rude")) for i in range(30)]
    )
    toxicity.fit(
        docs_df,
        labels(spark, [(i, i % 2) for i in range(30)], "toxic"),
        seed_words={"rude": TOXIC_WORDS["rude"]},
    )
    fold_masks = [
        train_mask
        for num_prior_models, train_mask in calls
        if num_prior_models == 0 and not train_mask.all()
    ]
    assert (
        len(fold_masks) == 3
        and (np.sum(fold_masks, axis=0) == 2).all()
        and calls[-1][0] == 1
    )


def reference_toxicity(chain, text):
    words = [
        word.decode().lower()
        for word in re.findall(rb"[A-Za-z0-9\x80-\xff]+", (text or "").encode())
    ]
    terms = (
        (word[: length or None], length)
        for word in words
        for length in (0, 4, 5, 7)
        if len(word) > length
    )
    counts = Counter(
        zlib.crc32(term.encode(), length) % 2**toxicity.FEATURE_BITS
        for term, length in terms
    )
    probabilities = []
    for model in chain.links:
        inputs = [
            math.sqrt(counts[feature]) / (1 + len(words) / 250) ** 0.25
            for feature in model.features
        ]
        margin = model.intercept + sum(
            weight * value
            for weight, value in zip(model.weights, inputs + probabilities)
        )
        probabilities.append(0.5 + 0.5 * math.tanh(margin / 2))
    return probabilities


def test_chain_scores_match_python_reference(spark, chain):
    rows = EDGE_CASE_ROWS + [
        (i, make_toxic_text(i, category).title())
        for i, category in enumerate([*TOXIC_WORDS] * 5, 500)
    ]
    for row in chain.score(make_documents(spark, rows)).collect():
        assert list(row.toxicity) == pytest.approx(reference_toxicity(chain, row.text))


def test_term_frequency_is_not_capped(spark):
    model = toxicity.CategoryModel(
        np.array([zlib.crc32(b"grr") % 2**toxicity.FEATURE_BITS]), np.array([0.01]), 0.0
    )
    counts = np.array([511, 512, 2000, 1_000_000])
    docs_df = make_documents(
        spark, [(count, "grr " * count) for count in counts.tolist()]
    )
    scored_df = (
        toxicity.ClassifierChain(("toxic",), (model,))
        .score(docs_df)
        .orderBy("doc_id")
        .select("toxicity.toxic")
    )
    expected = learning.sigmoid(0.01 * np.sqrt(counts) / (1 + counts / 250) ** 0.25)
    assert [row.toxic for row in scored_df.collect()] == pytest.approx(expected)


def test_chain_outperforms_independent_model_on_dependent_category(spark):
    rng, rows, label_rows = random.Random(0), [], []
    vocabularies = [
        ["".join(rng.choices("cqvwxyz", k=7)) for _ in range(40)] for _ in TOXIC_WORDS
    ]
    for i in range(3000):
        category_flags = [rng.random() < 0.3 for _ in TOXIC_WORDS]
        toxic_words = (
            rng.choice(words)
            for words, flag in zip(vocabularies, category_flags)
            for _ in range(flag * rng.randint(1, 4))
        )
        rows.append((i, " ".join([generate_prose(i, 20), *toxic_words])))
        label_rows.append((i, *map(int, category_flags), int(all(category_flags))))
    docs_df = make_documents(spark, rows)
    labels_df = labels(spark, label_rows[:2000], *TOXIC_WORDS, "severe")

    def count_errors(*categories):
        clean_ids = collect_multiset(
            toxicity.fit(docs_df, labels_df, categories).keep_clean(docs_df), "doc_id"
        )
        return sum(severe == clean_ids[(i,)] for i, *_, severe in label_rows[2000:])

    assert count_errors(*TOXIC_WORDS, "severe") <= 3 and count_errors("severe") >= 30


def test_category_without_examples_is_skipped(spark):
    docs_df = make_documents(
        spark,
        [
            (i, make_toxic_text(i, "rude") if i % 2 else generate_prose(i))
            for i in range(60)
        ],
    )
    fitted_chain = toxicity.fit(
        docs_df,
        labels(spark, [(i, i % 2) for i in range(60)], "toxic"),
        seed_words=TOXIC_WORDS,
    )
    assert fitted_chain.unlearnt == ("menacing",) and fitted_chain.score(
        docs_df
    ).select("toxicity.*").columns == ["rude", "toxic"]


def test_edge_case_rows_are_scored_and_filters_preserve_columns(
    rules, chain, odd_docs, no_docs
):
    scored_dfs = rules.score(odd_docs), chain.score(odd_docs).withColumn(
        "score", F.col("toxicity.toxic")
    )
    for scored_df in scored_dfs:
        assert collect_multiset(scored_df, "doc_id", "text") == collect_multiset(
            odd_docs, "doc_id", "text"
        )
        score_by_text = dict(collect_multiset(scored_df, "text", "score").keys())
        assert (
            all(0 <= score <= 1 for score in score_by_text.values())
            and score_by_text[None] == score_by_text[""]
        )
    assert collect_multiset(chain.keep_clean(odd_docs)) == collect_multiset(odd_docs)
    assert collect_multiset(rules.keep_good(odd_docs)) <= collect_multiset(odd_docs)
    assert rules.score(no_docs).isEmpty() and chain.keep_clean(no_docs).isEmpty()


def test_filters_evaluate_each_text_once_without_shuffle(
    spark, rules, chain, sample_dir
):
    docs_df = read_table(spark, sample_dir, "documents")
    for plan in (
        get_executed_plan(rules.keep_good(docs_df)),
        get_executed_plan(chain.keep_clean(docs_df)),
    ):
        assert plan.count("apply(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "marks, kept", [([], True), ([(1, 1), (5, 1)], True), ([(1, 0), (5, 0)], False)]
)
def test_fit_handles_missing_classes(spark, odd_docs, marks, kept):
    assert quality.fit(odd_docs, labels(spark, marks, "quality")).keep_good(
        odd_docs
    ).count() == kept * len(EDGE_CASE_ROWS)
    toxic_labels_df = labels(
        spark, [(doc_id, 1 - is_good) for doc_id, is_good in marks], "toxic"
    )
    assert toxicity.fit(odd_docs, toxic_labels_df).keep_clean(
        odd_docs
    ).count() == kept * len(EDGE_CASE_ROWS)


def test_sample_size_is_bounded(spark, odd_docs):
    labels_df = labels(spark, [(i, 1) for i in range(13)], "quality")
    assert (
        learning.labelled_sample(
            odd_docs, labels_df, ["quality"], {"id": F.col("doc_id")}, 4
        ).num_rows
        <= 4
    )
    df, id_hash = spark.range(5000), F.xxhash64("id")
    assert learning.sample_by_hash(df, id_hash, 20).collect() == df.orderBy(
        id_hash
    ).take(20)


@pytest.mark.parametrize(
    "query, label, accuracy",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, accuracy):
    eval_df = (
        query(spark, sample_dir)
        .where("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    assert (
        eval_df.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
        >= accuracy
    )


def test_held_out_toxicity_recall_false_positive_rate_and_category_coverage(
    spark, sample_dir
):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    eval_pdf = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    positive_rates = eval_pdf.groupby("toxic").predicted.mean()
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.005
    assert (eval_pdf.filter(like="p_").max() > 0.5).tolist() == [True, True]
