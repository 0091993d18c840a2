"""Tests for license span detection. The notices in these texts are synthetic test data and grant no license."""

import re
from collections import Counter

import pytest

from curbline.llm import licenses, queries
from curbline.llm.licenses import Template
from curbline.sources.tables import read_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents,
    get_executed_plan,
    generate_prose,
)

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
LICENSE_TEXT = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"


def reference_summary(doc_id, text):
    words = [
        word.decode()
        for word in re.findall(licenses.WORD.encode(), (text or "").encode().lower())
    ]
    phrases = {phrase.label: phrase.text.split() for phrase in licenses.BASE_PHRASES}
    matches = [
        (i, label)
        for i in range(len(words))
        for label, p in phrases.items()
        if words[i : i + len(p)] == p
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrases_match_reference_on_edge_cases(spark):
    texts = [
        "CC-BY",
        "cc cc by by cc\nby_cc.by",
        "cc",
        "acc by, cc byé, general public, public license",
        "all rights rights reserved",
        f"{generate_prose(1, 9000)} ALL Rights -- reserved; General\tPublic License",
        "all rights reserved " * 3000,
    ]
    rows = (
        EDGE_CASE_ROWS + list(enumerate(texts, 100)) + [(100, "CC-BY"), (None, "cc by")]
    )
    expected = Counter(reference_summary(*row) for row in set(rows))
    assert (
        collect_multiset(licenses.scan(make_documents(spark, rows)), *BASE_COLUMNS)
        == expected
    )


def test_empty_table(no_docs):
    assert licenses.scan(no_docs).isEmpty() and licenses.find_spans(no_docs).isEmpty()


def test_nearby_alignment_diagonals_merge_and_spans_are_verified(spark):
    words = LICENSE_TEXT.split()
    texts = {
        1: f"x y {LICENSE_TEXT} z {LICENSE_TEXT}",
        2: " ".join([*words[:6], "an", "insertion", *words[6:]]),
        3: " ".join(words[:6] + words[8:]),
        4: " ".join([*words[:8], *["far"] * 9, *words[8:]]),
        5: " ".join(words[8:] + words[:8]),
        6: " ".join(words[:11]),
    }
    spans_df = licenses.find_spans(
        make_documents(spark, list(texts.items())),
        [Template("grant", LICENSE_TEXT, 0.75)],
    )
    expected = [(1, 2, 18, 1.0), (1, 19, 35, 1.0), (2, 0, 18, 1.0), (3, 0, 14, 14 / 16)]
    assert (
        sorted(collect_multiset(spans_df, "doc_id", "start", "end", "coverage"))
        == expected
    )


def test_template_labels_are_merged_with_base_labels(spark):
    notice = "Permission is hereby granted, free of charge, to anyone obtaining a copy of this software and associated "
    notice += "documentation files, to deal in the Software without restriction."
    result_df = licenses.scan(
        make_documents(
            spark, [(1, f"All rights reserved. {notice}"), (2, notice), (3, "none")]
        )
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [(row.base_labels, row.labels) for row in rows] == [
        ("reserved", "mit,reserved"),
        ("", "mit"),
        ("", ""),
    ]
    assert rows[0].score == 1 and 0.7 < rows[1].score < 1 and rows[2].score == 0


def test_rejects_template_without_words(no_docs):
    with pytest.raises(ValueError, match="no words"):
        licenses.scan(no_docs, [Template("blank", "--")])


def test_query_matches_reference_in_single_scan_without_python_udfs(spark, sample_dir):
    result_df = queries.license_summary(spark, sample_dir)
    plan = get_executed_plan(result_df)
    assert plan.count("FileScan") == 1 and not any(
        name in plan for name in ("Python", "Arrow", "NestedLoop")
    )
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert collect_multiset(result_df, *BASE_COLUMNS) == Counter(
        reference_summary(*row) for row in docs
    )
