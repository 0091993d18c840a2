"""Licence notice detection by diagonal voting, using only DataFrame operations.

Each word k-gram of a text is hashed and joined to the template k-grams. A match votes for its diagonal: the offset
between its positions in the text and in the template. Edits shift the diagonal slightly, so nearby diagonals are merged
into a span, which is then verified. Only votes are shuffled, never the document text.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
MAX_TEMPLATE_WORDS = 1_000_000


@dataclass(frozen=True)
class Template:
    """A labelled licence text. A match must contain ``min_coverage`` of its words in order; 1 means verbatim."""

    label: str
    text: str
    min_coverage: float = 1.0
    base: bool = False


BASE_PHRASES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
)

# Names of common public licences, and the opening words of their standard notices.
NOTICES = (
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("mit", "MIT License"),
    Template("mpl", "Mozilla Public License"),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
        "with the License.",
        0.7,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        0.7,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.7,
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.7,
    ),
)

_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _template_grams(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Return all template k-grams and the distinct values of k. Templates under ``GRAM_WORDS`` words yield one gram."""
    grams = []
    for template_id, template in enumerate(templates):
        words = re.findall(WORD, template.text.translate(_LOWER_CASE))
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        k = min(len(words), GRAM_WORDS)
        metadata = asdict(template) | {
            "text": None,
            "number": template_id,
            "length": len(words),
            "k": k,
        }
        grams += [
            {"template": metadata, "place": i, "words": words[i : i + k]}
            for i in range(len(words) - k + 1)
        ]
    if not 0 < len(grams) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates are broadcast, and must have from 1 to {MAX_TEMPLATE_WORDS} words in all"
        )
    template_type = "struct<number: int, label: string, base: boolean, min_coverage: double, length: int, k: int>"
    schema = (
        f"array<struct<template: {template_type}, place: int, words: array<string>>>"
    )
    grams_df = spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(grams)), schema))
    )
    return grams_df.withColumn("hash", F.xxhash64("words")), sorted(
        {gram["template"]["k"] for gram in grams}
    )


def _match_grams(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Join document and template k-grams on their hash, then compare the words to rule out collisions.

    The first position of each document is always kept, even if it has no match.
    """
    grams_df, gram_sizes = _template_grams(docs.sparkSession, templates)
    lowered = F.translate(
        F.coalesce(F.col("text"), F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    words_df = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(lowered, F.lit(WORD), 0).alias("words"),
    ).withColumn("n_words", F.size("words").cast("long"))
    word_cols = [f"word{shift}" for shift in range(max(gram_sizes))]
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(name)
        for shift, name in enumerate(word_cols)
    ]
    kgrams = words_df.select(
        *_DOCUMENT_COLUMNS,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "gram"),
    )
    hashes = F.array(
        *(
            F.xxhash64(*(F.col("gram")[name] for name in word_cols[:k]))
            for k in gram_sizes
        )
    )
    hashed = kgrams.select("*", F.posexplode(hashes).alias("size_index", "hash"))

    k = F.lit(gram_sizes)[F.col("size_index")]
    same_words = F.slice(
        F.array(*(F.col("gram")[name] for name in word_cols)), 1, k
    ) == F.col("words")
    is_match = F.col("template").isNotNull() & same_words
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (F.col("size_index") == 0)
    joined = hashed.join(F.broadcast(grams_df), "hash", "left").filter(
        is_first | is_match
    )
    return joined.select(
        *_DOCUMENT_COLUMNS,
        F.when(is_match, F.col("template")).alias("template"),
        "position",
        "place",
    )


def _covered_words(votes: Column, k: Column) -> Column:
    """Count the words covered by a greedy chain of votes whose positions increase in both text and template."""

    def extend_chain(acc: Column, vote: Column) -> Column:
        new_words = F.least(
            vote["position"] - acc["position"], vote["place"] - acc["place"], k
        )
        extended = F.struct(
            vote["position"].alias("position"),
            vote["place"].alias("place"),
            (acc["words"] + new_words).alias("words"),
        )
        return F.when(new_words > 0, extended).otherwise(acc)

    initial = F.struct(
        (-k).alias("position"), (-k).alias("place"), F.lit(0).alias("words")
    )
    return F.aggregate(votes, initial, extend_chain)["words"]


def _candidate_spans(
    docs: DataFrame, templates: Sequence[Template], max_shift: int
) -> DataFrame:
    """Return candidate spans with a ``found`` flag. Every document has at least one, possibly with a null template."""
    diagonals = (
        _match_grams(docs, templates)
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(F.collect_set(F.struct("position", "place")).alias("votes"))
    )
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "template.number", "diagonal"
    )
    continues_span = (
        (F.col("template.min_coverage") < 1)
        & (F.lag("template.number").over(doc_window) == F.col("template.number"))
        & (F.col("diagonal") - F.lag("diagonal").over(doc_window) <= max_shift)
    )
    with_span_ids = diagonals.withColumn(
        "opens", F.when(continues_span, 0).otherwise(1)
    ).withColumn("span", F.sum("opens").over(doc_window))
    spans = with_span_ids.groupBy(*_DOCUMENT_COLUMNS, "template", "span").agg(
        F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes")
    )
    coverage = _covered_words(F.col("votes"), F.col("template.k")) / F.col(
        "template.length"
    )
    return spans.select(
        *_DOCUMENT_COLUMNS,
        "template.label",
        "template.base",
        F.array_min("votes.position").cast("long").alias("start"),
        (F.array_max("votes.position") + F.col("template.k")).cast("long").alias("end"),
        coverage.alias("coverage"),
        F.coalesce(coverage >= F.col("template.min_coverage"), F.lit(False)).alias(
            "found"
        ),
    )


def find_spans(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    max_shift: int = 4,
) -> DataFrame:
    """Return one row per template match, with ``doc_id``, ``label``, ``start``, ``end`` and ``coverage``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Word positions are zero-based and
    ``end`` is exclusive. An edit may insert or delete up to ``max_shift`` words. Rows are deduplicated by id and text.
    """
    spans = _candidate_spans(docs, templates, max_shift)
    return spans.filter("found").select("doc_id", "label", "start", "end", "coverage")


def scan(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + NOTICES,
    max_shift: int = 4,
) -> DataFrame:
    """Summarise template matches in one row per distinct id and text, including nulls.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe base template matches; both start positions
    are null if there are none. ``labels`` covers all templates, and ``score`` is the highest match coverage, or 0.
    A text's words and k-grams are materialised together, so a task needs many times the text's size in memory.
    """
    is_match = F.col("found")
    is_base_match = F.col("found") & F.col("base")

    def concat_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    summary = (
        _candidate_spans(docs, templates, max_shift)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(
            F.count_if(is_base_match).alias("n_base"),
            F.min(F.when(is_base_match, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base_match, F.col("start"))).alias("last_word"),
            concat_labels(is_base_match).alias("base_labels"),
            concat_labels(is_match).alias("labels"),
            F.max(F.when(is_match, F.col("coverage")).otherwise(0.0)).alias("score"),
        )
    )
    return summary.drop("text_hash")
