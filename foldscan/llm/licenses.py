"""Detect license notices in documents with n-gram matching and diagonal voting, entirely in the JVM.

Document word n-grams are hashed and joined to template n-grams. Each hit votes for the diagonal
``document position - template position``, so an exact copy of a notice puts all its hits on one
diagonal, while an inserted or deleted word shifts the remaining hits to an adjacent diagonal.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from foldscan.llm.corpus import DOC_KEY_COLUMNS, with_doc_keys, text_or_empty
from foldscan.operators.rows import with_column_once
from foldscan.storage import split_to_scratch_tables

NGRAM_WORDS = 3

# Templates with at most this many words require an exact word-for-word match.
PHRASE_WORDS = 5

# Broadcast the templates up to this total word count; above it, use a shuffle join.
_BROADCAST_WORDS = 200_000

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_WORD = f"[^{re.escape(_SEPARATORS)}]+"

_DOC_TEMPLATE_KEYS = [*DOC_KEY_COLUMNS, "template", "label", "template_words"]


@dataclass(frozen=True)
class Template:
    """A license text to search for and the label assigned to its matches."""

    label: str
    text: str


KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Short names of common public licenses, and sentences from their standard notices.
NOTICES = (
    Template("agpl", "Affero General Public License"),
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2.0", "apache.org/licenses/LICENSE-2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("mit", "under the MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES


def _words(text: Column) -> Column:
    """Split text into lowercase words. A single-character split is several times faster than matching each word."""
    normalized = translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return array_remove(split(normalized, " "), "")


def _grams(df: DataFrame, position_col: str) -> DataFrame:
    """Explode ``words`` into n-grams of size ``gram_words``, adding each one's start position and ``hash``.

    A size of zero produces exactly one row.
    """
    words = col("words")
    size = col("gram_words")
    start = col(position_col)
    last_start = when(size > 0, F.size(words) - size).otherwise(0)
    exploded_df = df.filter(F.size(words) >= size).withColumn(
        position_col, explode(sequence(lit(0), last_start))
    )
    ngram = [
        when(size > offset, words[start + offset]) for offset in range(NGRAM_WORDS)
    ]
    return exploded_df.withColumn("hash", xxhash64(*ngram))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    rows = [
        struct(lit(i), lit(template.label), lit(template.text))
        for i, template in enumerate(templates)
    ]
    templates_df = (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*rows)))
        .toDF("template", "label", "text")
    )
    words_df = templates_df.withColumn("words", _words(col("text"))).withColumn(
        "template_words", F.size("words")
    )
    ngrams_df = _grams(
        words_df.withColumn("gram_words", least("template_words", lit(NGRAM_WORDS))),
        "position",
    )
    expected = F.slice("words", col("position") + 1, col("gram_words")).alias(
        "expected"
    )
    return ngrams_df.select(
        "hash", "template", "label", "template_words", "position", expected
    )


def _verify_hits(hits: Column, gram_words: Column) -> Column:
    """Chain hits whose words match and whose positions increase in both texts; return the matched count and span."""

    def extend_chain(acc: Column, hit: Column) -> Column:
        can_extend = hit.same & (hit.position > acc.position) & (hit.word > acc.word)
        n_added = least(gram_words, hit.position - acc.position, hit.word - acc.word)
        start = when(acc.matched == 0, hit.word).otherwise(acc.start)
        return when(
            can_extend,
            _chain_state(hit.position, hit.word, start, acc.matched + n_added),
        ).otherwise(acc)

    return aggregate(
        hits, _chain_state(*map(lit, (-NGRAM_WORDS, -NGRAM_WORDS, 0, 0))), extend_chain
    )


def _chain_state(*values: Column) -> Column:
    return struct(
        *[
            value.alias(name)
            for value, name in zip(values, ("position", "word", "start", "matched"))
        ]
    )


def _votes(docs_df: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """In one scan, emit a row per template ``hit`` and a null-template row with each input row's ``n_words``."""
    lengths = [len(re.findall(_WORD, template.text)) for template in templates]
    if not min(lengths, default=0):
        raise ValueError("there must be templates, and each must have a word")
    index_df = _build_template_ngrams(docs_df.sparkSession, templates)
    # Each row gets one zero-length n-gram, which matches no template and carries the row's word count.
    sizes = array(
        *map(lit, [0, *sorted({min(length, NGRAM_WORDS) for length in lengths})])
    )
    words_df = with_column_once(
        docs_df, "words", _words(text_or_empty("document.text"))
    )
    ngrams_df = _grams(
        words_df.select(
            *DOC_KEY_COLUMNS,
            "document.doc_id",
            "words",
            explode(sizes).alias("gram_words"),
        ),
        "word",
    )
    joined_df = ngrams_df.join(
        broadcast(index_df) if sum(lengths) <= _BROADCAST_WORDS else index_df,
        "hash",
        "left",
    )
    filtered_df = joined_df.filter(isnotnull("template") | (col("gram_words") == 0))

    words_match = F.slice("words", col("word") + 1, col("gram_words")) == col(
        "expected"
    )
    hit = struct("position", "word", words_match.alias("same")).alias("hit")
    return filtered_df.select(
        *_DOC_TEMPLATE_KEYS,
        hit,
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
    )


def _find_match_spans(votes_df: DataFrame, min_score: float) -> DataFrame:
    """Return one row per verified ``match`` in each distinct document."""
    diagonal = (col("hit.word") - col("hit.position")).alias("diagonal")
    diagonals_df = votes_df.groupBy(*_DOC_TEMPLATE_KEYS, diagonal).agg(
        collect_set("hit").alias("hits")
    )

    length = col("template_words")
    window = Window.partitionBy(*_DOC_TEMPLATE_KEYS).orderBy("diagonal")
    max_gap = when(length <= PHRASE_WORDS, 0).otherwise(
        greatest(floor(length / 8), lit(2))
    )
    is_new_band = coalesce(
        col("diagonal") - lag("diagonal").over(window) > max_gap, lit(True)
    )
    bands_df = diagonals_df.withColumn("apart", is_new_band.cast("int")).withColumn(
        "band", F.sum("apart").over(window)
    )
    merged_df = bands_df.groupBy(*_DOC_TEMPLATE_KEYS, "band").agg(
        sort_array(flatten(collect_list("hits"))).alias("hits")
    )

    gram_words = least(length, lit(NGRAM_WORDS))
    chains_df = with_column_once(
        merged_df, "chain", _verify_hits(col("hits"), gram_words)
    )
    start = col("chain.start").cast("long")
    end = (col("chain.word") + gram_words).cast("long")
    score = col("chain.matched") / greatest(length, end - start)
    match = struct(
        start.alias("start"),
        end.alias("end"),
        "template",
        "label",
        score.alias("score"),
    )
    meets_threshold = score >= when(length <= PHRASE_WORDS, 1.0).otherwise(min_score)
    return chains_df.filter(meets_threshold).select(
        *DOC_KEY_COLUMNS, match.alias("match")
    )


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted template ``matches`` for each input row.

    Words are split on ASCII punctuation, whitespace and control characters, with A-Z lowercased. Each match has
    a zero-based word range ``[start, end)``, the ``template`` index, its ``label`` and a ``score``: the matched
    fraction of the template or the span, whichever is longer. Every occurrence of a phrase is reported.

    Null or empty text has no words or matches. All rows are preserved, including duplicates and null IDs, and
    each is matched on its own full text. Matches sharing a span are all kept, extra columns are ignored, and
    empty input gives empty output. Texts are scanned eagerly and their hits are written to a scratch table.
    """
    votes_df, counts_df = split_to_scratch_tables(
        _votes(with_doc_keys(docs_df), templates), isnotnull("template")
    )
    matches_df = (
        _find_match_spans(votes_df, min_score)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list("match").alias("matches"))
    )
    joined_df = counts_df.select(*DOC_KEY_COLUMNS, "doc_id", "n_words").join(
        matches_df, DOC_KEY_COLUMNS, "left"
    )
    return joined_df.select(
        "doc_id", "n_words", sort_array(coalesce("matches", array())).alias("matches")
    )
