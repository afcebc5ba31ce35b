"""Finding licence notices in documents: an exact set-similarity join of text blocks and templates.

The words of a document are cut into overlapping blocks, each twice as long as the longest template, so a notice lies
whole in one of them. A block matches a template when it holds a given share of the template's different words.

Words are ordered by their frequency in the whole corpus, rarest first. A block that reaches the share must hold
one of the template's first few words in that order (prefix filter), enough template words in all (length filter) and enough
of them from the shared word on (positional filter). Only blocks and templates that pass are compared. The templates
are the small, fixed side of the join; documents are never shuffled.

Short phrases are templates that a block must hold completely; their exact places are then looked up in it.
Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import whole_text

#: Phrases that name a licence wherever their words stand consecutively.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that licences ask to be put on a work.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the Software), to deal in the Software without restriction",
    "bsd-notice": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | None = None) -> Column:
    """The words of a text in order: runs of ASCII letters and digits and non-ASCII characters, in lower case.

    Lower-casing non-ASCII letters too changes no word boundary and no word of a licence.
    """
    return F.array_remove(F.split(F.lower(whole_text() if text is None else text), NOT_WORD), "")


def template_words(text: str) -> list[str]:
    return [word for word in re.split(NOT_WORD, text.lower()) if word]


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _struct(**values: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in values.items()))


def word_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How often each word of the small ``vocabulary`` occurs in all documents."""
    counts = (
        documents.select(F.explode(words()).alias("word")).where(F.col("word").isin(vocabulary)).groupBy("word").count()
    )
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in counts.collect()}


def scan_licenses(
    documents: DataFrame,
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    containment: float = 0.9,
) -> DataFrame:
    """One row per document: the licences it names and where.

    ``phrases`` maps phrases to labels, ``notices`` labels to template texts (by default :data:`PHRASES` and :data:`NOTICES`).
    A notice is found when a block holds at least ``containment`` of its different words.

    Returns ``doc_id``, ``n_words``; ``n_places``, the places of all phrases; ``first_word`` and ``last_word``, the smallest and
    largest word position (from 0) where one starts, else NULL; ``phrase_labels`` and ``labels`` (with those of notices), distinct,
    sorted and comma-joined, empty if there are none; and ``score``, the highest share of a template found, else 0.

    A NULL text counts as empty. Each row gets a row, also with a NULL or repeated ``doc_id``. Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = NOTICES if notices is None else notices
    templates = [(label, template_words(text), True) for text, label in phrases.items()]
    templates += [(label, template_words(text), False) for label, text in notices.items()]
    frequency = word_frequencies(documents, sorted({word for _, text, _ in templates for word in text}))
    order = sorted(frequency, key=lambda word: (frequency[word], word))
    half = max(len(text) for _, text, _ in templates)

    index, first_words = [], set()  # an entry for each word in a template's prefix
    for number, (label, text, phrase) in enumerate(templates):
        ranked = sorted(set(text), key=order.index)
        need = len(ranked) if phrase else math.ceil(containment * len(ranked))
        for place, word in enumerate(ranked[: len(ranked) - need + 1]):
            first_words.add(word)
            index.append(_struct(
                word=F.lit(word), template=F.lit(number), label=F.lit(label), need=F.lit(need),
                ranked=_texts(ranked), phrase=_texts(text if phrase else []),
            ))
    prefixes = documents.sparkSession.range(1).select(F.inline(F.array(*index)))
    prefix_words = _texts(sorted(first_words))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(half))
    blocks = F.filter(
        F.transform(starts, lambda s: _struct(start=s, words=F.slice("words", s + 1, 2 * half))),
        lambda block: F.arrays_overlap(block["words"], prefix_words),
    )
    found = (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", words().alias("words"))
        .select("row", "doc_id", F.size("words").alias("n_words"),
                F.explode_outer(F.when(F.arrays_overlap("words", prefix_words), blocks)).alias("block"))
        .select("row", "doc_id", "n_words", "block", F.array_intersect(_texts(order), "block.words").alias("held"))
        .select("*", F.posexplode_outer("held").alias("place", "word"))
        .join(F.broadcast(prefixes), "word", "left")
    )
    passes = (F.size("held") >= F.col("need")) & (F.size("held") - F.col("place") >= F.col("need"))
    share = F.when(passes, F.size(F.array_intersect("held", "ranked")) / F.size("ranked"))
    length = F.size("phrase")
    places = F.when(length > 0, F.filter(
        F.sequence(F.lit(0), F.least(F.lit(half), F.size("block.words")) - 1),
        lambda p: F.slice("block.words", p + 1, length) == F.col("phrase"),
    ))
    matched = (
        found.withColumn("share", share).withColumn("places", F.when(F.col("share") * F.size("ranked") >= F.col("need"), places))
        .withColumn("hit", F.when(length > 0, F.size("places") > 0).otherwise(F.col("share") * F.size("ranked") >= F.col("need")))
    )
    start = F.col("block.start")
    return (
        matched.groupBy("row", "doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.coalesce(F.sum(F.when(F.col("hit"), F.greatest(F.size("places"), F.lit(0)))), F.lit(0)).cast("long").alias("n_places"),
            F.min(F.when(F.col("hit"), start + F.array_min("places"))).cast("long").alias("first_word"),
            F.max(F.when(F.col("hit"), start + F.array_max("places"))).cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.col("hit") & (length > 0), F.col("label")))), ",").alias("phrase_labels"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.col("hit"), F.col("label")))), ",").alias("labels"),
            F.coalesce(F.max(F.when(F.col("hit"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )
