"""License name and notice detection by diagonal voting, using only DataFrame operations.

Hashed word n-grams are joined against an index of template n-grams and their offsets. Each hit
votes for a diagonal: its position in the text minus its offset in the template. A verbatim notice
puts all votes on one diagonal, while each inserted or deleted word shifts them to an adjacent one,
so votes around a peak are merged. The span they cover is then verified against the template by
word-level edit distance. Texts are read once and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    decode,
    explode,
    flatten,
    isnotnull,
    least,
    levenshtein,
    lit,
    lpad,
    map_from_entries,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import ascii_lower
from tallyhouse.operators.rows import literal_table
from tallyhouse.sources.scratch import materialize

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies a license.

    Attributes:
        label: The license's short name.
        text: The text to match, ignoring case and punctuation.
        min_similarity: Match threshold, where similarity is 1 - word edits / template length.
        base: Whether matches count towards the ``base`` columns of a summary.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    base: bool = False


# Names of common licenses, which must match word for word.
NAME_TEMPLATES = (
    LicenseTemplate("gpl", "GNU General Public License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("cc-by", "CC BY", base=True),
    LicenseTemplate("mit", "MIT License", base=True),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

# Opening sentences of the standard notices, fuzzy-matched to allow slight rewording.
NOTICE_TEMPLATES = tuple(
    LicenseTemplate(label, text, min_similarity=0.8)
    for label, text in {
        "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
        "this file except in compliance with the License.",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met:",
        "gnu-notice": "This program is free software: you can redistribute it and/or modify it "
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        'this software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, "
        "v. 2.0.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }.items()
)


@dataclass(frozen=True)
class LicenseScanner:
    """Scanner that matches documents against license templates.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.

    Attributes:
        templates: A short list of templates, which is broadcast. Those without words are ignored.
        gram_words: The n-gram size in words. A shorter template is treated as a single n-gram.
        max_drift: Number of diagonals on either side of a peak that are merged into it.
    """

    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES
    gram_words: int = 3
    max_drift: int = 5

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return all matches: ``doc_id``, ``label``, ``first_word``, ``n_words``, ``similarity``."""
        templates = self._templates(docs.sparkSession)
        spans = self._verified(self._hits(docs, templates), templates)
        return spans.select("doc_id", "label", "first_word", "n_words", "similarity")

    def summary(self, docs: DataFrame) -> DataFrame:
        """Summarize matches for every input row, including duplicate rows and rows with null ids.

        Returns ``doc_id`` and ``n_words``; for base templates, the match count ``n_base``, the
        first and last start positions ``first_word`` and ``last_word`` (null if no match) and
        ``base_labels``; for all templates, ``labels`` and the best similarity ``score`` (0 if none).
        """
        templates = self._templates(docs.sparkSession)
        hits = self._hits(docs, templates)

        def when_base(name: str) -> Column:
            return when(col("base"), col(name))

        def concat_labels(label: Column) -> Column:
            return array_join(array_sort(collect_set(label)), ",")

        matches = self._verified(hits, templates).groupBy("row")
        matches = matches.agg(
            count_if("base").alias("n_base"),
            F.min(when_base("first_word")).alias("first_word"),
            F.max(when_base("first_word")).alias("last_word"),
            concat_labels(when_base("label")).alias("base_labels"),
            concat_labels(col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
        input_rows = (
            hits.filter("position = 0").select("row", "doc_id", "text_words").distinct()
        )
        summary = input_rows.withColumnRenamed("text_words", "n_words").join(
            matches, "row", "left"
        )
        no_match_defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0}
        return summary.drop("row").fillna(no_match_defaults)

    def _templates(self, spark: SparkSession) -> DataFrame:
        schema = "template int, label string, text string, min_similarity double, base boolean"
        rows = [
            (
                template_id,
                template.label,
                template.text,
                template.min_similarity,
                template.base,
            )
            for template_id, template in enumerate(self.templates)
        ]
        table = literal_table(spark, rows, StructType.fromDDL(schema))
        table = table.withColumn("words", _extract_words("text")).filter(
            size("words") > 0
        )
        return table.withColumn("width", least(size("words"), lit(self.gram_words)))

    def _hits(self, docs: DataFrame, templates: DataFrame) -> DataFrame:
        """Return n-grams whose hash is in a template, plus position 0 of each row, matched or not."""
        offsets = explode(sequence(lit(0), size("words") - col("width")))
        ngram = F.slice("words", col("offset") + 1, "width")
        index = templates.withColumn("offset", offsets)
        index = index.select(xxhash64(ngram).alias("hash"), "template", "offset")
        widths = {row.width for row in templates.select("width").collect()} or {
            self.gram_words
        }

        tokenized = docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            _extract_words("text").alias("words"),
        )
        shifted_words = (
            F.slice("words", shift + 1, size("words")).alias(f"word{shift}")
            for shift in range(max(widths))
        )
        with_ngrams = tokenized.select(
            "row",
            "doc_id",
            size("words").cast("long").alias("text_words"),
            arrays_zip(*shifted_words).alias("runs"),
        )
        ngrams = with_ngrams.select(
            "*", posexplode_outer("runs").alias("position", "run")
        ).drop("runs")
        words = [col(f"run.word{shift}") for shift in range(max(widths))]
        hashes = (
            when(isnotnull(words[width - 1]), xxhash64(*words[:width]))
            for width in widths
        )
        hashed = ngrams.withColumn("hash", explode(array(*hashes))).fillna(
            {"position": 0}
        )
        joined = hashed.join(broadcast(index), "hash", "left")
        hits = joined.filter(isnotnull("template") | (col("position") == 0))
        return materialize(hits.withColumn("run", array(*words)).drop("hash"))

    def _verified(self, hits: DataFrame, templates: DataFrame) -> DataFrame:
        """Count votes per diagonal, merge them around peaks, and filter the spans by similarity."""
        template_params = broadcast(
            templates.select("template", "width", "min_similarity")
        )
        positioned_words = transform(
            F.slice("run", 1, "width"),
            lambda word, shift: struct(
                (shift + hits.position).alias("at"), word.alias("word")
            ),
        )
        diagonal = (col("position") - col("offset")).alias("diagonal")
        votes = hits.join(template_params, "template")
        votes = votes.groupBy(
            "row", "doc_id", "template", "min_similarity", diagonal
        ).agg(
            count("*").alias("votes"),
            flatten(collect_list(positioned_words)).alias("covered"),
        )

        # An exact match cannot drift, so its neighbouring diagonals are separate matches.
        exact_diagonal = when(col("min_similarity") >= 1, col("diagonal"))
        drift_window = Window.partitionBy("row", "template", exact_diagonal).orderBy(
            "diagonal"
        )
        drift_window = drift_window.rangeBetween(-self.max_drift, self.max_drift)
        rank_key = struct("votes", (-col("diagonal")).alias("earliness"))
        peaks = votes.select(
            "row",
            "doc_id",
            "template",
            (rank_key == F.max(rank_key).over(drift_window)).alias("is_peak"),
            collect_list("covered").over(drift_window).alias("covered"),
        ).filter("is_peak")
        merged = peaks.withColumn(
            "covered", sort_array(array_distinct(flatten("covered")))
        )

        first = array_min("covered.at")
        last = array_max("covered.at")
        spans = merged.join(broadcast(templates), "template").withColumns(
            {
                "first_word": first.cast("long"),
                "n_words": (last - first + 1).cast("long"),
                "word_at": map_from_entries("covered"),
            }
        )
        # Words in the span that no matching n-gram covers are null, so they count as edits.
        span = transform(
            sequence(first, last), lambda pos: try_element_at("word_at", pos)
        )
        edit_distance = levenshtein(
            _encode_words_as_chars(span), _encode_words_as_chars(col("words"))
        )
        similarity = (size("words") - edit_distance) / size("words")
        return spans.withColumn("similarity", similarity).filter(
            "similarity >= min_similarity"
        )


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(ascii_lower(text_col), lit(_WORD_PATTERN), 0)


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word's first template position as a character, for word-level edit distance."""

    def to_code_unit(word: Column) -> Column:
        position = coalesce(array_position("words", word), lit(0))
        return lpad(F.hex(position + 1), 4, "0")

    return decode(unhex(array_join(transform(words, to_code_unit), "")), "UTF-16BE")
