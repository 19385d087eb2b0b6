"""Finding licence statements in documents with a positional rare-word index.

Every licence template is indexed by the places of its rarest words in the corpus.
Documents look up the rarest word of each key phrase.  A place stays a candidate if
another rare word of the template stands about as far from it as in the template;
then the key phrase must be complete, and most other words near their places.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    text: str  # lower-case words
    key: str  # part of the text that must stand there word for word
    base: bool = False  # a bare phrase, all of whose places are reported


# The licences' own names.
PHRASES = [
    Template("gpl", "gnu general public license", "gnu general public license", True),
    Template("apache", "apache license", "apache license", True),
    Template("cc-by", "cc by", "cc by", True),
    Template("mit", "mit license", "mit license", True),
]

# Opening sentences of common licences.
STATEMENTS = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Template("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute this software"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
]


def _lower(text: Column) -> Column:
    """A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _documents_with(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a fixed vocabulary stands."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    found = docs.select("doc_id", F.explode(words).alias("word")).where(F.lower("word").isin(vocabulary))
    per_word = found.groupBy(_lower(F.col("word")).alias("word")).count()
    return {r["word"]: r["count"] for r in per_word.collect()}  # at most one row per word of the vocabulary


def _near(word: Column, distance: Column, slack: int) -> Column:
    """Whether ``word`` stands in ``around`` at ``distance`` from the anchor, give or take ``slack`` words."""
    middle = F.col("at") + distance
    first = F.greatest(middle - slack, F.lit(0))
    return F.array_contains(F.slice("around", first + 1, F.greatest(middle + slack + 1 - first, F.lit(0))), word)


def scan_licences(
    docs: DataFrame, templates: list[Template] | None = None, least: float = 0.8, slack: int = 4
) -> DataFrame:
    """Licence statements of every document ``(doc_id, text)``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places where a
    base phrase stands, with ``first_word`` and ``last_word``, the first and last
    such place (words count from 0; NULL without any); ``base_labels`` and
    ``labels``, the labels of the base phrases and of all templates found,
    sorted and joined by commas; and ``score``, the largest share of a template's
    words found in place, 0 without any.  A template counts from ``least`` on if
    its key phrase is complete.  Other words may be ``slack`` words off their
    places, so added or missing words do no harm.  NULL and empty texts have no words.  Rows with the
    same ``doc_id`` give one row, with the places of all and the words of the longest.
    """
    templates = [*PHRASES, *STATEMENTS] if templates is None else templates
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = _documents_with(docs, sorted({w for t in templates for w in t.text.split()}))
    entries, anchors = [], set()
    for k, t in enumerate(templates):
        words, key = t.text.split(), t.key.split()
        # The anchor lies in the key phrase, so no complete statement is missed.
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        anchor = min(range(at, at + len(key)), key=lambda i: known.get(words[i], 0))
        others = sorted((i for i in range(len(words)) if i != anchor), key=lambda i: (known.get(words[i], 0), i))
        # Of one more word than may be missing, each statement has at least one.
        mates = others[: int((1 - least) * len(words) + 1e-9) + 1]
        anchors.add(words[anchor])
        entries.append(
            F.struct(
                F.lit(words[anchor]).alias("anchor"),
                F.lit(k).alias("template"),
                F.lit(t.label).alias("label"),
                F.lit(t.base).alias("base"),
                F.lit(anchor).alias("offset"),
                F.array(
                    *(F.struct(F.lit(words[i]).alias("word"), F.lit(i - anchor).alias("distance")) for i in mates)
                ).alias("mates"),
                F.array(*map(F.lit, words)).alias("expected"),
                F.lit(at).alias("key_at"),
                F.lit(len(key)).alias("key_words"),
            )
        )
    index = docs.sparkSession.range(1).select(F.inline(F.array(*entries)))
    reach = max(len(t.text.split()) for t in templates) + slack
    words = F.col("words")
    near = F.transform(
        words,
        lambda w, i: F.when(
            F.lower(w).isin(sorted(anchors)),
            F.struct(
                i.alias("place"),
                _lower(w).alias("word"),
                F.greatest(i - reach, F.lit(0)).alias("from"),
                F.slice(words, F.greatest(i - reach, F.lit(0)) + 1, F.lit(2 * reach)).alias("around"),
            ),
        ),
    )
    looked_up = (
        docs.select("doc_id", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
        .select("doc_id", F.size("words").alias("n_words"), F.array_compact(near).alias("near"))
        .select("doc_id", "n_words", F.explode_outer("near").alias("x"))
        .select("doc_id", "n_words", "x.*")
        .join(F.broadcast(index), F.col("word") == F.col("anchor"), "left")  # one row per template
        .withColumn("around", F.transform("around", _lower))
        .withColumn("start", F.col("place") - F.col("offset"))
        .withColumn("at", F.col("place") - F.col("from"))
    )
    agree = F.exists("mates", lambda m: _near(m["word"], m["distance"], slack))
    key_from = F.col("at") - F.col("offset") + F.col("key_at")
    key = F.slice("around", F.greatest(key_from, F.lit(0)) + 1, F.col("key_words"))
    complete = (key_from >= 0) & (key == F.slice("expected", F.col("key_at") + 1, F.col("key_words")))
    in_place = F.filter("expected", lambda w, i: _near(w, i - F.col("offset"), slack))
    share = F.when(agree & complete, F.size(in_place) / F.size("expected"))
    found = looked_up.withColumn("share", share).withColumn("share", F.when(F.col("share") >= least, F.col("share")))
    base = F.col("base") & (F.col("share") == 1)

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(labels))

    return found.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        joined(F.collect_set(F.when(F.col("share").isNotNull(), F.col("label")))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
