"""Find licence notices through a positional index of their rare words.

Each template is indexed by its two rarest words and their places in it.  A
file is searched for those words only; where both point to the same start, the
template's words are compared in place and its key phrase must be there whole.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import join_path

# ASCII characters other than digits and letters stand between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A notice in lower-case words; ``key`` is the part that must be there word by word."""

    label: str
    notice: str
    key: str


# Short phrases that name a licence on their own.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]

# Longer notices, recognised with a few words changed outside their key phrase.
NOTICES = [
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license version 2", "mozilla public license version 2"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]

# Titles and the wording of official file headers, which must be there whole.
NOTICES += [Template(label, words, words) for label, words in [
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2", "mozilla public license version 2"),
    ("mpl-2", "mozilla public license v 2"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
]]

# Share of a notice's words that must stand in their places.
MIN_SHARE = 0.7


def _anchors(templates: list[Template]) -> list[list[tuple[str, int]]]:
    """The two words of highest inverse document frequency of each template's key, with their places."""
    spread = Counter(word for t in templates for word in set(t.notice.split()))
    out = []
    for template in templates:
        words = template.notice.split()
        ranked = sorted(set(template.key.split()), key=lambda w: (-math.log(len(templates) / spread[w]), words.index(w)))
        out.append([(word, words.index(word)) for word in ranked[:2]])
    return out


def _starts(found: Column, word: str, offset: int) -> Column:
    """Where the template would begin for each place of one of its anchors."""
    return F.transform(F.filter(found, lambda x: x["word"] == word), lambda x: x["at"] - offset)


def _matches(words: Column, found: Column, template: Template, anchors: list[tuple[str, int]]) -> Column:
    """Places of one template: an array of (start, share of its words in place, whether its key is whole)."""
    notice, key = template.notice.split(), template.key.split()
    starts = [_starts(found, word, offset) for word, offset in anchors]
    at_key = next(k for k in range(len(notice)) if notice[k:k + len(key)] == key)

    def compare(start: Column) -> Column:
        same = [F.coalesce(F.get(words, start + k) == word, F.lit(False)) for k, word in enumerate(notice)]
        return F.struct(start.cast("long").alias("start"),
                        (reduce(Column.__add__, [s.cast("int") for s in same]) / len(notice)).alias("share"),
                        reduce(Column.__and__, same[at_key:at_key + len(key)]).alias("whole"))

    return F.transform(F.array_intersect(*starts), compare)


def scan_licenses(documents: DataFrame, text: str = "text", phrases: list[Template] | None = None,
                  notices: list[Template] | None = None, min_share: float = MIN_SHARE) -> DataFrame:
    """Add to every row the licences that its text names.

    New columns, replacing those of the same name: ``n_words``;
    ``phrase_starts``, the word positions of all ``phrases`` in ascending
    order; ``phrase_labels`` and ``labels`` (those of the notices too), each
    distinct and sorted; ``score``, the largest share of any template found
    in place.  A null or empty text has no words and no labels.
    """
    phrases, notices = phrases or PHRASES, notices or NOTICES
    templates = phrases + notices
    anchors = _anchors(templates)
    rare = sorted({word for pair in anchors for word, _ in pair})
    # Only these two characters beyond ASCII have lower-case forms with ASCII letters.
    plain = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("İ"), F.lit("ı")), F.lit("K"), F.lit("ĸ"))
    rows = documents.withColumn("_words", F.array_remove(F.split(F.lower(plain), BETWEEN_WORDS), ""))
    # A word beside its place only where it is an anchor, so later steps see a few words per text.
    rows = rows.withColumn("_found", F.filter(
        F.transform("_words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))),
        lambda x: x.isNotNull()))
    places = [_matches(F.col("_words"), F.col("_found"), t, a) for t, a in zip(templates, anchors)]
    some = F.size("_found") > 1
    empty = F.lit(None).cast("array<struct<start:bigint,share:double,whole:boolean>>")
    rows = rows.withColumns({f"_place{k}": F.when(some, place).otherwise(empty) for k, place in enumerate(places)})

    def good(k: int) -> Column:
        least = 1.0 if k < len(phrases) else min_share
        return F.filter(F.coalesce(f"_place{k}", F.array().cast("array<struct<start:bigint,share:double,whole:boolean>>")),
                        lambda p: p["whole"] & (p["share"] >= least))

    def labels(count: int) -> Column:
        return F.array_sort(F.array_distinct(F.array_compact(F.array(
            *(F.when(F.size(good(k)) > 0, F.lit(templates[k].label)) for k in range(count))))))

    starts = F.array_sort(F.concat(*(F.transform(good(k), lambda p: p["start"]) for k in range(len(phrases)))))
    best = F.greatest(*(F.coalesce(F.array_max(F.transform(f"_place{k}", lambda p: p["share"])), F.lit(0.0))
                        for k in range(len(templates))))
    return (rows.withColumns({"n_words": F.size("_words").cast("long"), "phrase_starts": starts,
                              "phrase_labels": labels(len(phrases)), "labels": labels(len(templates)), "score": best})
            .drop("_words", "_found", *(f"_place{k}" for k in range(len(templates)))))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, where and which licences are named."""
    documents = spark.read.parquet(join_path(data_dir, "documents.parquet")).select("doc_id", "text")
    return scan_licenses(documents).select(
        "doc_id", "n_words", F.size("phrase_starts").cast("long").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"), F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
