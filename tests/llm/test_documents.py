"""Document operators against plain-Python answers, on small texts made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from linkgraph.llm.decontamination import find_overlaps, remove_overlaps
from linkgraph.llm.fingerprints import PrefixHashes, fingerprint_texts
from linkgraph.llm.language_id import keep_known_languages, predict_language, train_language_model
from linkgraph.llm.license_scan import scan_licenses
from linkgraph.llm.near_duplicates import drop_near_duplicates, group_duplicates
from linkgraph.llm.token_counts import length_histogram

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "  \n", "!!! ???", "one", "É À ü", "İK k 漢字 😀", "x" * 5000, "one"]


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, texts, **columns):
    rows = [(k, t, *(v[k] for v in columns.values())) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + "".join(f", {c} string" for c in columns))


def prose(rnd, size, alphabet="abcdefgh"):
    return " ".join("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 5))) for _ in range(size))


def test_overlaps_match_brute_force(spark):
    rnd = random.Random(5)
    items = [prose(rnd, n, "ab") for n in (25, 12, 4, 1, 30, 30)] + ["", None, "!!"]
    items[5] = items[4]
    texts = ODD + [prose(rnd, 60, "ab") for _ in range(20)]
    texts += [f"{prose(rnd, 5)} {(items[k % 6] or '').upper()}, {prose(rnd, 9)}" for k in range(12)]
    want = {}
    for k, text in enumerate(texts):
        said, hit, found = words(text), set(), set()
        for i, item in enumerate(items):
            item = words(item)
            windows = [item[a:a + 10] for a in range(len(item) - 9)] if len(item) >= 10 else [item] * bool(item)
            for window in windows:
                for at in range(len(said) - len(window) + 1):
                    if said[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(i))
        want[k] = (len(said), len(hit), sorted(found))
    documents = frame(spark, texts, n_hit=["kept"] * len(texts))
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for limit in (10**6, 100):  # one pass, and several
        got = find_overlaps(spark, documents, table, max_item_chars=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == want
    cleaned = remove_overlaps(spark, documents, table)
    assert cleaned.columns == documents.columns and {r.n_hit for r in cleaned.collect()} == {"kept"}
    assert find_overlaps(spark, cleaned, table.where("length(text) > 40")).where("n_hit > 0").count() == 0
    assert find_overlaps(spark, documents.limit(0), table).count() == 0
    assert find_overlaps(spark, documents, table.limit(0)).where("n_hit > 0").count() == 0


def test_prefix_hashes_compare_spans():
    rnd = random.Random(1)
    a = "".join(rnd.choice("abé😀") for _ in range(70_000))
    b = a[:65_540] + "z" + a[65_541:]
    x, y = PrefixHashes(a), PrefixHashes(b)
    assert x.common_extension(y) == 65_540 and x.common_extension(y, 65_541, 65_541) == 70_000 - 65_541
    assert x.same_span(10, PrefixHashes(a[10:500]), 0, 490)
    assert x.likeness(x) == 1 and x.likeness(y) == (70_000 - 1) / 70_000
    assert PrefixHashes("aaa").likeness(PrefixHashes("aaaa")) == 0.75 and PrefixHashes("").likeness(PrefixHashes("")) == 1


def test_equal_texts_have_equal_fingerprints(spark):
    got = fingerprint_texts(frame(spark, ODD, fingerprint=["old"] * len(ODD)), {"fingerprint": "text"}).collect()
    assert len({(r.fingerprint, ODD[r.doc_id] or "") for r in got}) == len({t or "" for t in ODD})


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(2)
    alphabets = {"aa": "abcde", "bb": "éüöabc", "cc": "漢字仮名交"}
    texts, langs = zip(*((prose(rnd, 30, alphabets[name]), name) for _ in range(40) for name in alphabets))
    texts, langs = [*texts, *ODD], [*langs, *[None] * len(ODD)]
    documents = frame(spark, texts, lang=langs)
    model = train_language_model(documents.where("doc_id % 3 != 1 or doc_id < 60"))
    got = {r.doc_id: r for r in predict_language(documents.drop("lang"), model).collect()}
    assert sum(got[k].lang_pred == langs[k] for k in range(120)) >= 118
    assert [got[120 + k].lang_pred == "und" for k in range(4)] == [True] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    assert keep_known_languages(documents, model).where("doc_id < 120").count() == 120
    empty = train_language_model(documents.limit(0))
    assert {r.lang_pred for r in predict_language(documents, empty).collect()} == {"und"}


def shingles(text):
    said = words(text)
    return {tuple(said[k:k + 5]) for k in range(max(1, len(said) - 4))} if said else set()


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(3)
    texts = ODD + [prose(rnd, 120) for _ in range(30)]
    for k in range(9, 29):  # near copies: one word changed; and exact ones
        said = texts[k].split()
        said[rnd.randrange(120)] = "changed"
        texts += [" ".join(said), texts[k]]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    documents = frame(spark, texts)
    got = {r.id: r.group for r in group_duplicates(spark, documents).collect()}
    assert [got.get(k, k) for k in range(len(texts))] == group
    kept = {r.doc_id for r in drop_near_duplicates(spark, documents).collect()}
    assert kept == set(group)
    assert drop_near_duplicates(spark, documents.limit(0)).count() == 0


def test_near_copies_are_found_in_a_crowd_with_a_common_passage(spark):
    rnd = random.Random(8)
    passage = prose(rnd, 110)
    texts = [f"{passage} {prose(rnd, 30)}" for _ in range(300)]
    for k in range(200):  # near copies: nine words at the end differ, and the similarity is just above the limit
        texts.append(" ".join([*texts[k].split()[:-9], prose(rnd, 9)]))
    groups = {r.id: r.group for r in group_duplicates(spark, frame(spark, texts)).collect()}
    assert groups == {300 + k: k for k in range(200)}


def test_license_phrases_match_brute_force(spark):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    texts = ODD + ["Under the MIT License. Under THE mit-license!", "Apache License, Version 2.0", "CC BY-NC 4.0 cc by nc",
                   "under the mit", "the mit license under", "under the mit licenseé", "under the mit licenseK",
                   "This work is licensed under the GNU General Public License, version 3."]
    for row in scan_licenses(frame(spark, texts)).collect():
        said = words(texts[row.doc_id])
        found = [(at, label) for p, label in phrases.items() for at in range(len(said)) if said[at:at + len(p.split())] == p.split()]
        assert row.n_words == len(said) and row.phrase_starts == sorted(at for at, _ in found)
        assert row.phrase_labels == sorted({label for _, label in found}) and set(row.phrase_labels) <= set(row.labels)
        assert 0 <= row.score <= 1
        if "GNU" in (texts[row.doc_id] or ""):
            assert row.labels == ["gpl-3"]


def test_official_notices_have_labels(spark):
    header = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License"
    notices = [
        ("gpl-3", header.format("", 3)), ("gpl-2", header.format("", 2)), ("lgpl", header.format("Lesser ", 3)),
        ("gpl-3", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
        ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0."),
        ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License");'),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"),
        ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
        ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
        ("unlicense", "This is free and unencumbered software released into the public domain."),
    ]
    got = {r.doc_id: r.labels for r in scan_licenses(frame(spark, [text for _, text in notices])).collect()}
    assert got == {k: [label] for k, (label, _) in enumerate(notices)}


def test_histogram_answers_every_limit(spark):
    rnd = random.Random(7)
    sizes = [rnd.choice((0, 3, 50, rnd.randint(0, 5000))) for _ in range(200)]
    got = length_histogram(spark.createDataFrame([(s,) for s in [*sizes, None]], "n_tokens long"), block=64).collect()
    assert sorted(r.length for r in got) == sorted(set(sizes))
    for r in got:
        longer = [s for s in sizes if s >= r.length]
        assert (r.documents_from, r.tokens_from) == (len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(s, r.length) for s in sizes)
        assert r.share_up_to == pytest.approx(sum(s <= r.length for s in sizes) / len(sizes))
