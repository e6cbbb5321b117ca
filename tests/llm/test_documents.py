"""Operators on documents against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from aeroledger.llm.decontaminate import contamination
from aeroledger.llm.host_rules import judge_documents
from aeroledger.llm.licenses import NOTICES, PHRASES, license_labels
from aeroledger.llm.near_dedup import NearDuplicates, near_duplicates
from aeroledger.llm.repeats import without_repeats

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = [a + b for a in "tokalisurémo" for b in "nabedifo"]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def blank_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def invent(n: int) -> list[str]:
    return [random.choice(WORDS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Near and exact copies, shared passages, repeated lines, license lines, and odd rows."""
    random.seed(5)
    rows: list[str | None] = [None, "", " \n\t ", "one", "x under\tthe MIT license! cc by  NC\nand é under the mit licenseé", "a b c a b c\n\n \na b c a"]
    rows += [f"x\n{notice}.\ny" for _, notice in NOTICES]
    passage = invent(70)
    for _ in range(60):
        base = invent(random.randint(30, 200))
        rows.append(" ".join(base))
        for _ in range(random.randint(0, 3)):
            copy = [w if random.random() > 0.02 else "new" for w in base]
            rows.append("\n".join([" ".join(copy), *[" ".join(passage)] * random.randint(0, 2)]))
        rows.append(" ".join(base[:20] + passage[5:60]))
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"host{i % 3}" if i % 4 else None, "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hashes string").repartition(6)


def test_near_duplicates(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = blank_words((t or "").translate(LOWER))
        sets[i] = set(zip(*(w[k:] for k in range(4)))) if len(w) >= 4 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, NearDuplicates(words=4)).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group)


def test_repeats(docs, texts):
    words, first = {i: blank_words(t) for i, t in texts.items()}, {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    found = without_repeats(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], blank_words(r["text"])) for r in found} == expected
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in found if not r["n_removed"])
    assert sum(n > 0 for _, n, _ in expected.values()) > 10


def test_contamination(spark, docs, texts):
    long = [w for t in texts.values() for w in terms(t)]
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[900:913])), (3, "short item"), (4, long[40]), (5, None), (6, ""), (7, " ".join(long[500:530]))]
    passages = defaultdict(set)
    for i, t in items:
        w = terms(t)
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            passages[tuple(w[k : k + n])].add(str(i))
    expected = {}
    for i, t in texts.items():
        w, hit, names = terms(t), set(), set()
        for n in {len(p) for p in passages}:
            for k in range(len(w) - n + 1):
                if own := passages.get(tuple(w[k : k + n])):
                    names |= own
                    hit |= {*range(k, k + n)}
        expected[i] = (len(w), len(hit), sorted(names))
    found = contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found} == expected


def test_license_labels(docs, texts):
    expected = {}
    for i, t in texts.items():
        w, places, labels = terms(t), [], set()
        for phrase, label in PHRASES.items():
            p = phrase.split()
            at = [k for k in range(len(w)) if w[k : k + len(p)] == p]
            places += at
            labels |= {label} if at else set()
        similar = set()
        for label, notice in NOTICES:
            own, names = terms(notice), [f" {' '.join(terms(name))} " for name in re.findall(r"\*(.+?)\*", notice)]
            step = (len(own) + 1) // 2
            for run in (w[k : k + 4 * step] for k in range(0, len(w), step)):
                if len(set(run) & set(own)) >= 0.8 * len(set(own)) and all(name in f" {' '.join(run)} " for name in names):
                    similar.add(label)
        expected[i] = (len(w), len(places), min(places, default=None), max(places, default=None), sorted(labels), sorted(labels | similar))
    found = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in license_labels(docs).collect()}
    assert found == expected


MIT_TEXT = """// Permission is hereby granted, free of charge, to any person obtaining a copy
// of this software and associated documentation files (the "Software"), to deal
// in the Software without restriction, including without limitation the rights
// to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
// copies of the Software, and to permit persons to whom the Software is
// furnished to do so, subject to the following conditions:"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
GPL_HEADER = """ * Tool is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("All rights reserved.", ["all-rights-reserved"]),
        ("Copyright 2020 A. Writer. All rights reserved.", ["all-rights-reserved"]),
        ("This book is licensed under the GNU General Public License, version 3.", ["gpl-3"]),
        ("Work licensed under the GNU General Public License, version 2.", ["gpl-2"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["lgpl-3"]),
        ("This work is licensed under the GNU\nGeneral Public License, version 3.", ["gpl-3"]),
        ("This text is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.", ["cc-by-sa"]),
        ("Released under the Apple License", []),
        (MIT_TEXT, ["mit"]),
        (MIT_TEXT.replace("// ", "").replace("\n", " ").replace("merge, ", ""), ["mit"]),
        (BSD_TEXT, ["bsd"]),
        (GPL_HEADER.format("", 2), ["gpl-2"]),
        (GPL_HEADER.format("", 3), ["gpl-3"]),
        (GPL_HEADER.format("Lesser ", 2.1), ["lgpl-2.1"]),
        ("All of them came. " + "They spoke of rights at length. " * 3 + "A table was reserved.", []),
    ],
)
def test_license_notices_with_changed_words_and_line_breaks(spark, text, labels):
    before = " ".join(f"word{i}" for i in range(37))
    docs = spark.createDataFrame([(1, text), (2, f"{before}\n{text}\n{before}")], "doc_id long, text string")
    assert [r["labels"] for r in license_labels(docs).collect()] == [labels, labels]


def test_host_rules(docs, texts):
    expected = {}
    for i, t in texts.items():
        w = blank_words(t)
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {j for k in range(len(w) - 2) if runs[tuple(w[k : k + 3])] > 1 for j in range(k, k + 3)}
        lines = [line for line in (t or "").split("\n") if blank_words(line)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed)
    found = judge_documents(docs, ["doc_id", "hashes"]).collect()
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r["doc_id"]: tuple(r[m] for m in measures) for r in found} == expected
    assert all(r["kept"] == (not r["base_failed"]) for r in found)


def test_a_bad_host_loses_its_documents(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good if i % 2 else "junk", "mixed") for i in range(400)] + [(1000 + i, good if i == 0 else "junk", "spam") for i in range(400)]
    found = {r["doc_id"]: r["kept"] for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"), ["doc_id"]).collect()}
    assert found[1] and not found[0] and not found[1000]


@pytest.mark.parametrize("run", [near_duplicates, without_repeats, license_labels, lambda d: judge_documents(d, ["doc_id"]), lambda d: contamination(d, d.selectExpr("doc_id item_id", "text"))])
def test_empty_table(docs, run):
    assert run(docs.where("false")).count() == 0
