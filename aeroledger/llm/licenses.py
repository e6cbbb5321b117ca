"""License labels of documents, by phrases and by similarity with license notices.

A text is compared with a notice in runs of words about twice as long as the notice,
each begun half a notice after the one before, so line breaks and comment marks don't
matter. A run matches if it holds at least ``CONTAINED`` of the notice's distinct words
and the phrases that name the license. The join is exact and compares few pairs: words
are ordered from the rarest in the corpus to the most frequent. A run that matches must
share one of the notice's first words (prefix filter), have enough words (length
filter), and have enough left after the first shared one (positional filter).

Only DataFrame functions are used. A null text has no words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.storage import broadcast_if_small, stored
from aeroledger.llm.text_columns import NO_TERM_ANY_CASE, TERM_ANY_CASE, count_terms, terms

# Phrases that settle a label wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# One-line notices, headers of source files, and the passages that tell license texts apart.
# Phrases between asterisks name the license: without them similar words mean another one.
NOTICES = [
    ("mit", "Released under the *MIT License*"),
    ("apache-2", "Licensed under the *Apache License*, Version *2.0*"),
    ("gpl-3", "This work is licensed under the *GNU General Public License*, version *3*"),
    ("gpl-2", "This work is licensed under the *GNU General Public License*, version *2*"),
    ("lgpl-3", "This work is licensed under the *GNU Lesser General Public License*, version *3*"),
    ("mpl-2", "This work is subject to the terms of the *Mozilla Public License*, version *2.0*"),
    ("bsd", "Use of this source code is governed by a *BSD*-style license"),
    ("cc-by", "This work is licensed under a Creative Commons *Attribution 4.0* International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons *Attribution-ShareAlike 4.0* International License"),
    ("cc-by-nc", "Licensed under *CC BY-NC* 4.0"),
    ("all-rights-reserved", "All rights reserved"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
        "so, subject to the following conditions",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "apache-2",
        "Licensed under the *Apache License*, Version *2.0* (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
    ),
    *(
        (
            label,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the *{name}* as published by the "
            f"Free Software Foundation, either *version {version}* of the License, or (at your option) any later version.",
        )
        for label, name, version in [
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        ]
    ),
    *(
        (
            label,
            f"*{title}* Copyright Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license "
            "document, but changing it is not allowed.",
        )
        for label, title in [
            ("gpl-2", "GNU General Public License Version 2"),
            ("gpl-3", "GNU General Public License Version 3"),
            ("lgpl-2.1", "GNU Lesser General Public License Version 2.1"),
            ("lgpl-3", "GNU Lesser General Public License Version 3"),
            ("agpl-3", "GNU Affero General Public License Version 3"),
        ]
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the *Mozilla Public License*, v. *2.0*. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("cc0", "To the extent possible under law, the author has *waived all copyright* and related or neighboring rights to this work."),
]
CONTAINED = 0.8


def phrase_pattern(phrase: str) -> str:
    return f"(?i)(?<!{TERM_ANY_CASE}){NO_TERM_ANY_CASE.join(phrase.split())}(?!{TERM_ANY_CASE})"


def with_phrases(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, and n_base, first_word, last_word and base_labels from the phrases."""
    text = F.coalesce("text", F.lit(""))
    either = "|".join(phrase_pattern(p).removeprefix("(?i)") for p in PHRASES)
    counts = [F.col(f"found_{i}") for i in range(len(PHRASES))]
    total = sum(counts[1:], counts[0])
    labels = [F.when(n > 0, F.lit(label)) for n, label in zip(counts, PHRASES.values())]

    def words_before(any_text: str) -> Column:
        return F.when(total > 0, count_terms(F.regexp_extract(text, f"(?is)^({any_text})(?:{either})", 1)))

    docs = docs.select("doc_id", "text", *[F.regexp_count(text, F.lit(phrase_pattern(p))).alias(f"found_{i}") for i, p in enumerate(PHRASES)])
    return docs.select(
        "doc_id",
        count_terms(text).alias("n_words"),
        total.cast("long").alias("n_base"),
        words_before(".*?").alias("first_word"),
        words_before(".*").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))).alias("base_labels"),
    )


def literal_rows(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table from values in the plan itself."""
    structs = [F.struct(*[F.lit(value).alias(name) for name, value in zip(names, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def notice_matches(docs: DataFrame, notices: list[tuple[str, str]], contained: float) -> DataFrame:
    """doc_id, label and containment of every run of words that matches a notice."""
    spark = docs.sparkSession
    names = F.transform(F.regexp_extract_all("notice", F.lit(r"\*(.+?)\*")), lambda name: F.array_join(terms(name), " "))
    notice = literal_rows(spark, notices, ["label", "notice"]).select("label", terms(F.col("notice")).alias("words"), names.alias("names"))
    rows = notice.collect()  # as many as there are notices
    vocabulary = sorted({w for r in rows for w in r["words"]})
    docs = docs.select("doc_id", terms(F.col("text")).alias("words"))
    seen = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word")).groupBy("word").count()
    count = {r["word"]: r["count"] for r in seen.collect()}  # as many as the notices have words
    order = sorted(vocabulary, key=lambda w: (count.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}

    index = []
    for r in rows:
        own = sorted(set(r["words"]), key=place.__getitem__)
        need = math.ceil(contained * len(own) - 1e-9)
        step = (len(r["words"]) + 1) // 2
        named = "|".join(f" {name} " for name in r["names"])
        index += [(w, r["label"], " ".join(own), named, i, need, step) for i, w in enumerate(own[: len(own) - need + 1])]
    prefixes = literal_rows(spark, index, ["word", "label", "notice_words", "names", "notice_place", "need", "step"])
    prefixes = prefixes.withColumns({"notice_words": F.split("notice_words", " "), "names": F.split("names", "[|]")})

    # A word lies in the run that begins at or before it and in the three before that.
    shared = docs.select("doc_id", "words", F.posexplode("words").alias("at", "word")).join(F.broadcast(prefixes), "word")
    last = F.floor(F.col("at") / F.col("step")).cast("int")
    shared = shared.withColumn("run", F.explode(F.sequence(F.greatest(last - 3, F.lit(0)), last)))
    run = F.slice("words", F.col("run") * F.col("step") + 1, 4 * F.col("step"))
    shared = shared.select("doc_id", "word", "label", "notice_words", "names", "notice_place", "need", run.alias("run"))
    shared = shared.withColumn("words", F.array_intersect(F.array(*map(F.lit, order)), F.col("run")))  # rarest first
    left = 1 + F.least(F.size("words") - F.array_position("words", F.col("word")), F.size("notice_words") - 1 - F.col("notice_place"))
    shared = shared.where((F.size("words") >= F.col("need")) & (left >= F.col("need")))
    both = F.size(F.array_intersect("words", "notice_words"))
    text = F.concat(F.lit(" "), F.array_join("run", " "), F.lit(" "))
    named = F.forall("names", lambda name: F.contains(text, name))
    return shared.where((both >= F.col("need")) & named).select("doc_id", "label", (both / F.size("notice_words")).alias("containment"))


def license_labels(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, contained: float = CONTAINED) -> DataFrame:
    """The columns of with_phrases, labels (of phrases and notices) and score of documents (doc_id, text).

    The score is 1 for a phrase, else the highest containment of a matching notice, or 0.
    """
    docs = docs.select("doc_id", "text")
    found = notice_matches(docs.where("doc_id is not null"), notices, contained)
    found = stored(found.groupBy("doc_id").agg(F.collect_set("label").alias("similar"), F.max("containment").alias("containment")))
    labels = F.array_sort(F.array_union("base_labels", F.coalesce("similar", F.array().cast("array<string>"))))
    score = F.when(F.col("n_base") > 0, F.lit(1.0)).otherwise(F.coalesce("containment", F.lit(0.0)))
    return with_phrases(docs).join(broadcast_if_small(found), "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), score.alias("score")
    )
