"""Chat texts, archives, URL rules and the pipeline. Turns, pages and damage are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aeroledger.llm.chat import format_conversations, loss_texts, read_turns
from aeroledger.llm.fixity import audit, warc_records
from aeroledger.llm.url_filter import judge_urls, split_url


def test_chats_can_be_read_back(spark):
    random.seed(2)
    marks = ["<", "<<>", ">", "+", "/", "s", "e", "<+>", "</e>", "</s>", "<s>", "é🙂", "\n"]
    rows = [
        (c, t, random.choice(["user", "assistant", "<s>", None]), random.choice([None, "", "".join(random.choices(marks, k=6))]))
        for c in range(80)
        for t in range(random.randint(1, 9))
    ]
    rows += [(500, t, "user" if t % 3 else "assistant", f"text {t}") for t in range(1000)]
    rows += rows[:5] + [(None, None, None, None)]  # repeated turns, and one without anything
    expected: dict = {}
    for c, t, role, text in rows:
        expected.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in found.select("conv_id", read_turns("formatted").alias("turns"), loss_texts("formatted", "loss").alias("loss")).collect():
        turns = [(role, text) for _, role, text in sorted(expected.pop(r["conv_id"]))]
        assert [(t["role"], t["text"]) for t in r["turns"]] == turns
        assert r["loss"] == [text for role, text in turns if role == "assistant"]
    assert not expected
    alone = spark.createDataFrame([(None, i, "user", "a") for i in range(3)], "conv_id long, turn long, role string, text string")
    assert format_conversations(alone).count() == 3 and format_conversations(alone.where("false")).count() == 0


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.range(3000).select(F.col("id").alias("page_id"), F.format_string("http://a/%s", "id").alias("url"), F.when(F.col("id") % 7 != 0, F.repeat(F.lit("x"), 400)).alias("html"))
    records = warc_records(pages, per_archive=1200).cache()
    lot = F.pmod(F.hash("archive", "offset"), F.lit(500))
    replica = records.where(lot != 0).withColumn("record", F.when(lot == 1, F.lit(b"bad")).otherwise(F.col("record")))
    replica = replica.unionByName(spark.createDataFrame([("new.warc", 0, b"r")], "archive string, offset long, record binary"))
    expected = {(r["archive"], r["offset"], r["fault"]) for r in records.select("archive", "offset", F.when(lot == 0, "missing").when(lot == 1, "changed").alias("fault")).where("fault is not null").collect()}
    assert {(r["archive"], r["offset"], r["fault"]) for r in audit(records, replica).collect()} == expected | {("new.warc", 0, "extra")}
    assert audit(records, records).count() == 0
    assert audit(records.where("false"), records.where("false")).count() == 0


def test_url_rules(spark):
    block, allow = ["net/", "example.com/de/", "a.org/x"], ["example.net/en/", "org/fr/", "b.a.org/"]

    def expected(url):
        host, path = split_url(url)
        fits = [(len(r), len(h), b, r) for rules, b in ((block, True), (allow, False)) for r in rules for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
        return (max(fits)[3], "block" if max(fits)[2] else "allow") if fits else (None, "allow")

    urls = [None, "", "x", "//net/", "http://net", "http://net/", "http://a.NET/x?y", "http://w.example.net/en", "http://w.example.net/en/", "http://example.com/de/x#a/b"]
    urls += ["http://xexample.com/de/", "http://a.org/fr/", "http://org/fr", "http://a.org/xyz/1", "http://b.a.org/x", "http://net?/", "http://net:80/", "http://.net/", "http://net./"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", judge_urls(spark, block, allow)("url").alias("v")).collect()
    assert [(r["v"]["rule"], r["v"]["verdict"]) for r in rows] == [expected(r["url"]) for r in rows]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, scratch, empty):
    """Every stage takes odd rows, and leaves a clean document alone."""
    words = [f"word{i}" for i in range(2000)]
    clean = {i: " ".join(words[i * 150 : i * 150 + 140]) for i in range(6)}
    rows = [(i, t, "en", "a", len(t)) for i, t in clean.items()]
    rows += [(10, clean[0] + " end", "en", "a", 1), (11, " ".join(words[1000:1080]) + "\n" + clean[1][:400], "en", None, 1), (12, None, None, None, None), (None, clean[5], "en", "b", 1)]
    rows += [(13, " ".join(words[1500:1600]), "en", "a", 1), rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("ids", F.lit(1))
    docs.where("false" if empty else "true").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words[1500:1550]))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    if empty:
        assert found == []
        return
    left = {r["doc_id"]: r["text"] for r in found}
    assert {i: left.get(i) for i in clean} == clean
    assert not {None, 10, 12, 13} & {*left}  # copies, an empty text and a benchmark passage
    assert all(r["decodes"] for r in found)
