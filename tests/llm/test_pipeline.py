"""Pipeline stages on documents with missing, repeated and clashing ids. All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline as CP

SCHEMA = "doc_id long, text string, n_chars long"


def words(name: str, n: int) -> str:
    return " ".join(f"{name}{i}" for i in range(n))


def table_of(spark, rows):
    return spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA).repartition(3)


def rows_of(docs):
    assert docs.columns == ["doc_id", "text", "n_chars"]
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_benchmark_copies_without_an_id_are_dropped(spark, scratch):
    item = words("item", 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table_of(spark, [(None, item), (None, words("a", 40)), (7, item), (7, words("b", 40)), (8, words("c", 40))])
    assert rows_of(CP.drop_contaminated(spark, docs, scratch)) == [(7, words("b", 40)), (8, words("c", 40)), (None, words("a", 40))]


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    a, b, c, d = (words(name, 60) for name in "abcd")
    docs = table_of(spark, [(1, a), (2, b), (2, b), (2, b), (3, a), (3, c), (None, d), (None, d), (None, c)])
    assert rows_of(CP.drop_near_duplicates(spark, docs, scratch)) == [(1, a), (2, b), (3, c), (None, d)]


def test_passages_are_cut_from_their_own_row(spark, scratch):
    shared, b, c = words("s", 60), words("b", 20), words("c", 20)
    docs = table_of(spark, [(1, shared), (2, f"{b} {shared}"), (2, c), (None, f"{shared} {c}")])
    found = CP.cut_repeated_passages(spark, docs, scratch)
    assert [(i, t.strip()) for i, t in rows_of(found)] == [(1, shared), (2, b), (2, c), (None, c)]
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect())


def test_each_text_is_encoded_once(spark, scratch):
    docs = table_of(spark, [(1, "one text"), (2, ""), (3, "don't  stop")])
    found = CP.tokenize(spark, docs, scratch)
    steps = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "EvalPython" in line]
    assert found.columns == [*docs.columns, "token_ids", "n_tokens", "decodes"]
    assert all(r["decodes"] and r["n_tokens"] * 4 == len(r["token_ids"]) for r in found.collect())
    assert sum(line.split("], [")[0].count("encode") for line in steps) == 1
