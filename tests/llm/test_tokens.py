"""The BPE codec and the token store against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aeroledger.llm.bpe import BytePairCodec
from aeroledger.llm.token_store import decode_frame, encode_frame, library_tokens, read_tokens, write_tokens


def texts() -> list[str | None]:
    random.seed(3)
    odd = [None, "", " ", "  a", "x  \n y\t\tz ", "\n's", "don't 'Tis 'll'd'", "\x00a\x00", "🙂 日本語 é", "ab" * 2000, "<|endoftext|>", "a <|endoftext|> b<|endoftext|>"]
    return odd + ["".join(random.choice("a'strelvmdé1 \n\t.!日") for _ in range(random.randint(0, 80))) for _ in range(500)]


@pytest.fixture(scope="module")
def expected(vocabulary) -> list[list[int]]:
    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts()], add_special_tokens=False)]


def table(spark):
    return spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string").repartition(5)


def test_codec_agrees_with_the_library_and_round_trips(spark, vocabulary, expected):
    codec = BytePairCodec(spark, vocabulary)
    rows = table(spark).withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == expected
    assert [r["back"] for r in rows] == [t or "" for t in texts()]


def test_ids_and_their_check_come_from_one_encoding(spark, vocabulary, expected):
    rows = table(spark).select("doc_id", BytePairCodec(spark, vocabulary).encode_exactly("text").alias("found")).orderBy("doc_id").collect()
    assert [np.frombuffer(r["found"]["ids"], "<u4").tolist() for r in rows] == expected
    assert all(r["found"]["exact"] for r in rows)


def test_store_returns_documents_in_order(spark, vocabulary, expected, scratch):
    write_tokens(table(spark), library_tokens(spark, vocabulary, end_id=0), f"{scratch}/tokens")
    rows = read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    ended = [ids + [0] for ids in expected]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == ended
    assert [r["start"] for r in rows] == np.cumsum([0] + [len(x) for x in ended])[:-1].tolist()


def test_empty_store(spark, vocabulary, scratch):
    write_tokens(table(spark).where("false"), library_tokens(spark, vocabulary, end_id=0), f"{scratch}/tokens")
    assert read_tokens(spark, f"{scratch}/tokens").count() == 0


@pytest.mark.parametrize("count", [1, 255, 257, 70_000, 600_001])
def test_frames_round_trip_and_notice_damage(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 50_000
    frame = encode_frame(ids)
    symbols, shares = np.array(frame["symbols"]), np.array(frame["shares"])
    assert (decode_frame(symbols, shares, frame["blocks"], count) == ids).all()
    words = bytearray(frame["blocks"][0]["words"])
    if words:
        words[-1] ^= 1
        frame["blocks"][0]["words"] = bytes(words)
        with pytest.raises(ValueError, match="damaged"):
            decode_frame(symbols, shares, frame["blocks"], count)


def test_extra_columns_stay(spark, vocabulary):
    codec = BytePairCodec(spark, vocabulary)
    rows = spark.createDataFrame([(1, "a b", "x")], "ids int, text string, texts string").withColumn("found", codec.encode("text"))
    assert rows.select("ids", "texts", F.octet_length("found").alias("n")).first() == (1, "x", 8)
