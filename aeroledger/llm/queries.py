"""Ready-made jobs over a folder of tables, each returning one row per document or page.

Long results are given as digests, so that runs are easy to compare.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.bpe import BytePairCodec
from aeroledger.llm.decontaminate import contamination
from aeroledger.llm.host_rules import judge_documents
from aeroledger.llm.licenses import license_labels
from aeroledger.llm.near_dedup import NearDuplicates, near_duplicates
from aeroledger.llm.repeats import without_repeats
from aeroledger.llm.text_columns import blank_words
from aeroledger.llm.token_store import library_tokens, read_tokens, write_tokens
from aeroledger.llm.url_filter import judge_urls
from aeroledger.llm.whitening import whiten
from aeroledger.session import shared_work_dir

URL_BLOCK = ["net/", "example.com/de/"]
URL_ALLOW = ["example.net/en/", "org/fr/"]


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_digest(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, from phrases and similar notices."""
    found = license_labels(table(spark, folder, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to a compressed store, and read back where each lies, with a checksum."""
    path = f"{shared_work_dir(spark)}/llm/tokens-{uuid4().hex}"
    write_tokens(table(spark, folder, "documents"), library_tokens(spark, vocabulary_path(), end_id=0), path)
    found = read_tokens(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark too; contaminated from a twentieth of its words on."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        text_digest(F.array_join("items", ",")).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    codec = BytePairCodec(spark, vocabulary_path())
    encoded = table(spark, folder, "documents").select("doc_id", codec.encode("text").alias("ids"))
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), text_digest(codec.decode("ids")).alias("decoded_sha256")
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the smallest id of each is kept."""
    found = near_duplicates(table(spark, folder, "documents"), NearDuplicates(words=4))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages of 50 words and more that earlier ones hold."""
    found = without_repeats(table(spark, folder, "documents"))
    words = F.array_join(blank_words(F.col("text")), " ")
    return found.select("doc_id", "n_words", "n_removed", text_digest(words).alias("kept_sha256"))


def judge_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict from them and from its source's record."""
    return judge_documents(table(spark, folder, "documents"), ["doc_id"])


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The allow or block rule that decides on every page's URL."""
    judge = judge_urls(spark, URL_BLOCK, URL_ALLOW)
    return table(spark, folder, "pages").select("page_id", judge("url").alias("found")).select("page_id", "found.*")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whiten(table(spark, folder, "embeddings"))
