"""From raw documents to clean, tokenized ones.

Each stage gets the documents that the one before it left, and returns them with
the columns they came with; the last adds their tokens. Stages that compare
documents tell them apart by a key of each row, so documents without an id, or with
one that others have too, are judged by their own text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.bpe import BytePairCodec
from aeroledger.llm.decontaminate import contamination
from aeroledger.llm.host_rules import judge_documents
from aeroledger.llm.near_dedup import near_duplicates
from aeroledger.llm.queries import is_contaminated, table, vocabulary_path
from aeroledger.llm.repeats import cut, repeated_passages
from aeroledger.llm.storage import broadcast_if_small, delete_table, kept, new_table, passing_tables, stored, write_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """row_key, which differs in every row and follows the order of the ids, and doc (the row itself).

    Ids serve as keys where every row has one of its own. Otherwise all rows are written
    once to number them; rows without an id come last.
    """
    row = F.struct("*").alias("doc")
    n, known, different = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if n == known == different:
        return docs.select(F.col("doc_id").cast("long").alias("row_key"), row)
    rows = stored(docs.select(row).withColumn("row", F.monotonically_increasing_id()))
    order = rows.select("doc.doc_id", "row").orderBy(F.col("doc_id").asc_nulls_last(), "row")
    order = stored(order.select("row", F.monotonically_increasing_id().alias("row_key")))
    return rows.join(broadcast_if_small(order), "row").select("row_key", "doc")


def by_row(keyed: DataFrame) -> DataFrame:
    """The texts with their row keys as ids."""
    return keyed.select(F.col("row_key").alias("doc_id"), "doc.text")


def without_rows(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The rows whose keys aren't among the ids found, a stored table."""
    return keyed.join(broadcast_if_small(found.select(F.col("doc_id").alias("row_key"))), "row_key", "left_anti").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, for themselves or for their source."""
    return judge_documents(docs, docs.columns).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    keyed = with_row_keys(docs)
    with passing_tables(spark):
        copies = kept(near_duplicates(by_row(keyed)).where("doc_id != component_id").select("doc_id"))
    return without_rows(keyed, copies)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; n_chars follows the text."""
    keyed = with_row_keys(docs)
    removed = repeated_passages(by_row(keyed)).withColumnRenamed("doc_id", "row_key")
    joined = keyed.join(broadcast_if_small(removed), "row_key", "left").withColumn("cut", cut(F.when(F.col("removed").isNotNull(), F.col("doc.text")), "removed"))
    text = F.col("cut")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(*[F.when(text.isNotNull(), new[c]).otherwise(F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in the benchmark."""
    keyed = with_row_keys(docs)
    with passing_tables(spark):
        found = kept(contamination(by_row(keyed), table(spark, folder, "benchmark")).where(is_contaminated()).select("doc_id"))
    return without_rows(keyed, found)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids, their number, and whether they decode to the text again."""
    codec = BytePairCodec(spark, vocabulary_path())
    found = codec.encode_exactly("text")
    encoded = docs.withColumns({"token_ids": found["ids"], "decodes": found["exact"]})
    return encoded.select(*docs.columns, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "decodes")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in folder. What a stage leaves is deleted once the next one is written."""
    docs, before = table(spark, folder, "documents"), None
    for _, stage in STAGES:
        path = new_table(spark)
        with passing_tables(spark):
            docs = write_table(stage(spark, docs, folder), path)
        if before:
            delete_table(spark, before)
        before = path
    return docs
