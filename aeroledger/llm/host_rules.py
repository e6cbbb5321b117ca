"""Quality rules for documents and for the hosts they come from.

A document that fails the base rules goes. It also counts as a failure of its
host, as does one that fails a softer rule. A host's failure rate is shrunk
towards the others' by a beta prior fitted to all hosts, so a few bad pages don't
condemn a small host. Hosts above ``HOST_LIMIT`` lose all their documents.

Only DataFrame functions are used, and nothing is shuffled but counts by host.
A null text has no words. Documents without a host share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.storage import broadcast_if_small, stored
from aeroledger.llm.text_columns import BLANK_CHARACTERS, blank_words, count_characters, let

HOST_LIMIT = 0.8


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three which the text has at least twice."""

    def covered(runs: Column) -> Column:
        twice = F.filter(runs, lambda r, i: F.coalesce(r["run"] == F.get(runs, i + 1)["run"], F.lit(False)) | F.coalesce(r["run"] == F.get(runs, i - 1)["run"], F.lit(False)))
        places = F.sort_array(F.transform(twice, lambda r: r["at"]))
        # Each run adds the words up to the next one, three at most.
        return let(places, lambda p: F.aggregate(F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))), F.lit(0), lambda x, y: x + y))

    def runs(w: Column) -> Column:
        # A run is known by a 64-bit hash of its words.
        each = F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("run"), i.alias("at")))
        return let(F.sort_array(each), covered)

    return let(words, runs).cast("long")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (columns of these names are replaced)."""
    body = F.coalesce(text, F.lit(""))
    words = blank_words(body)
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, BLANK_CHARACTERS, "")) > 0)
    return docs.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.translate(body, BLANK_CHARACTERS, "")).cast("long"),
            "n_symbols": count_characters(body, "#*$%&|<>"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words),
        }
    )


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def soft_failed() -> Column:
    """Many symbols, many repeated lines, or words of unlikely length."""
    symbols = 10 * F.col("n_symbols") > F.col("n_words")
    lines = 10 * F.col("n_dup_lines") > F.col("n_words")
    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return symbols | lines | (length < 2) | (length > 15)


def judge_documents(docs: DataFrame, keep: list[str], host: str = "source", text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, the five measures, base_failed, host_rate and kept."""
    own = [F.col(c).alias(f"own_{i}") for i, c in enumerate(keep)]
    judged = with_measures(docs.select(*own, F.col(host).alias("host"), F.col(text).alias("body")), "body")
    judged = judged.withColumn("base_failed", base_failed()).withColumn("failed", base_failed() | soft_failed())
    judged = stored(judged.drop("body"))

    hosts = stored(judged.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("int")).alias("bad")))
    rate = F.col("bad") / F.col("n")
    mean, spread = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    # Moments of a beta distribution; without a spread between hosts all of them share one rate.
    weight = min(max(mean * (1 - mean) / spread - 1, 1.0), 1e6) if mean and spread else 1e6 if mean else 1.0
    shrunk = (F.col("bad") + F.lit((mean or 0.0) * weight)) / (F.col("n") + F.lit(weight))
    hosts = hosts.select(F.col("host").alias("judged_host"), shrunk.alias("host_rate"))
    judged = judged.join(broadcast_if_small(hosts), F.col("host").eqNullSafe(F.col("judged_host")))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "host_rate"]
    kept = ~F.col("base_failed") & (F.col("host_rate") <= HOST_LIMIT)
    return judged.select(*[F.col(f"own_{i}").alias(c) for i, c in enumerate(keep)], *measures, kept.alias("kept"))
