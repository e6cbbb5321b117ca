"""Conversations as one training text each, with a mask of what counts for the loss.

Every block of adjacent turns with one role is written as

    <s>role</s>first text<+>second text</e>

``<`` inside a role or text is written ``<<>``, so no text can pass for a mark and
every format can be read back. Only Spark expressions are used. The loss mask
covers what the assistant says, without marks.

Turns are ordered by number (null first), then role and text. Rows that repeat
stay turns of their own. A null role or text counts as an empty one, and each row
without a conversation id is a conversation of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.text_columns import let, running_sums

START, MIDDLE, NEXT, END, ESCAPED = "<s>", "</s>", "<+>", "</e>", "<<>"


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<"), F.lit(ESCAPED))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit(ESCAPED), F.lit("<"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, formatted, and loss (array of first character, from 0, and length) of the rows (conv_id, turn, role, text)."""
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    apart = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    sorted_turns = turns.groupBy("conv_id", apart.alias("apart")).agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def merged(turns: Column) -> Column:
        """Adjacent turns of one role as blocks of role and texts."""
        starts = F.array_remove(F.transform(turns, lambda t, i: F.when((i > 0) & (F.get(turns, i - 1)["role"] == t["role"]), -1).otherwise(i)), -1)

        def block(starts: Column) -> Column:
            def own(start: Column, i: Column) -> Column:
                texts = F.slice(turns, start + 1, F.coalesce(F.get(starts, i + 1), F.size(turns)) - start)
                return F.struct(F.get(turns, start)["role"].alias("role"), F.transform(texts, lambda t: t["text"]).alias("texts"))

            return F.transform(starts, own)

        return let(starts, block)

    # Marks and texts in the order in which they are written, each with whether it counts for the loss.
    def pieces(block: Column) -> Column:
        def piece(text: Column, counts: Column) -> Column:
            return F.struct(text.alias("text"), counts.alias("counts"))

        no = F.lit(False)
        texts = F.transform(
            block["texts"],
            lambda t, i: F.array(piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), no), piece(escape(t), block["role"] == "assistant")),
        )
        head = F.array(piece(F.concat(F.lit(START), escape(block["role"]), F.lit(MIDDLE)), no))
        return F.concat(head, F.flatten(texts), F.array(piece(F.lit(END), no)))

    written = sorted_turns.select("conv_id", let(F.col("turns"), merged).alias("blocks")).select("conv_id", F.flatten(F.transform("blocks", pieces)).alias("pieces"))

    def spans(ends: Column) -> Column:
        def span(p: Column, i: Column) -> Column:
            length = F.length(p["text"]).cast("long")
            return F.when(p["counts"], F.struct((F.get(ends, i) - length).alias("first"), length.alias("length")))

        return F.array_compact(F.transform("pieces", span))

    ends = running_sums(F.transform("pieces", lambda p: F.length(p["text"]).cast("long")))
    text = F.array_join(F.transform("pieces", lambda p: p["text"]), "")
    return written.select("conv_id", text.alias("formatted"), let(ends, spans).alias("loss"))


def read_turns(formatted: Column | str) -> Column:
    """The turns of a formatted text, merged ones apart again: array of role and text."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted

    def turns(block: Column) -> Column:
        parts = F.split(block, MIDDLE, 2)
        role = unescape(F.substring(parts[0], len(START) + 1, 1 << 30))
        return F.transform(F.split(parts[1], r"<\+>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, END, -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def loss_texts(formatted: Column | str, loss: Column | str) -> Column:
    """What the loss mask covers: array of texts."""
    formatted = F.col(formatted) if isinstance(formatted, str) else formatted
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["first"].cast("int") + 1, s["length"].cast("int"))))
