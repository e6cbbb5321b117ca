"""Token files: documents in ascending order of id, entropy-coded with a static range asymmetric numeral system.

A store is a Parquet table of frames. A frame holds a run of whole documents
and one frequency table that its blocks share. Each block is coded on its own by
``LANES`` interleaved coders. Every ``STRIDE`` steps a checkpoint keeps the
coders' states and the place in the block's words, with a checksum of the words
up to the next one, so a reader decodes all stretches at once and can start at any.

    part, frame       place of the frame: partition in order of ids, number within it
    tokens_before     tokens of the same part before this frame
    doc_ids, lengths  the documents and their numbers of tokens
    symbols, shares   token ids that occur, and their frequencies; these add up to a power of two
    blocks            words, states, places, checks
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroledger.llm.arrays import binary_array, ragged, text_slices
from aeroledger.llm.bpe import PieceCache, byte_letters, encode_texts

LANES, STRIDE, BLOCK_TOKENS, FRAME_TOKENS = 256, 256, 1 << 18, 1 << 20
Encoder = Callable[[pa.Array], Iterator[np.ndarray]]  # token ids of every text, one array each
WORD, LOW = np.uint64(32), np.uint64(1 << 31)

FRAME_SCHEMA = (
    "part int, frame int, tokens_before long, doc_ids array<long>, lengths array<long>, symbols array<int>, shares array<int>,"
    " blocks array<struct<words: binary, states: binary, places: array<int>, checks: array<long>>>"
)


def shares_of(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least one that add up to a power of two and follow the counts."""
    total = 1 << max(18, len(counts).bit_length() + 2)
    shares = np.maximum(1, counts * total // counts.sum()).astype(np.int64)
    excess = int(shares.sum()) - total
    if excess < 0:
        shares[shares.argmax()] -= excess
    while excess > 0:  # take from the frequent ones in proportion
        room = shares - 1
        cut = np.minimum(room, -(-room * excess // room.sum()))
        cut = np.diff(np.minimum(np.cumsum(cut), excess), prepend=0)
        shares -= cut
        excess -= int(cut.sum())
    return shares


def encode_frame(ids: np.ndarray) -> dict:
    """Frequency table and coded blocks of a run of token ids."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    which, counts = (np.cumsum(counts > 0, dtype=np.int32) - 1)[ids], counts[symbols]
    shares = shares_of(counts)
    scale = np.uint64(int(shares.sum()).bit_length() - 1)
    before = (np.cumsum(shares) - shares).astype(np.uint64)
    share = shares.astype(np.uint64)
    blocks = max(1, round(len(ids) / BLOCK_TOKENS))
    steps = -(-len(ids) // (blocks * LANES))
    padded = np.full(blocks * steps * LANES, counts.argmax(), np.int32)
    padded[: len(ids)] = which
    padded = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    state = np.full((blocks, LANES), LOW, np.uint64)
    words, full = np.zeros(padded.shape, np.uint32), np.zeros(padded.shape, bool)
    states = np.zeros((blocks, -(-steps // STRIDE), LANES), np.uint64)
    for step in range(steps - 1, -1, -1):  # the last token goes in first and comes out last
        symbol = padded[step]
        f = share[symbol]
        out = state >= f << (np.uint64(63) - scale)
        words[step], full[step] = state, out
        state = np.where(out, state >> WORD, state)
        times = state // f
        state = (times << scale) + (state - times * f) + before[symbol]
        if step % STRIDE == 0:
            states[:, step // STRIDE] = state
    coded = []
    for b in range(blocks):
        own = words[:, b][full[:, b]].astype("<u4")
        places = np.concatenate([[0], np.cumsum(full[:, b].sum(1))])[::STRIDE][: states.shape[1]]
        checks = [zlib.crc32(own[a:z].tobytes()) for a, z in zip(places, [*places[1:], len(own)])]
        coded.append({"words": own.tobytes(), "states": states[b].astype("<u8").tobytes(), "places": places.tolist(), "checks": checks})
    return {"symbols": symbols.tolist(), "shares": shares.tolist(), "blocks": coded}


def decode_frame(symbols: np.ndarray, shares: np.ndarray, blocks: list[dict], count: int) -> np.ndarray:
    """The first count token ids of a frame; raises ValueError where a checksum fails."""
    scale = np.uint64(int(shares.sum()).bit_length() - 1)
    slots = np.repeat(np.arange(len(symbols), dtype=np.int32), shares)
    before, share = (np.cumsum(shares) - shares).astype(np.uint64), shares.astype(np.uint64)
    words, place, state, base = [], [], [], 0
    for b in blocks:
        own = np.frombuffer(b["words"], "<u4")
        for a, z, check in zip(b["places"], [*b["places"][1:], len(own)], b["checks"]):
            if zlib.crc32(own[a:z].tobytes()) != check:
                raise ValueError("a block of the token store is damaged: its checksum differs")
        words.append(own)
        place += [base + p for p in b["places"]]
        state.append(np.frombuffer(b["states"], "<u8").reshape(-1, LANES))
        base += len(own)
    stream, place = np.concatenate([*words, np.zeros(LANES, np.uint32)]), np.array(place)
    state = np.concatenate(state)
    steps = -(-count // (len(blocks) * LANES))
    per_block = len(state) // len(blocks)
    last = steps - STRIDE * (per_block - 1)  # steps of the last stretch of a block
    out = np.zeros((len(state), min(steps, STRIDE), LANES), np.int32)
    short = np.arange(len(state)) % per_block == per_block - 1
    running = np.arange(len(state))
    mask = np.uint64((1 << int(scale)) - 1)
    for step in range(out.shape[1]):
        if step == last and last < out.shape[1]:
            running, state, place = running[~short], state[~short], place[~short]
        slot = state & mask
        symbol = slots[slot.view(np.int64)]
        out[running, step] = symbol
        state = share[symbol] * (state >> scale) + slot - before[symbol]
        need = state < LOW
        taken = np.cumsum(need, 1)
        more = stream[np.minimum(place[:, None] + taken - 1, len(stream) - 1)]
        state = np.where(need, state << WORD | more, state)
        place = place + taken[:, -1]
    out = out.reshape(len(blocks), -1, LANES)[:, :steps] if per_block * out.shape[1] >= steps else out
    return symbols[out.reshape(-1)[:count]]


def library_tokens(spark: SparkSession, path: str, end_id: int) -> Encoder:
    """An encoder that gives the tokenizers library's ids of each text, then end_id.

    The library's merging is called once for each distinct piece of text that a worker meets.
    """
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    special = {t.content: i for i, t in model.get_added_tokens_decoder().items()}
    shared = spark.sparkContext.broadcast((model.to_str(), special))
    state: dict = {}

    def encode(texts: pa.Array) -> Iterator[np.ndarray]:
        if not state:
            merges = Tokenizer.from_str(shared.value[0]).model
            letters = {byte: letter for letter, byte in byte_letters().items()}
            spelling = {byte: ord(letter) for byte, letter in letters.items()}

            def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
                found = [[t.id for t in merges.tokenize(p.encode().decode("latin-1").translate(spelling))] for p in pieces]
                counts = np.fromiter(map(len, found), np.int64, len(found))
                return np.fromiter((i for ids in found for i in ids), np.int32, int(counts.sum())), counts

            state["pieces"] = PieceCache(encode_pieces)
        for first, last, _, _ in text_slices(texts):
            rows = texts.slice(first, last - first).fill_null("").to_pylist()
            ids, counts = encode_texts(rows, shared.value[1], state["pieces"])
            ended = np.full(len(ids) + len(rows), end_id, "<u4")
            ended[ragged(np.cumsum(counts + 1) - counts - 1, counts)] = ids
            yield from np.split(ended, np.cumsum(counts + 1)[:-1])

    return encode


def write_tokens(docs: DataFrame, encode: Encoder, path: str) -> None:
    """Write the encoded texts of documents (doc_id, text) in ascending order of doc_id.

    Null ids come first, and rows of equal id in no set order. Texts are sorted
    before they are encoded, so only they are shuffled.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    arrow = pa.schema(
        [("part", pa.int32()), ("frame", pa.int32()), ("tokens_before", pa.int64()), ("doc_ids", pa.list_(pa.int64()))]
        + [("lengths", pa.list_(pa.int64())), ("symbols", pa.list_(pa.int32())), ("shares", pa.list_(pa.int32()))]
        + [("blocks", pa.list_(pa.struct([("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int32())), ("checks", pa.list_(pa.int64()))])))]
    )

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, frame, before = TaskContext.get().partitionId(), 0, 0
        docs: list = []
        held: list[np.ndarray] = []

        def close() -> pa.RecordBatch:
            nonlocal frame, before
            ids = np.concatenate(held)
            row = {"part": part, "frame": frame, "tokens_before": before, "doc_ids": docs[:], "lengths": [len(x) for x in held]}
            row |= encode_frame(ids) if len(ids) else {"symbols": [], "shares": [], "blocks": []}
            frame, before = frame + 1, before + len(ids)
            docs.clear()
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        size = 0
        for batch in batches:
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                docs.append(doc)
                held.append(ids)
                size += len(held[-1])
                if size >= FRAME_TOKENS:
                    yield close()
                    size = 0
        if docs:
            yield close()

    ordered.mapInArrow(frames, FRAME_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it) and ids of every document in the store."""
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    parts = frames.groupBy("part").agg(F.sum(size).alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition that the writer used.
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                f = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = np.array(f["lengths"].as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = np.zeros(0, "<u4")
                if len(ends) and ends[-1]:
                    symbols, shares = (np.array(f[k].as_py(), np.int64) for k in ("symbols", "shares"))
                    ids = decode_frame(symbols, shares, f["blocks"].as_py(), int(ends[-1])).astype("<u4")
                starts = f["part_start"].as_py() + f["tokens_before"].as_py() + ends - lengths
                step = 2000
                for a in range(0, len(ends), step):
                    texts = [ids[e - n : e].tobytes() for e, n in zip(ends[a : a + step].tolist(), lengths[a : a + step].tolist())]
                    columns = [f["doc_ids"].values[a : a + step], pa.array(starts[a : a + step]), binary_array(texts)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    return frames.join(F.broadcast(parts), "part").mapInArrow(documents, "doc_id long, start long, ids binary")
