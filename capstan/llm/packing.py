"""Pack tokenised documents into fixed-length sequences with a controlled source mixture.

Every source is a queue of documents, served by deficit round-robin: each sequence gives
every queue a credit of its target share of the tokens, and a queue sends its next
document once its credits cover it. What a queue has not sent yet stays to its credit, so
proportions hold over long runs of sequences. Documents are sent whole: a very long one
fills the sequences that it spans alone. The round
in which a document is sent follows from the tokens queued before it, so the whole
schedule is two distributed running totals, without a task that sees a whole queue.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm.running_totals import hash_range, with_running_total
from capstan.llm.storage import stored

# How byte-level tokenizers split a text, with runs that never give characters back.
SPLIT = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
# No token crosses a single space from the left, so that long texts can be cut there.
CUT = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARACTERS = 1 << 22
# Parts of a queue that are summed in separate tasks, and rounds in a part of the order.
RANGE_BITS = 12
ROUNDS_PER_PART = 4096
# Token ids in an output batch of the packing stage, at most (one document may exceed it).
BATCH_BYTES = 1 << 24


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, the others for the rest in turn.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds:
    """Token ids of texts as little-endian 32-bit integers, ended by ``end_id``.

    The ids are those of the tokenizer file. Where it describes a byte-level BPE whose merges
    are numbered in their order, a faster encoder with the same vocabulary finds them.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as handle:
            parts = json.load(handle)
        self.special = [t["content"] for t in parts.get("added_tokens", [])]
        self.fast = self.fast_encoding(parts)
        self.end = np.array([end_id], "<u4").tobytes()

    def fast_encoding(self, parts: dict):
        """The encoder for ordinary text, or None if the file asks for anything else."""
        import tiktoken

        split, model = parts.get("pre_tokenizer") or {}, parts["model"]
        if (split.get("type") != "ByteLevel" or not split.get("use_regex", True)
                or split.get("add_prefix_space") or parts.get("normalizer")
                or model.get("type", "BPE") != "BPE" or model.get("dropout")
                or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")):
            return None
        vocabulary = model["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        merged = [vocabulary[left + right] for left, right in merges]
        if any(later <= earlier for earlier, later in zip(merged, merged[1:])):
            return None
        of = byte_values()
        ranks = {bytes(of[c] for c in token): number for token, number in vocabulary.items()
                 if token not in self.special}
        return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks,
                                 special_tokens={})

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.fast is None or any(token in text for token in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes() + self.end
        found, at = [], 0
        while at < len(text):
            cut = CUT.search(text, at + BLOCK_CHARACTERS)
            end = cut.start() if cut else len(text)
            found.append(self.fast.encode_to_numpy(text[at:end], disallowed_special=())
                         .astype("<u4").tobytes())
            at = end
        return b"".join(found) + self.end


@lru_cache(maxsize=1)
def token_ids(tokenizer_file: str, end_id: int) -> TokenIds:
    return TokenIds(tokenizer_file, end_id)


def tokenised(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str, text_col: str,
              source_col: str) -> DataFrame:
    """Token ids of every document as 16-bit integers (32-bit above 65,535), stored once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        tokenizer = token_ids(tokenizer_file, end_id)
        for batch in batches:
            start = 0
            while start < len(batch):
                ids, wide, counts, held = [], [], [], 0
                while start + len(ids) < len(batch) and held < BATCH_BYTES:
                    found = np.frombuffer(
                        tokenizer.encode(batch.column(2)[start + len(ids)].as_py()), "<u4")
                    wide.append(bool(found.max() > 0xFFFF))
                    ids.append(found.astype("<u4" if wide[-1] else "<u2").tobytes())
                    counts.append(len(found))
                    held += len(ids[-1])
                rows = batch.slice(start, len(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), rows.column(3), pa.array(counts, pa.int64()),
                     pa.array(wide), pa.array(ids, pa.binary())],
                    names=["id", "source", "draw", "doc_tokens", "wide", "ids"])
                start += len(ids)

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw"))
    encoded = rows.mapInArrow(encode, f"id {kind}, source string, draw long, doc_tokens long, "
                                      "wide boolean, ids binary")
    return stored(encoded.withColumn("row_id", F.monotonically_increasing_id()), "token-ids")


def schedule(queued: DataFrame, length: int, shares: dict[str | None, float] | None) -> DataFrame:
    """Place documents in one stream: ``row_id, start_at`` (tokens before it).

    ``queued`` has ``row_id, source, doc_tokens, draw``; a queue is in the order of ``draw``, a
    hash of the document, so reruns place documents alike. ``shares`` are target proportions of
    tokens by source; by default each source's own share of all tokens, so that all
    queues end together. A source without a share is served last.
    """
    keyed = queued.select("row_id", "doc_tokens", F.col("draw").alias("_random"), F.concat(
        F.when(F.col("source").isNull(), "-").otherwise("+"),
        F.coalesce("source", F.lit(""))).alias("queue"))
    totals = keyed.groupBy("queue").agg(F.sum("doc_tokens").alias("_queue_tokens"))
    if shares is None:
        credit = F.col("_queue_tokens") / F.sum("_queue_tokens").over(Window.partitionBy())
    else:
        given = {("-" if s is None else "+" + s): w / sum(shares.values())
                 for s, w in shares.items()}
        credit = F.coalesce(*[F.when(F.col("queue") == q, F.lit(float(w)))
                              for q, w in given.items()], F.lit(1e-9))
    credits = totals.select("queue", (credit * length).alias("_credit"))

    order = keyed.withColumn("_range", hash_range("_random", RANGE_BITS))
    in_queue = with_running_total(order, "doc_tokens", ["queue"], "_range",
                                  ["_random", "row_id"], "_queued")
    sent = (in_queue.join(credits, "queue")
            .withColumn("_round", F.ceil((F.col("_queued") + F.col("doc_tokens"))
                                         / F.col("_credit")))
            .select("row_id", "doc_tokens", "queue", "_queued", "_round",
                    F.floor(F.col("_round") / ROUNDS_PER_PART).alias("_part"),
                    F.lit(0).alias("_all")))
    return with_running_total(stored(sent, "packing-rounds"), "doc_tokens", ["_all"], "_part",
                              ["_round", "queue", "_queued"], "start_at").select(
                                  "row_id", "start_at")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 1024, end_id: int = 0,
         shares: dict[str | None, float] | None = None, id_col: str = "doc_id",
         text_col: str = "text", source_col: str = "source", with_ids: bool = True) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, cut where one is full.

    One row per piece: ``id_col, start`` (tokens of the document before it), ``length,
    ids_crc32`` (of its ids as unsigned little-endian 32-bit integers), ``doc_tokens,
    sequence_id, offset`` (its place in the sequence) and, with ``with_ids``, ``ids`` (array
    of ints). Each document ends with ``end_id``, also an empty or null one, so that it has
    a piece. Only the last sequence can need padding. Rows with equal ids are packed each.
    """
    tokens = tokenised(docs, tokenizer_file, end_id, id_col, text_col, source_col)
    places = schedule(tokens.select("row_id", "source", "doc_tokens", "draw"), length, shares)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: dict[str, list] = {name: [] for name in (
                "id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")}
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                doc, count, wide, packed, place = row
                ids = np.frombuffer(packed, "<u4" if wide else "<u2").astype("<u4")
                start = 0
                while start < count:
                    sequence, offset = divmod(place + start, length)
                    piece = ids[start:start + length - offset]
                    for name, value in zip(pieces, (
                            doc, start, len(piece), zlib.crc32(piece), count, sequence, offset,
                            piece.astype(np.int32) if with_ids else None)):
                        pieces[name].append(value)
                    start += len(piece)
            yield pa.RecordBatch.from_pydict(pieces, schema=pa.schema(
                [("id", batch.schema.field(0).type)]
                + [(name, pa.int64()) for name in list(pieces)[1:-1]]
                + [("ids", pa.list_(pa.int32()))]))

    kind = docs.schema[id_col].dataType.simpleString()
    placed = (tokens.select("row_id", "id", "doc_tokens", "wide", "ids").join(places, "row_id")
              .select("id", "doc_tokens", "wide", "ids", "start_at"))
    packed = placed.mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, "
                               "doc_tokens long, sequence_id long, offset long, ids array<int>")
    packed = packed.withColumnRenamed("id", id_col)
    return packed if with_ids else packed.drop("ids")
