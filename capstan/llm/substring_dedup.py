"""Remove passages that repeat an earlier document, word for word.

A repeated window of ``WINDOW`` words always holds a whole block of ``BLOCK`` words that
starts at a multiple of ``BLOCK`` in the earlier document. So every document's fixed,
non-overlapping blocks are indexed, and probed with every window of ``BLOCK`` words. Hits are
then extended: all windows of ``WINDOW`` words around them are compared across documents,
which gives the repeats in full length.

Both comparisons run the same way. Documents are read in batches. A window that several
documents of a batch hold is settled there and sent on once, for the smallest document, so a
passage that a third of all documents share still makes only one entry per batch. Entries
meet in buckets of their hash, packed into arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.storage import stored
from capstan.llm.text import single_spaced, word_blocks

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
# Windows that a batch holds and that a bucket receives, about.
BATCH_WINDOWS = 1_500_000
BUCKET_WINDOWS = 3_000_000
# Bytes of text per word, for the number of buckets.
WORD_BYTES = 6

Windows = tuple[np.ndarray, np.ndarray]   # keys, and whether each is an indexed block


def word_hashes(text: str | None) -> np.ndarray:
    from xxhash import xxh64_intdigest

    parts = [np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
             for words in word_blocks(text, 0)]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of each run of ``width`` words."""
    count = max(len(words) - width + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(width if count else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + count]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def block_keys(words: np.ndarray, buckets: int) -> np.ndarray:
    """Short keys of all windows of ``BLOCK`` words: the bucket, then 32 bits of the hash.

    A chance match only adds windows to the exact comparison after it.
    """
    hashes = window_hashes(words, BLOCK)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return (bucket << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


def spans(starts: np.ndarray, width: int) -> np.ndarray:
    """Positions covered by a span of ``width`` from each marked start."""
    covered = np.zeros(len(starts) + width, np.int32)
    covered[:len(starts)] += starts
    covered[width:] -= starts
    return np.cumsum(covered[:-1]) > 0


def around(hits: np.ndarray, words: int) -> np.ndarray:
    """Starts of the windows of ``WINDOW`` words that hold a block hit."""
    reach = WINDOW - BLOCK + 1
    return spans(hits[::-1], reach)[::-1][reach - 1:][:max(words - WINDOW + 1, 0)]


def repeated_windows(rows: DataFrame, windows: Callable[..., Windows], buckets: int,
                     indexed: bool) -> DataFrame:
    """Windows that documents share: ``id, keys`` (packed 64-bit keys, several rows per id).

    ``windows`` makes a document's windows from its columns after ``id``. With ``indexed``,
    keys are short, and a document is told those of its own indexed blocks that another
    document has anywhere. Without, keys are whole hashes, and a document is told those that
    a document with a smaller id has. A bucket answers with one row per repeated window, so
    answers grow with the repeats, however many buckets there are.
    """
    def entries(ids: list[int], found: list[Windows]) -> Iterator[tuple]:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        ids = np.array(ids, np.int64)[order]
        keys = np.concatenate([found[i][0] for i in order])
        blocks = np.concatenate([found[i][1] for i in order])
        owner = np.repeat(ids, [len(found[i][0]) for i in order])
        _, first, same = np.unique(keys, return_index=True, return_inverse=True)
        shared = owner != owner[first[same]]
        if indexed:
            is_shared, is_block = np.zeros((2, len(first)), bool)
            is_shared[same[shared]] = True
            is_block[same[blocks]] = True
            shared = is_shared[same] & blocks
            # Whoever is told here needs no answer from the bucket.
            blocks[first] = is_block & ~is_shared
        yield from told(owner[shared], keys[shared])
        first.sort()
        high = keys[first] >> np.uint64(32)
        bucket = (high if indexed else (high * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)
        by_bucket = first[np.argsort(bucket, kind="stable")]
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        for number, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if end > start:
                part = by_bucket[start:end]
                holders, counts = np.unique(owner[part], return_counts=True)
                yield (number, None, keys[part].astype("<u4" if indexed else "<u8").tobytes(),
                       holders.tobytes(), counts.astype("<i4").tobytes(),
                       np.packbits(blocks[part]).tobytes())

    def told(owner: np.ndarray, keys: np.ndarray) -> Iterator[tuple]:
        order = np.argsort(owner, kind="stable")
        ids, starts = np.unique(owner[order], return_index=True)
        for number, part in zip(ids.tolist(), np.split(keys[order], starts[1:])):
            yield number % buckets, number, part.tobytes(), None, None, None

    def one_by_one(owner: np.ndarray, keys: np.ndarray) -> pa.Table:
        ends = np.arange(len(keys) + 1, dtype=np.int32) * 8
        packed = pa.Array.from_buffers(pa.binary(), len(keys), [
            None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(keys))])
        return pa.table({"id": pa.array(owner, pa.int64()), "keys": packed})

    names = ["bucket", "id", "keys", "holders", "counts", "blocks"]
    types = [pa.int64(), pa.int64()] + [pa.binary()] * 4

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, types)], names=names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        for batch in batches:
            for i in range(len(batch)):
                number, *columns = (column[i].as_py() for column in batch.columns)
                keys = windows(*columns)
                if len(keys[0]):
                    ids.append(number)
                    found.append(keys)
                    held += len(keys[0])
                if held >= BATCH_WINDOWS:
                    yield table(list(entries(ids, found)))
                    ids, found, held = [], [], 0
        if found:
            yield table(list(entries(ids, found)))

    def meet(group: pa.Table) -> pa.Table:
        answers = group.filter(pc.is_valid(group["id"])).select(["id", "keys"])
        packed = group.filter(pc.is_null(group["id"])).to_pylist()
        if packed:
            keys = np.concatenate([np.frombuffer(row["keys"], "<u4" if indexed else "<u8")
                                   for row in packed]).astype(np.uint64)
            if indexed:
                keys |= np.uint64(packed[0]["bucket"] << 32)
            owner = np.concatenate([np.repeat(np.frombuffer(row["holders"], np.int64),
                                              np.frombuffer(row["counts"], "<i4"))
                                    for row in packed])
            order = np.argsort(keys, kind="stable")
            keys, owner = keys[order], owner[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            least = np.minimum.reduceat(owner, starts)
            if indexed:
                blocks = np.concatenate([np.unpackbits(
                    np.frombuffer(row["blocks"], np.uint8),
                    count=int(np.frombuffer(row["counts"], "<i4").sum())) for row in packed])
                hit = least != np.maximum.reduceat(owner, starts)
                shared = np.repeat(hit, sizes) & (blocks[order] > 0)
            else:
                shared = owner > np.repeat(least, sizes)
            answers = pa.concat_tables([answers, one_by_one(owner[shared], keys[shared])])
        return answers

    sent = rows.mapInArrow(send, "bucket long, id long, keys binary, holders binary, "
                                 "counts binary, blocks binary")
    return sent.groupBy("bucket").applyInArrow(meet, "id long, keys binary")


def with_keys(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """Add each row's keys as ``told``: an array of binaries, null if there are none."""
    gathered = answers.groupBy("id").agg(F.collect_list("keys").alias("told"))
    return rows.join(gathered, "id", "left")


def marked(words_keys: np.ndarray, told: list[bytes] | None) -> np.ndarray:
    return np.isin(words_keys, np.frombuffer(b"".join(told or []), np.uint64))


def kept_words(text: str | None, removed: np.ndarray | None) -> Iterator[list[bytes]]:
    """The words that aren't removed, in lists of bounded size."""
    at = 0
    for words in word_blocks(text, 0):
        if removed is not None:
            part = removed[at:at + len(words)]
            at += len(words)
            words = [word for word, gone in zip(words, part.tolist()) if not gone]
        if words:
            yield words


def joined_digest(parts: Iterator[list[bytes]]) -> str:
    digest, space = hashlib.sha256(), b""
    for words in parts:
        digest.update(space + b" ".join(words))
        space = b" "
    return digest.hexdigest()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = True) -> DataFrame:
    """Remove every word in a window of 13 words that a document with a smaller id has too.

    One row per row of ``docs``: ``id_col, n_words, n_removed, kept_sha256`` and, with
    ``with_text``, ``kept_text``. Words are runs of characters other than ASCII white space,
    compared as they are; kept words are joined by one space. All windows are judged on the
    texts as given. A null text has no words. Rows with equal ids don't remove each other's
    words; rows with a null id keep all theirs. Ids must be integers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = ceil((size + 1) / WORD_BYTES / BUCKET_WINDOWS)

    def blocks(text: str) -> Windows:
        keys = block_keys(word_hashes(text), buckets)
        return keys, np.arange(len(keys)) % BLOCK == 0

    hits = repeated_windows(rows.filter("id is not null and text is not null"), blocks,
                            buckets, indexed=True)

    def review(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for number, text, told in zip(*[batch.column(name) for name in ("id", "text", "told")]):
                text, told = text.as_py(), told.as_py()
                if told:
                    words = word_hashes(text)
                    near = around(marked(block_keys(words, buckets), told), len(words))
                    if near.any():
                        out.append((number.as_py(), len(words), None, text,
                                    np.packbits(near).tobytes()))
                        continue
                count = sum(map(len, word_blocks(text, 0)))
                out.append((number.as_py(), count, joined_digest(word_blocks(text, 0)),
                            text if with_text else None, None))
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()))],
                names=["id", "n_words", "kept_sha256", "text", "near"])

    reviewed = stored(with_keys(rows, hits).select("id", "text", "told").mapInArrow(
        review, "id long, n_words long, kept_sha256 string, text string, near binary"),
        "repeat-candidates")
    candidates = reviewed.filter("near is not null")

    def long_windows(text: str, near: bytes) -> Windows:
        keys = window_hashes(word_hashes(text), WINDOW)
        keys = np.unique(keys[np.unpackbits(np.frombuffer(near, np.uint8),
                                            count=len(keys)).astype(bool)])
        return keys, np.zeros(len(keys), bool)

    repeats = repeated_windows(candidates.select("id", "text", "near"), long_windows, buckets,
                               indexed=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for number, text, told in zip(*batch.columns):
                text, told = text.as_py(), told.as_py()
                words = word_hashes(text)
                removed = spans(marked(window_hashes(words, WINDOW), told), WINDOW)
                removed = removed[:len(words)]
                kept = b" ".join(b" ".join(part) for part in kept_words(text, removed)).decode() \
                    if with_text else None
                out.append((number.as_py(), len(words), int(removed.sum()),
                            joined_digest(kept_words(text, removed)), kept))
            columns = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, (
                    pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                names=["id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    changed = with_keys(candidates.select("id", "text"), repeats).select(
        "id", "text", "told").mapInArrow(
            cut, "id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
    same = reviewed.filter("near is null").select(
        "id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256",
        F.trim(single_spaced(F.col("text"))).alias("kept_text"))
    result = same.unionByName(changed).withColumnRenamed("id", id_col)
    return result if with_text else result.drop("kept_text")
