"""Count the tokens of whole texts for a SentencePiece BPE model.

No piece of such a vocabulary holds a space after another character, so no merge crosses
the start of a run of spaces: a text's count is the sum over its words, each taken with
the spaces before it. Vocabulary strings that the model encodes as a single token are
counted directly; only the other words go through the model's merges, and their counts
are remembered while the memo has room.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# SentencePiece writes a space as this character and reads it as one.
MARK = "▁"
SPACED_WORD = re.compile(" +[^ ]*")
# Entries of the memo of one Python worker, and characters of the longest word in it.
MEMO_WORDS = 400_000
MEMO_CHARACTERS = 64
# Characters of a text that are cut into words at once, about.
PIECE_CHARACTERS = 1 << 20
WORD_START = re.compile("[^ ] ")


def pieces(text: str, size: int = PIECE_CHARACTERS) -> Iterator[str]:
    """A text in pieces that start with a run of spaces, so that no word is cut."""
    start = 0
    while start < len(text):
        cut = WORD_START.search(text, start + size)
        end = cut.end() - 1 if cut else len(text)
        yield text[start:end]
        start = end


class WordCounter:
    """Token counts of texts from the counts of their words."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"{model_file} has pieces that span words; "
                             "its counts are not sums over words")
        self.single = self.single_tokens(pieces)
        self.memo = dict.fromkeys(self.single, 1)

    def single_tokens(self, pieces: list[str]) -> list[str]:
        """The vocabulary's words, with their space, that encode alone as one token."""
        words = [p.replace(MARK, " ") for p in pieces
                 if p.startswith(MARK) and p.strip(MARK)]
        # A last space alone is the mark itself, which can't be encoded as a text.
        return [" "] + [w for w, ids in zip(words, self.encode(words)) if len(ids) == 1]

    def encode(self, words: list[str]) -> list[list[int]]:
        # The model puts a space before every text, which stands for the word's first.
        return self.model.encode([w[1:] for w in words], num_threads=1)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.count_piece, pieces(" " + text.replace(MARK, " "))))

    def count_piece(self, piece: str) -> int:
        words = SPACED_WORD.findall(piece)
        counts = list(map(self.memo.get, words))
        total = sum(filter(None, counts))
        if None in counts:
            missing = [w for w, n in zip(words, counts) if n is None]
            if len(self.memo) > MEMO_WORDS:
                self.memo = dict.fromkeys(self.single, 1)
            for word, ids in zip(missing, self.encode(missing)):
                total += len(ids)
                if len(word) <= MEMO_CHARACTERS:
                    self.memo[word] = len(ids)
        return total


@lru_cache(maxsize=1)
def word_counter(model_file: str) -> WordCounter:
    return WordCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_bytes, n_tokens, over_limit``.

    Counts are those of the model's own ``encode``, without begin, end or added special
    tokens. A null text counts as empty and has no tokens. ``model_file`` must exist
    under the same path on every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = word_counter(model_file)
        for batch in batches:
            tokens = [counter.count(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    sized = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                        F.col(text_col).alias("text"))
    return (sized.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                    (F.col("n_tokens") > limit).alias("over_limit")))
