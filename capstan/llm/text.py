"""White space, words and plain keys: the text rules that the operators share."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def single_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def word_count(text: Column) -> Column:
    """Number of runs of other characters between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_blocks(text: str | None, overlap: int, size: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text as UTF-8, in lists of bounded size.

    Each list after the first repeats the last ``overlap`` words before it, so that
    every window of ``overlap + 1`` words lies in exactly one list. ``bytes.split``
    splits at ASCII white space only.
    """
    carried: list[bytes] = []
    rest, at = b"", 0
    text = text or ""
    while at < len(text) or rest:
        piece = rest + text[at:at + size].encode("utf-8", "surrogatepass")
        at += size
        words = piece.split()
        rest = b""
        if at < len(text) and words and not piece[-1:].isspace():
            rest = words.pop()
        if words:
            yield carried + words
            carried = (carried + words)[-overlap:] if overlap else []
