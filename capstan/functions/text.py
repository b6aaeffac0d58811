"""Text expressions for prompts and output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prompt_slug(prompt: Column) -> Column:
    """File-name slug: lower case, runs outside a-z0-9 become '_', outer '_' trimmed.

    Non-ASCII letters count as outside a-z, so 'Café' gives 'caf'. Null stays null.
    """
    return F.btrim(F.regexp_replace(F.lower(prompt), r"[^a-z0-9]+", "_"), F.lit("_"))


def zero_pad(number: Column, width: int) -> Column:
    """Decimal text with leading zeros to at least ``width`` digits, never cut."""
    return F.format_string(f"%0{width}d", number.cast("long"))


def style_tag(style: Column, length: int = 15) -> Column:
    """Matrix file tag: spaces become underscores, then the first ``length`` characters."""
    return F.substring(F.regexp_replace(style, " ", "_"), 1, length)


def model_dir(checkpoint: Column) -> Column:
    """Folder name of a saved model checkpoint: ``unet_step_`` plus six or more digits."""
    return F.concat(F.lit("unet_step_"), zero_pad(checkpoint, 6))
