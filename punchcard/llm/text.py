"""Words of a text, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII blanks.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``; ``bytes.split`` cuts at the ASCII blanks alone."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
