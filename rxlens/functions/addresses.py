"""Address, keyword and text helpers used across the dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlens.functions.text import col_, contains_any

# Street words abbreviated in address keys, in the order they are replaced.
STREET_ABBREVIATIONS = [("street", "st"), ("drive", "dr"), ("avenue", "ave"), ("road", "rd"), ("floor", "fl")]
# Characters dropped from address keys: # ' ` space , & . -
ADDRESS_KEY_DROP = "#'` ,&.-"


def address_key(address: str | Column) -> Column:
    """Lower-case street address with common street words abbreviated and
    punctuation and spaces removed, for comparing addresses."""
    out = F.lower(col_(address))
    for word, short in STREET_ABBREVIATIONS:
        out = F.replace(out, F.lit(word), F.lit(short))
    return F.translate(out, ADDRESS_KEY_DROP, "")


def pick_by_keywords(cols: list[str], keywords: list[str], fallback: Column | None = None) -> Column:
    """The first column whose text holds any keyword (any case), else ``fallback``."""
    picks = None
    for c in cols:
        cond = contains_any(F.col(c), keywords)
        picks = F.when(cond, F.col(c)) if picks is None else picks.when(cond, F.col(c))
    return picks if fallback is None else picks.otherwise(fallback)


def text_right(text: str | Column, n: int | Column) -> Column:
    """The last ``n`` characters; a negative ``n`` drops the first ``-n``."""
    t = col_(text)
    n = F.lit(n) if isinstance(n, int) else n
    keep = F.when(n < 0, F.greatest(F.length(t) + n, F.lit(0))).otherwise(F.least(n, F.length(t)))
    return F.when(keep == 0, F.lit("")).otherwise(F.substring(t, -1 * keep, keep))


def text_position(needle: str, text: str | Column) -> Column:
    """1-based position of ``needle`` in the text, 0 when absent."""
    return F.instr(col_(text), needle)
