"""Document fingerprints from closed syncmers, as plain column expressions.

The letters of a text are its words.  A run of seven words is kept if the
smallest hash among its six word pairs is that of the first or the last pair.
Whether a run is kept depends on the run alone, so two texts keep the same
runs wherever they agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 7
#: A fingerprint holds this many of the smallest run hashes.
SIZE = 64
_SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def syncmers(text: Column) -> Column:
    """The kept runs of a text as an array of (at, hash), ``at`` being the
    number of the run's first word.

    Six empty words stand before the text, so the shortest text has runs too
    and texts that start alike share some.  A missing text counts as empty.
    """
    words = F.concat(F.array_repeat(F.lit(""), RUN - 1), F.split(F.coalesce(text, F.lit("")), _SPACES))
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = _let(hashes, lambda h: F.zip_with(
        F.slice(h, 1, F.size(h) - 1), F.slice(h, 2, F.size(h) - 1), lambda a, b: F.xxhash64(a, b)))

    def kept(p: Column) -> Column:
        edge = lambda i: F.least(p[i], p[i + RUN - 2])
        inner = lambda i: F.least(*[p[i + k] for k in range(1, RUN - 2)])
        starts = F.filter(F.sequence(F.lit(0), F.size(p) - (RUN - 1)), lambda i: edge(i) <= inner(i))
        return F.transform(starts, lambda i: F.struct(
            (i - (RUN - 1)).alias("at"), F.hash(p[i], p[i + 2], p[i + 4], p[i + RUN - 2]).alias("hash")))

    return _let(pairs, kept)


def sketch(text: Column) -> Column:
    """The SIZE smallest different run hashes of a text, in order."""
    return F.slice(F.sort_array(F.array_distinct(syncmers(text)["hash"])), 1, SIZE)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of runs that two texts have in common, from their
    sketches: of the smallest hashes of both together, how many are in each."""
    least = F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)
    return _let(least, lambda u: F.size(F.array_intersect(F.array_intersect(a, b), u)) / F.size(u))


def as_text(hashes: Column) -> Column:
    """A sketch as a string of eight hexadecimal digits for each hash."""
    digits = F.transform(hashes, lambda h: F.lpad(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))
