"""Column expressions for cleaning text: names, emails, phones and match keys.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of placeholder email hosts that must never be treated as real addresses.
BLOCKED_EMAIL_MARKERS = ("ggvcp", "ggcvp")

# Characters dropped from pharmacy match keys: space, backtick and / ? @ # " ' $ ; , & . -
PHARMACY_KEY_DROP = " `/?@#\"'$;,&.-"
# Characters dropped from shop match keys (apostrophes survive): space, backtick , & . -
SHOP_KEY_DROP = " `,&.-"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL; other values pass through."""
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or only white space."""
    c = col_(c)
    return c.isNull() | (F.trim(c) == "")


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter at the start and after any character that is
    not a letter or digit, lower-case the rest (``mary-jo o'neil`` gives
    ``Mary-Jo O'Neil``)."""
    parts = F.split(F.lower(col_(c)), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(
        F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def contains_any(c: str | Column, needles, case_insensitive: bool = True) -> Column:
    """True if the text contains any of ``needles``."""
    c = col_(c)
    if case_insensitive:
        c = F.lower(c)
        needles = [n.lower() for n in needles]
    cond = None
    for n in needles:
        t = c.contains(n)
        cond = t if cond is None else (cond | t)
    return cond


def clean_email(c: str | Column, require_shape: bool = True, block_markers: bool = True) -> Column:
    """Trim and lower-case an email; NULL for placeholder hosts (when
    ``block_markers``) or, when ``require_shape``, for text lacking an '@'
    with a later '.'."""
    raw = col_(c)
    low = F.lower(F.trim(raw))
    bad = F.lit(False)
    if block_markers:
        bad = contains_any(low, BLOCKED_EMAIL_MARKERS, case_insensitive=False)
    if require_shape:
        bad = bad | ~low.rlike(r"(?s)@.*\.")
    return F.when(raw.isNull() | bad, F.lit(None).cast("string")).otherwise(low)


def strip_chars(c: str | Column, chars: str) -> Column:
    """Remove every character of ``chars``."""
    return F.translate(col_(c), chars, "")


#: Words that say nothing about which product a shop name means.
PRODUCT_KEY_DROP = ("micro", "otic", "oral")


def topical_key(name: Column, word: str, ending: str) -> Column:
    """Key of a drug that is applied to the skin: the lower-case ``name`` up to
    ``word``, with the common name ``ending`` of all such forms."""
    return product_key(F.concat(F.substring_index(name, word, 1), F.lit(ending)), PRODUCT_KEY_DROP)


def product_key(name: Column, drop: tuple[str, ...], suffix: bool = True) -> Column:
    """Key to compare product names by: one final ``s`` is removed, then each
    word of ``drop``, then spaces and , - ( ) / %.  Without ``suffix`` a
    bracketed part that ends the name is removed first."""
    if not suffix:
        name = F.regexp_replace(name, r"\(.*\)$", "")
    key = F.when(name.endswith("s"), F.left(name, F.length(name) - 1)).otherwise(name)
    for word in drop:
        key = F.replace(key, F.lit(word), F.lit(""))
    return strip_chars(key, ",-()/ %")


def pharmacy_key(*parts: str | Column) -> Column:
    """Lower-case key without spaces and punctuation; NULL when a part is NULL."""
    return F.lower(strip_chars(F.concat(*[col_(p) for p in parts]), PHARMACY_KEY_DROP))


def shop_key(*parts: str | Column, null_as_empty: bool = True) -> Column:
    """Lower-case key without spaces, backticks and , & . - (apostrophes stay)."""
    cols = [F.coalesce(col_(p), F.lit("")) if null_as_empty else col_(p) for p in parts]
    return blank_to_null(F.lower(strip_chars(F.concat(*cols), SHOP_KEY_DROP)))


def three_part_phone(a: str | Column, b: str | Column, c: str | Column,
                     trim: bool = True) -> Column:
    """Join a three-part phone number; NULL when a part is NULL or the result is ''."""
    joined = F.concat(col_(a), col_(b), col_(c))
    if trim:
        joined = F.trim(joined)
    return blank_to_null(joined)


def punctuated_phone(c: str | Column, chars: str = " .-()") -> Column:
    """Strip punctuation from a free-text phone; '' becomes NULL."""
    return blank_to_null(strip_chars(c, chars))


def digits_only(c: str | Column) -> Column:
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def first_token(c: str | Column, sep: str = " ") -> Column:
    return F.split_part(col_(c), F.lit(sep), F.lit(1))


def last_token(c: str | Column, sep: str = " ") -> Column:
    return F.split_part(col_(c), F.lit(sep), F.lit(-1))


def ilike_any(c: str | Column, patterns) -> Column:
    """Case-insensitive SQL ``LIKE`` against any of ``patterns``."""
    c = col_(c)
    cond = None
    for p in patterns:
        t = c.ilike(p)
        cond = t if cond is None else (cond | t)
    return cond


def classify(c: str | Column, rules, default=None) -> Column:
    """Label by the first matching rule; ``rules`` is ``[(label, [patterns])]``
    with case-insensitive ``LIKE`` patterns."""
    expr = None
    for label, patterns in rules:
        cond = ilike_any(c, patterns)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def pieces(text: Column, lengths: tuple[int, ...] = (1, 2, 3)) -> Column:
    """The distinct substrings of ``text`` that have one of ``lengths``."""
    def of(k: int) -> Column:
        starts = F.when(F.length(text) >= k, F.sequence(F.lit(1), F.length(text) - (k - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda s: F.substring(text, s, F.lit(k)))

    return F.array_distinct(F.concat(*map(of, lengths)))
