"""Word tokens of a line of text, as native array expressions.

A token may hold ASCII letters, digits and the characters `` ` ' * : $ & . - ``.
Everything else separates tokens, including the underscore and any non-ASCII letter,
and so does a run of two or more dots. Each piece then loses characters other than
ASCII letters, digits and underscore from both ends, is lower-cased, and empty pieces
are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: runs of white space or underscores; runs of characters outside
# ASCII letters, digits, underscore and ` ' * : $ & . -; runs of two or more dots.
TOKEN_SPLIT_PATTERN = r"[ \t\n\x0B\f\r_]+|[^A-Za-z0-9_'`*:$&.\-]+|\.{2,}"

# Characters stripped from both ends of a piece: anything but ASCII letters, digits, underscore.
TOKEN_TRIM_PATTERN = r"^[^A-Za-z0-9_]+|[^A-Za-z0-9_]+$"


def tokens(text: Column) -> Column:
    """The ordered array of normalized tokens of ``text`` (empty for a NULL line)."""
    pieces = F.split(F.coalesce(text, F.lit("")), TOKEN_SPLIT_PATTERN, -1)
    cleaned = F.transform(pieces, lambda p: F.lower(F.regexp_replace(p, TOKEN_TRIM_PATTERN, "")))
    return F.filter(cleaned, lambda t: t != F.lit(""))


def adjacent_pairs(token_array: Column) -> Column:
    """Each token joined by one space with the token after it, within the array."""
    n = F.size(token_array)
    head = F.slice(token_array, F.lit(1), F.greatest(n - 1, F.lit(0)))
    tail = F.slice(token_array, F.lit(2), F.greatest(n - 1, F.lit(0)))
    return F.when(n >= 2, F.zip_with(head, tail, lambda a, b: F.concat(a, F.lit(" "), b))) \
        .otherwise(F.array().cast("array<string>"))


def raw_pieces(text: Column) -> Column:
    """Pieces between single spaces, case and punctuation kept, empty pieces included."""
    return F.split(text, " ", -1)
