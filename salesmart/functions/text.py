"""Text rules: trimming, e-mail, name and phone normalization as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that name scrubbing keeps and collapses: space, tab, line feed, carriage return, form feed.
NAME_WHITESPACE = " \\t\\n\\r\\f"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(c)


def normalize_email(c: Column) -> Column:
    """Trim outer spaces and lower-case (Unicode aware). No validation."""
    return F.lower(F.trim(c))


def strip_non_letters(c: Column) -> Column:
    """Delete every character that is not an ASCII letter or white space (digits, punctuation,
    apostrophes, hyphens and accented letters go)."""
    return F.regexp_replace(c, f"[^A-Za-z{NAME_WHITESPACE}]", "")


def collapse_whitespace(c: Column) -> Column:
    """Turn each run of white space into one space."""
    return F.regexp_replace(c, f"[{NAME_WHITESPACE}]+", " ")


def clean_name(c: Column) -> Column:
    """Keep ASCII letters and white space, collapse each white-space run to one space, trim.

    ``Jo9 O'Lin`` gives ``Jo OLin``; spaces only give the empty text; NULL stays NULL.
    """
    return F.trim(collapse_whitespace(strip_non_letters(c)))


def phone_digits(c: Column) -> Column:
    """ASCII digits before the first ``x``, ``X`` or ``#``; an eleven-digit number loses a leading ``1``."""
    digits = F.regexp_replace(F.regexp_replace(c, "(?s)[xX#].*", ""), "[^0-9]", "")
    return F.when(
        (F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)
    ).otherwise(digits)


def normalize_phone(c: Column) -> Column:
    """Format the first ten digits as ``NNN-NNN-NNNN``; fewer than ten digits, empty or NULL give NULL."""
    d = phone_digits(c)
    return F.when(
        F.length(d) >= 10,
        F.concat(F.substring(d, 1, 3), F.lit("-"), F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 4)),
    )
