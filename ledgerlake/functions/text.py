"""String expressions used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by a space; NULL when either is NULL."""
    return F.concat(first, F.lit(" "), last)


def capitalize(text: Column) -> Column:
    """Upper-case the first character and lower-case the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def first_integer(text: Column) -> Column:
    """The first run of digits as a long, NULL when there is none."""
    return F.regexp_substr(text, F.lit(r"\d+")).try_cast("long")


def digits_only(text: Column) -> Column:
    """The text with every character but 0-9 removed."""
    return F.regexp_replace(text, r"[^0-9]", "")


def squeeze_spaces(text: Column) -> Column:
    """Remove all white space."""
    return F.regexp_replace(text, r"\s+", "")


def strip(text: Column) -> Column:
    """Trim all outer white space (tabs included), unlike ``trim``."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def split_fields(text: Column, sep: str) -> Column:
    """Split on a literal separator into an array of fields."""
    import re
    return F.split(text, re.escape(sep), -1)


def unquote(field: Column) -> Column:
    """Remove one pair of wrapping double quotes."""
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def parse_id_list(text: Column) -> Column:
    """Comma list (optional spaces) as array<long>; non-integer tokens are NULL."""
    return F.transform(F.split(text, r"\s*,\s*", -1), lambda t: t.try_cast("long"))


def normalize_tokens(text: Column) -> Column:
    """Comma list as lower-case tokens, stripped, each inner space turned into ``_``."""
    return F.transform(F.split(text, ",", -1),
                       lambda t: F.regexp_replace(F.lower(strip(t)), r"\s", "_"))


def url_path(url: Column) -> Column:
    """A URL without its query string (text before the first ``?``)."""
    return F.substring_index(url, "?", 1)


def url_query_param(url: Column, name: str) -> Column:
    """The value of one query parameter of a URL, NULL when absent."""
    value = F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1)
    return F.when(url.rlike(rf"[?&]{name}="), value)


def repair_mojibake(text: Column) -> Column:
    """UTF-8 text that was read as Latin-1, decoded back; correct text unchanged.

    Repaired only when every character is Latin-1 and the Latin-1 bytes form
    valid UTF-8 different from the input, so correct accents survive and the
    repair is idempotent.
    """
    latin1 = text.rlike(r"^[\x00-\xff]*$")
    decoded = F.when(latin1, F.encode(text, "ISO-8859-1").cast("string"))
    fixed = F.is_valid_utf8(decoded) & (decoded != text)
    return F.when(F.coalesce(fixed, F.lit(False)), decoded).otherwise(text)
