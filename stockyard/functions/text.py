"""Trimming, lenient number parsing and slugs as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that spreadsheet cells and names may carry: the ECMAScript
# white-space and line-terminator set (tab, LF, VT, FF, CR, space, NBSP,
# OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE and PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE, BOM).
WS = r"[\t\n\x0B\f\r \u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000\uFEFF]"

# Leading ASCII integer and leading ASCII decimal (optional exponent) of a cell.
INT_PREFIX = r"^[+-]?[0-9]+"
DECIMAL_PREFIX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Characters a URL slug drops: < > " ' ` % { } | \ ^ [ ] and the C0/C1 controls.
SLUG_REMOVALS = r"[<>\"'`%{}|\\^\[\]\x00-\x1F\x7F-\x9F]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col) -> Column:
    """Trim the white-space set above from both ends; null counts as ''."""
    return F.regexp_replace(F.coalesce(_c(col), F.lit("")), f"^{WS}+|{WS}+\\z", "")


def int_prefix_text(col) -> Column:
    """The leading integer text of an already trimmed cell, or ''."""
    return F.regexp_extract(_c(col), INT_PREFIX, 0)


def decimal_prefix_text(col) -> Column:
    """The leading decimal text of an already trimmed cell, or ''."""
    return F.regexp_extract(_c(col), DECIMAL_PREFIX, 0)


def lenient_int(col) -> tuple[Column, Column]:
    """(value, overflowed) of a trimmed cell: leading integer, else 0.

    A prefix that does not fit an int gives value 0 and ``overflowed`` true.
    """
    text = int_prefix_text(col)
    parsed = text.try_cast("int")
    overflow = (text != "") & parsed.isNull()
    return F.coalesce(parsed, F.lit(0)), overflow


def lenient_money(col) -> tuple[Column, Column]:
    """(value, overflowed) of a trimmed cell as decimal(10,2), half away from zero."""
    text = decimal_prefix_text(col)
    parsed = text.try_cast("decimal(10,2)")
    overflow = (text != "") & parsed.isNull()
    return F.coalesce(parsed, F.lit(0).cast("decimal(10,2)")), overflow


def slugify(col) -> Column:
    """URL slug that keeps case, CJK and emoji.

    trim; '/' -> '-'; white-space runs -> '-'; drop URL-unsafe and control
    characters; collapse '-' runs; strip '-' at both ends.
    """
    s = trim_ws(col)
    s = F.regexp_replace(s, "/", "-")
    s = F.regexp_replace(s, f"{WS}+", "-")
    s = F.regexp_replace(s, SLUG_REMOVALS, "")
    s = F.regexp_replace(s, "-{2,}", "-")
    return F.regexp_replace(s, "^-+|-+\\z", "")


def slugify_ascii(col) -> Column:
    """Lower-case ASCII slug: letters, digits, '_' and single inner hyphens."""
    s = trim_ws(F.lower(F.coalesce(_c(col), F.lit(""))))
    s = F.regexp_replace(s, f"{WS}+", "-")
    s = F.regexp_replace(s, "[^A-Za-z0-9_-]", "")
    s = F.regexp_replace(s, "-{2,}", "-")
    return F.regexp_replace(s, "^-+|-+\\z", "")


def plain_decimal_text(col) -> Column:
    """Decimal as text without trailing fractional zeros: 980.00 -> '980', 19.90 -> '19.9'."""
    text = _c(col).cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, "\\.?0+\\z", "")).otherwise(text)
