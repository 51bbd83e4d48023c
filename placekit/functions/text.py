"""Column expressions for text handling, all built from Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as a general-purpose language strips it: Java's (?U)\s
# plus the four ASCII separator controls U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, no-break spaces, ...)."""
    return F.regexp_replace(col_of(c), _STRIP_PATTERN, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL when the value is NULL or empty; otherwise the value itself."""
    c = col_of(c)
    return F.when(c != "", c)


def strip_or_null(c: Column | str) -> Column:
    """Stripped text, with a blank result turned into NULL."""
    return blank_to_null(strip(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | (strip(c) == "")


def space_trim(c: Column | str) -> Column:
    """Trim U+0020 only, leaving tabs and other whitespace in place."""
    return F.trim(col_of(c))


def contains_any(c: Column, needles) -> Column:
    """Literal substring test against several needles (NULL input gives NULL)."""
    cond = None
    for n in needles:
        t = c.contains(n)
        cond = t if cond is None else (cond | t)
    return cond


def regex_escape(c: Column) -> Column:
    """Escape regex metacharacters so the text matches itself literally."""
    return F.regexp_replace(c, r"([\\^$.|?*+()\[\]{}])", r"\\$1")


def half_up_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """numerator / denominator rounded half up to `places` decimals, exactly.

    Both arguments are non-negative integers. Rounding happens in integer
    arithmetic, so ties such as 0.125 round up the same way in every engine.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = denominator.cast("long")
    a = F.lit(2 * scale) * n + d
    b = F.lit(2) * d
    q = (a - F.pmod(a, b)) / b
    return F.when(d > 0, (q / F.lit(scale)).cast("double"))
