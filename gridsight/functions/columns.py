"""Cleaning, keys, ratios and category rules as native column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- text cleaning

def clean_text(c: Column | str, upper: bool = False) -> Column:
    """Trim; blank becomes NULL; optionally upper-case."""
    t = F.trim(_col(c))
    t = F.when(t != "", t)
    return F.upper(t) if upper else t


def standardize(c: Column | str) -> Column:
    """Upper-case and trim, keeping blanks."""
    return F.upper(F.trim(_col(c)))


def is_blank(c: Column | str) -> Column:
    """True when NULL or empty after trimming."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def null_below(c: Column | str, inclusive: bool = False) -> Column:
    """Negative readings (and zero when ``inclusive``) become NULL."""
    c = _col(c)
    return F.when(c > 0, c) if inclusive else F.when(~(c < 0), c)


def null_zero(c: Column | str) -> Column:
    """A reading of exactly zero means missing."""
    return F.nullif(_col(c), F.lit(0))


# ---------------------------------------------------------------- keys

def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values joined by ``|``; dates in ISO form; any NULL gives NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("|"))
        parts.append(_col(c).cast("string"))
    return F.md5(F.concat(*parts))


# ---------------------------------------------------------------- arithmetic

def pct(a: Column | str, b: Column | str, digits: int = 2, default=0.0, scale: float = 100.0) -> Column:
    """``round(a / b * scale, digits)`` when ``b > 0``; otherwise ``default`` (a value or None)."""
    a, b = _col(a), _col(b)
    value = F.round(F.try_divide(a, b) * F.lit(scale), digits)
    out = F.when(b > 0, value)
    return out.otherwise(F.lit(default)) if default is not None else out


def pct0(a, b, digits: int = 2) -> Column:
    return pct(a, b, digits, default=0.0)


def pct_null(a, b, digits: int = 2) -> Column:
    return pct(a, b, digits, default=None)


def null_safe_greatest(c: Column | str, floor: float = 0.0) -> Column:
    """``max(c, floor)`` that keeps NULL (``greatest`` alone skips NULL)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(floor)))


def import_ratio(interchange: Column | str, load: Column | str) -> Column:
    """``max(-interchange, 0) / load``; NULL when load is 0 or either input is NULL."""
    return F.try_divide(null_safe_greatest(-_col(interchange)), _col(load))


def water_stress(storage_pct: Column | str, ratio: Column | str) -> Column:
    """``(100 - storage %) * max(0, import ratio)``."""
    return (F.lit(100.0) - _col(storage_pct)) * null_safe_greatest(ratio)


def cyclical(c: Column | str, period: int, offset: int = 0) -> tuple[Column, Column]:
    """Sine and cosine of ``2 pi (c - offset) / period``."""
    angle = F.lit(2.0 * 3.141592653589793) * (_col(c) - F.lit(offset)) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


# ---------------------------------------------------------------- categories

def band(c: Column | str, rules: Sequence[tuple[str, float, str]], default: str) -> Column:
    """Ordered thresholds; the first matching rule wins and NULL takes ``default``.

    Each rule is ``(op, threshold, label)`` with ``op`` one of ``>=``, ``>``,
    ``<=``, ``<``, ``==``.
    """
    c = _col(c)
    ops = {
        ">=": lambda x, t: x >= t, ">": lambda x, t: x > t, "<=": lambda x, t: x <= t,
        "<": lambda x, t: x < t, "==": lambda x, t: x == t,
    }
    expr = None
    for op, threshold, label in rules:
        cond = ops[op](c, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def map_codes(c: Column | str, mapping: dict[str, str], default: Column | str | None) -> Column:
    """Exact code lookup; unknown codes (and NULL) take ``default`` (a literal or a column)."""
    c = _col(c)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    if default is None:
        return expr
    fallback = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(fallback)


def classify_keywords(
    c: Column | str, rules: Iterable[tuple[Sequence[str], str]], default: str
) -> Column:
    """Ordered ``LIKE '%K%'`` rules on the upper-cased text; the first match wins."""
    u = F.upper(_col(c))
    expr = None
    for keywords, label in rules:
        cond = None
        for k in keywords:
            hit = u.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


# ---------------------------------------------------------------- labels

# Risk classes in their fixed order: index 0, 1, 2.
RISK_CLASSES = ("Baixo", "Medio", "Alto")


def encode_label(c: Column | str) -> Column:
    """``Baixo`` 0, ``Medio`` 1, ``Alto`` 2; anything else NULL."""
    return map_codes(c, {name: str(i) for i, name in enumerate(RISK_CLASSES)}, None).cast("int")


def decode_label(c: Column | str) -> Column:
    """0, 1, 2 to ``Baixo``, ``Medio``, ``Alto``; another index gives its digits as text."""
    c = _col(c)
    return map_codes(c.cast("string"), {str(i): name for i, name in enumerate(RISK_CLASSES)}, c.cast("string"))


# ---------------------------------------------------------------- audit

def with_audit(df, as_of=None):
    """Add ``data_criacao`` and ``data_atualizacao``, both the build time (or ``as_of``)."""
    ts = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn("data_criacao", ts).withColumn("data_atualizacao", ts)
