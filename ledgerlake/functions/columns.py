"""Column expressions used across operators.

Everything here returns a `Column` built from Spark built-ins, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading and trailing white space, tabs and line breaks included.
_EDGE_WS = r"^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim white space of any kind (tabs too) at both ends; `trim` only drops spaces."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def norm_flag(c: str | Column) -> Column:
    """Y/N flag: stripped and upper-cased, '/' read as 'Y', blank as null."""
    s = F.upper(blank_to_null(c))
    return F.when(s == "/", F.lit("Y")).otherwise(s)


def strip_dot_zero(c: str | Column) -> Column:
    """Remove one trailing '.0' that spreadsheet round trips add to codes."""
    return F.regexp_replace(col_(c), r"\.0$", "")


def surrogate_key(*parts: str | Column, bits: int = 60) -> Column:
    """Stable integer key: MD5 of the '|'-joined parts, read as an unsigned integer, mod 2^bits.

    Only the low hex digits of the digest matter for the modulus, so the key is
    computed from a suffix of the hex string with `conv`. A null part gives a null key
    (`concat` propagates nulls where `concat_ws` would skip them).
    """
    joined = reduce(lambda a, b: F.concat(a, F.lit("|"), b), [col_(p).cast("string") for p in parts])
    digest = F.md5(joined)
    if bits == 60:
        return F.conv(F.substring(digest, 18, 15), 16, 10).cast("bigint")
    if bits <= 60:
        nhex = (bits + 3) // 4
        low = F.conv(F.substring(digest, 33 - nhex, nhex), 16, 10).cast("bigint")
        return F.pmod(low, F.lit(1 << bits))
    raise ValueError("bits must be at most 60")


def lookup(c: str | Column, mapping: dict, default=None) -> Column:
    """Literal dictionary lookup as a CASE expression (for small, fixed rule tables)."""
    key = col_(c)
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None
                else expr.when(key == F.lit(k), F.lit(v)))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return dflt if expr is None else expr.otherwise(dflt)


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def contains_any(c: str | Column, needles: list[str]) -> Column:
    c = col_(c)
    return reduce(lambda a, b: a | b, [c.contains(n) for n in needles])


def split_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split 'a int, b decimal(38,8), m map<string,string>' into (name, type) pairs."""
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    pairs = []
    for item in out:
        name, typ = item.strip().split(" ", 1)
        pairs.append((name.strip(), typ.strip()))
    return pairs


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project a DataFrame onto a declared column list, casting each column to its type."""
    return df.select([F.col(f"`{n}`").cast(t).alias(n) for n, t in split_ddl(ddl)])


def null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def zero(t: str = "decimal(38,8)") -> Column:
    """A typed zero literal, for measures that are 0 when a side is missing."""
    return F.lit(0).cast(t)
