"""Reusable column expressions.

Money is summed as ``decimal(18,2)`` and returned as double: floating-point sums
depend on the order rows arrive in, which changes with partitioning, while a
cent-exact decimal sum does not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers (``a div b``) as bigint."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def local_time(c: str | Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` text as a local date-time without zone."""
    return _col(c).cast("timestamp_ntz")


def cents_sum(c: str | Column) -> Column:
    """Sum a money column exactly in cents; NULLs are skipped, all-NULL gives NULL."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Number of midnights crossed from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date")).cast("bigint")


def is_strictly_after(t: str | Column, limit: str | Column) -> Column:
    """True when ``t`` is strictly after ``limit``; false when equal, earlier or either is NULL."""
    return F.coalesce(_col(t) > _col(limit), F.lit(False))


def percent_one_decimal(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to one decimal, as double.

    Computed in exact integer arithmetic (``((2000 p + w) div 2w) / 10``) so the
    result does not depend on how a double quotient happens to round.  NULL when
    ``part`` is NULL.  Both arguments are non-negative counts.
    """
    p = _col(part).cast("bigint")
    w = _col(whole).cast("bigint")
    return (_idiv(p * 2000 + w, w * 2) / F.lit(10.0)).cast("double")


def fixed_point_sum(c: str | Column, decimals: int = 12) -> Column:
    """Exact sum of ``c`` in integer units of ``10**-decimals`` (for values with at most that many decimals)."""
    return F.sum(F.round(_col(c) * F.lit(10.0**decimals)).cast("decimal(38,0)"))


def fixed_point_mean(units_sum: str, count: str, decimals: int = 12) -> Column:
    """Mean from a ``fixed_point_sum`` and a count, rounded half away from zero to ``decimals``.

    The quotient is formed in exact integer arithmetic and converted to double
    once, so it does not depend on the order rows were added in.
    """
    u, n = f"`{units_sum}`", f"`{count}`"
    units = F.expr(f"sign({u}) * ((abs({u}) * 2 + {n}) div ({n} * 2))")
    return F.when(F.col(count) > 0, units.cast("double") / F.lit(10.0**decimals))


def late_rate_aggregates(is_late: str | Column) -> list[Column]:
    """``total_orders``, ``late_orders`` (NULL when none is late) for a ``groupBy().agg``."""
    return [
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(F.when(_col(is_late), F.lit(1))).cast("bigint").alias("late_orders"),
    ]


def with_late_pct(df):
    """Add ``late_pct`` from ``late_orders`` and ``total_orders``."""
    return df.withColumn("late_pct", percent_one_decimal("late_orders", "total_orders"))


def tile_of_rank(rank: str | Column, n: str | Column, tiles: int = 4) -> Column:
    """Tile (1..tiles) of the zero-based ``rank`` among ``n`` ordered rows.

    Same rule as SQL ``ntile``: with ``q = n div tiles`` and ``r = n mod tiles``,
    the first ``r`` tiles hold ``q + 1`` rows and the rest ``q``.
    """
    i = _col(rank).cast("bigint")
    n = _col(n).cast("bigint")
    k = F.lit(tiles).cast("bigint")
    q = _idiv(n, k)
    r = n - q * k
    cut = r * (q + 1)
    return (
        F.when(i < cut, _idiv(i, q + 1) + 1)
        .otherwise(r + _idiv(i - cut, F.when(q > 0, q)) + 1)
        .cast("bigint")
    )


def holdout_bucket(seed: int, key: str | Column) -> Column:
    """``md5('<seed>:<key>')``'s first eight hex digits as an unsigned integer, modulo 100.

    Depends only on the seed and the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("bigint")
