"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def not_finite(c: str | Column) -> Column:
    return ~is_finite(c)


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else NULL (NaN and infinities become NULL)."""
    x = col(c)
    return F.when(is_finite(x), x)


def _epoch() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp.

    Built from the calendar date and the time of day, which are read from a
    zone-less value without any zone conversion, so the result does not
    depend on the session time zone (daylight-saving gaps included).
    """
    x = col(c)
    day = F.unix_date(F.to_date(x)).cast("long")
    secs = F.hour(x) * 3600 + F.minute(x) * 60
    micros = (F.date_part(F.lit("SECOND"), x) * 1_000_000).cast("long")
    return day * 86_400_000_000 + secs.cast("long") * 1_000_000 + micros


def epoch_seconds_to_ntz(c: str | Column) -> Column:
    """Zone-less UTC timestamp from whole epoch seconds."""
    return F.timestamp_add("SECOND", col(c), _epoch())


def from_epoch_micros(c: str | Column) -> Column:
    """Zone-less UTC timestamp from whole epoch microseconds."""
    return F.timestamp_add("MICROSECOND", col(c), _epoch())


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both sides are non-null.

    NULL (not an error) when there are fewer than two pairs or a side is
    constant. Built on the regression moments, which skip incomplete pairs
    and are combined map-side like any algebraic aggregate.
    """
    sxy = F.regr_sxy(col(y), col(x))
    sxx = F.regr_sxx(col(y), col(x))
    syy = F.regr_syy(col(y), col(x))
    denom = F.sqrt(sxx * syy)
    return F.when((F.regr_count(col(y), col(x)) >= 2) & (sxx > 0) & (syy > 0),
                  F.try_divide(sxy, denom))


NOISE = 1e-10  # relative differences below this are rounding, not signal


def above(x: str | Column, y: Column | float) -> Column:
    """x > y by more than the rounding noise of computed values, at any scale."""
    y = y if isinstance(y, Column) else F.lit(float(y))
    return col(x) - y > NOISE * F.abs(y)


def below(x: str | Column, y: Column | float) -> Column:
    """x < y by more than the rounding noise of computed values, at any scale."""
    y = y if isinstance(y, Column) else F.lit(float(y))
    return y - col(x) > NOISE * F.abs(y)
