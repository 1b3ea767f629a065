"""Column expressions: clean numbers, calendar parts, time arithmetic, ratios.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that averages and sums skip it like a missing value."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def epoch_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Put together from calendar parts: Spark's differences of timestamps go through the session's
    time zone, where a change of the clocks would shift them.
    """
    t = _col(c)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds, keeping the microsecond fraction."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1_000_000.0)


def day_of(c) -> Column:
    """Calendar date of a timestamp without time zone."""
    return F.to_date(_col(c))


def hour_of_day(c) -> Column:
    """Hour 0-23."""
    return F.hour(_col(c))


def day_of_week(c) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_col(c))


def ratio_or(num, den, default=None) -> Column:
    """``num / den`` as a double; ``default`` (NULL unless given) when ``den`` is 0."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    out = F.try_divide(num, den)
    out = F.when(den == 0, F.lit(default).cast("double")).otherwise(out)
    return out


def f1_from_counts(tp, fp, fn) -> Column:
    """F1 as ``2tp / (2tp + fp + fn)``: exact ratio of counts, so equal values tie."""
    tp, fp, fn = _col(tp), _col(fp), _col(fn)
    return ratio_or(2 * tp, 2 * tp + fp + fn)


MONEY = "decimal(38,6)"


def money(c) -> Column:
    """An amount as an exact decimal, so that sums do not depend on the order of addition."""
    return _col(c).cast(MONEY)


def money_sum(c) -> Column:
    """Exact sum of amounts, returned as a double; NULL when every amount is NULL."""
    return F.sum(money(c)).cast("double")
