"""Clock, calendar and delay expressions over typed flight columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clock_minutes(c, invalid: int = -1) -> Column:
    """Minutes after midnight of an ``hhmm`` clock value.

    A value from 0 to 2400 gives hours x 60 + minutes, so 2400 gives 1440 and
    1275 gives 795 (minutes are not checked). Anything else, null included,
    gives ``invalid``.
    """
    c = _col(c)
    return (
        F.when(c.between(0, 2400), (F.floor(c / 100) * 60 + c % 100).cast("int"))
        .otherwise(F.lit(invalid))
        .cast("int")
    )


def clock_hour(minutes) -> Column:
    """Hour of day of a clock-minute value; 1440 (midnight as 2400) falls in hour 0."""
    m = _col(minutes)
    return F.floor((m % 1440) / 60).cast("int")


def day_part(minutes, cut: int = 720) -> Column:
    """``morning`` below ``cut`` minutes after midnight, else ``afternoon``."""
    m = _col(minutes)
    return F.when(m < cut, F.lit("morning")).otherwise(F.lit("afternoon"))


def planned_speed(distance="Distance", minutes="CRSElapsedTime") -> Column:
    """Miles per planned minute; null when either is null or the duration is 0."""
    d, m = _col(distance), _col(minutes)
    return F.when(m != 0, d.cast("double") / m.cast("double"))


def calendar_date(year="Year", month="Month", day="DayofMonth") -> Column:
    """The date of year, month and day; null when a part is null or the date does not exist."""
    y, mo, d = _col(year), _col(month), _col(day)
    made = F.make_date(y, mo, d)
    # make_date raises under ANSI mode for impossible dates, so guard the parts first.
    ok = (
        y.between(1, 9999) & mo.between(1, 12) & d.between(1, 31)
        & (d <= F.day(F.last_day(F.make_date(y, mo, F.lit(1)))))
    )
    return F.when(ok, made)


def weekday_matches(date, day_of_week="DayOfWeek") -> Column:
    """Whether ``DayOfWeek`` (1 = Monday) equals the ISO weekday of ``date``; null if either is null."""
    dt, dow = _col(date), _col(day_of_week)
    return (F.weekday(dt) + 1) == dow


def delay_class(c, edges=(15, 60, 120)) -> Column:
    """Bin a delay in minutes into ``low``, ``medium``, ``high`` and ``very_high``."""
    c = _col(c)
    lo, mid, hi = edges
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c < lo, "low")
        .when(c < mid, "medium")
        .when(c < hi, "high")
        .otherwise("very_high")
    )
