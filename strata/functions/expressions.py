"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.  Nothing depends on the session time
zone: all times are zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def max_ts() -> Column:
    """Open-ended periods compare as if they ended at this instant."""
    return F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")


def max_date() -> Column:
    """Open-ended date periods compare as if they ended on this day."""
    return F.lit("9999-12-31").cast("date")


def empty_log_mark() -> Column:
    """High-water mark of an empty change log."""
    return F.lit("1900-01-01 00:00:00").cast("timestamp_ntz")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c) -> Column:
    """Strip leading and trailing ASCII spaces, then upper-case."""
    return F.upper(F.trim(_c(c), F.lit(" ")))


def distinct(a, b) -> Column:
    """Null-safe inequality (``a IS DISTINCT FROM b``); never null."""
    return ~_c(a).eqNullSafe(_c(b))


def contains(start, end, t) -> Column:
    """Half-open containment: ``start <= t < end``, a null end being open."""
    start, end, t = _c(start), _c(end), _c(t)
    return (start <= t) & (end.isNull() | (end > t))


def overlaps(a_start, a_end, b_start, b_end, max_value: Column | None = None) -> Column:
    """Strict overlap of two half-open periods; touching periods do not overlap."""
    max_value = max_value if max_value is not None else max_ts()
    return (_c(a_start) < F.coalesce(_c(b_end), max_value)) & (
        _c(b_start) < F.coalesce(_c(a_end), max_value))


def ts_text(c) -> Column:
    """Render a zone-less timestamp as ``yyyy-MM-dd HH:mm:ss.ffffff``.

    Built from the timestamp's own text, so the session time zone plays no part.
    """
    s = _c(c).cast("timestamp_ntz").cast("string")
    frac = F.substring(s, 21, 6)
    return F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(frac, 6, "0"))


def version_id(key, updated_at) -> Column:
    """Opaque version id: lower-case hex MD5 of ``key|updated_at``."""
    return F.md5(F.concat(_c(key), F.lit("|"), ts_text(updated_at)))


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds with microsecond fraction (double)."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)


def change_type(old, new) -> Column:
    """Classify a null-safe difference between an old and a new value."""
    old, new = _c(old), _c(new)
    return (F.when(old.isNull(), F.lit("VALUE_POPULATED"))
            .when(new.isNull(), F.lit("VALUE_CLEARED"))
            .when(norm(old) == norm(new), F.lit("FORMAT_ONLY_CHANGE"))
            .otherwise(F.lit("VALUE_CHANGE")))


def midnight(d) -> Column:
    """A date lifted to the zone-less instant at its start."""
    return _c(d).cast("timestamp_ntz")
