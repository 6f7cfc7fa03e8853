"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.expressions import (
    change_type,
    contains,
    distinct,
    empty_log_mark,
    max_date,
    max_ts,
    midnight,
    norm,
    overlaps,
    seconds_between,
    ts_text,
    version_id,
)

__all__ = [
    "change_type", "contains", "distinct", "empty_log_mark", "max_date",
    "max_ts", "midnight", "norm", "overlaps", "seconds_between", "ts_text", "version_id",
]
