"""Interval operators on per-key timelines: overlapping pairs, uncovered gaps
and the days an interval contains.

Overlap detection never pairs every row of a key with every other.  Sort a
key's intervals by start; the earlier member of any overlapping pair must end
after the start of its immediate successor ("spans" it).  In a clean timeline
no row spans, so only the few spanning rows are expanded, over those coarse time
bins where any row starts, and equi-joined to all rows on (key, bin).  The bins in
use are bounded by the calendar and known before the join, so nothing is ever
gathered by key alone, and a busy key is spread over its bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.sequence import busy_rows, by_key_size, frequent_keys, has_key, neighbour, running_max_before

# The periods of a key with more rows than this are not all compared with each other.
LONG_KEY_ROWS = 20_000


def month_bin(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def year_bin(c: Column) -> Column:
    return F.year(c)


def _bins_in_use(starts: DataFrame) -> Column:
    """The distinct bins of a one-column table as an array; their number is bounded by the calendar."""
    found = sorted(r[0] for r in starts.distinct().collect() if r[0] is not None)
    return F.array(*map(F.lit, found)) if found else F.array().cast("array<int>")


def _start_bins(starts: DataFrame, keys: Sequence[str], bins: str) -> DataFrame:
    """Per key, the distinct bins of its rows as an array; bounded by the calendar, not the rows."""
    return starts.groupBy(*keys).agg(F.collect_set(bins).alias("__key_bins"))


def _within(bins: Column | str, lo: Column, hi: Column) -> Column:
    """Those of an array of bins from ``lo`` to ``hi``."""
    return F.filter(bins, lambda b: (b >= lo) & (b <= hi))


def overlapping_pairs(df: DataFrame, key: str, start: str, end: str, ident: str,
                      carry: Sequence[str], max_value: Column, bucket: Column,
                      bin_of: Callable[[Column], Column] = month_bin,
                      busy: Column | bool | None = None) -> DataFrame:
    """Pairs of rows of one key whose periods strictly overlap.

    A pair (a, b) qualifies when ``a.ident < b.ident`` (binary order),
    ``a.start < coalesce(b.end, MAX)`` and ``b.start < coalesce(a.end, MAX)``;
    rows with a null key or start never pair.  Output columns: ``key``, then
    ``ident`` and ``carry`` suffixed ``_a`` and ``_b``.  Unless ``busy`` tells which keys are busy,
    rows are counted per key.
    """
    cols = list(dict.fromkeys([key, start, end, ident, *carry]))
    d = (df.select(*cols).where(F.col(key).isNotNull() & F.col(start).isNotNull())
         .withColumn("__e", F.coalesce(F.col(end), max_value))
         .withColumn("__h", F.xxhash64(*[F.col(c) for c in cols])))
    order = [start, ident, "__h"]
    busy = busy_rows(d, [key]) if busy is None else busy
    spanning = F.coalesce(F.col("__e") > F.col("__n_" + start), F.lit(False))

    def whole(rows: DataFrame) -> DataFrame:
        """Rows of ordinary keys with a spanning row: both sides of the join share this ordered pass."""
        return (neighbour(rows, [key], order, [start], bucket, "next", prefix="__n_", busy=False)
                .withColumn("__spans", spanning).drop("__n_" + start)
                .withColumn("__any", F.max("__spans").over(Window.partitionBy(key))).where("__any").drop("__any"))

    def spread(rows: DataFrame) -> DataFrame:
        return (neighbour(rows, [key], order, [start], bucket, "next", prefix="__n_", busy=True)
                .withColumn("__spans", spanning).drop("__n_" + start))

    bins = _bins_in_use(d.select(bin_of(F.col(start))))
    d = by_key_size(d, busy, whole, spread)
    spans = d.where("__spans")
    a = spans.select(
        *[F.col(c).alias(c + "_a") for c in cols], F.col("__e").alias("__e_a"),
        F.col("__h").alias("__h_a"),
        F.explode(_within(bins, bin_of(F.col(start)), bin_of(F.col("__e")))).alias("__bin"))
    b = d.select(*[F.col(c).alias(c + "_b") for c in cols], F.col("__e").alias("__e_b"),
                 F.col("__h").alias("__h_b"), bin_of(F.col(start)).alias("__bin"))
    after = (F.struct(F.col(start + "_b"), F.col(ident + "_b"), F.col("__h_b"))
             > F.struct(F.col(start + "_a"), F.col(ident + "_a"), F.col("__h_a")))
    cond = ((a[key + "_a"] == b[key + "_b"]) & (a["__bin"] == b["__bin"]) & after
            & (F.col(start + "_b") < F.col("__e_a")) & (F.col(start + "_a") < F.col("__e_b"))
            & (F.col(ident + "_a") != F.col(ident + "_b")))
    pairs = a.join(b, cond)
    first_is_a = F.col(ident + "_a") < F.col(ident + "_b")
    out = [F.col(key + "_a").alias(key)]
    for side, other in (("_a", "_b"), ("_b", "_a")):
        for c in [ident, *carry]:
            out.append(F.when(first_is_a, F.col(c + side)).otherwise(F.col(c + other))
                       .alias(c + side))
    return pairs.select(*out)


def uncovered_gaps(df: DataFrame, key: str, start: str, end: str, bucket: Column,
                   max_value: Column) -> DataFrame:
    """Maximal runs of days between a key's first start and last covered day
    that no row covers.  A row covers ``[start, end)``; rows ending on or before
    their start cover nothing.  Returns ``key, gap_start, gap_end, gap_days``."""
    v = df.where(F.col(key).isNotNull() & F.col(start).isNotNull())
    lo = v.groupBy(key).agg(F.min(start).alias("__lo"))
    covering = (v.where(F.col(end).isNull() | (F.col(end) > F.col(start)))
                .select(key, start, F.coalesce(F.col(end), max_value).alias("__reach")))
    reach = running_max_before(covering, [key], [start, "__reach"], "__reach", bucket,
                               "__reach_before")
    j = reach.join(lo, key)
    gap_start = F.greatest(F.col("__reach_before"), F.col("__lo"))
    return (j.where(F.col(start) > gap_start)
            .select(key, gap_start.alias("gap_start"), F.col(start).alias("gap_end"))
            .withColumn("gap_days", F.datediff("gap_end", "gap_start").cast("int")))


def midnights(start: Column, end: Column, first_day: str, last_day: str) -> Column:
    """Array of the days d in [first_day, last_day] whose midnight lies in [start, end)."""
    from_day = F.when(F.to_date(start).cast("timestamp_ntz") == start, F.to_date(start)) \
                .otherwise(F.date_add(F.to_date(start), 1))
    to_day = F.when(end.isNull(), F.lit(last_day).cast("date")) \
              .otherwise(F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")))
    lo = F.greatest(from_day, F.lit(first_day).cast("date"))
    hi = F.least(to_day, F.lit(last_day).cast("date"))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def point_in_period_join(points: DataFrame, periods: DataFrame, point_key: str, period_key: str,
                         point: Column, start: str, end: str,
                         bin_of: Callable[[Column], Column] = year_bin) -> DataFrame:
    """Left join each point row to the period rows of its key that contain it.

    Containment is ``start <= point < end`` (null end open, null start never).
    Periods are listed under every bin they cover in which there are points,
    and each point under its own bin, so the equi-join on (key, bin) compares a
    point only with periods near it, and each match is found exactly once.  A
    point without a period appears once with nulls.
    """
    p = points.withColumn("__pt", point).withColumn("__bin", bin_of(F.col("__pt")))
    bins = _bins_in_use(p.select("__bin"))
    s, e = F.col(start), F.col(end)
    last_inside = F.date_sub(e, 1) if _is_date(periods, end) else e - F.expr("INTERVAL 1 MICROSECOND")
    hi = F.when(e.isNull(), F.lit(2**31 - 1)).otherwise(bin_of(last_inside))
    v = (periods.where(s.isNotNull() & (e.isNull() | (e > s)))
         .withColumn("__vbin", F.explode(_within(bins, bin_of(s), hi))))
    cond = ((p[point_key] == v[period_key]) & (p["__bin"] == v["__vbin"])
            & (v[start] <= p["__pt"]) & (v[end].isNull() | (p["__pt"] < v[end])))
    return p.join(v, cond, "left").drop("__pt", "__bin", "__vbin")


def _is_date(df: DataFrame, column: str) -> bool:
    return df.schema[column].dataType.typeName() == "date"


def overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                 l_start: Column, l_end: Column, r_start: str, r_end: str, max_value: Column,
                 bin_of: Callable[[Column], Column] = year_bin) -> DataFrame:
    """Left join each left row to the right rows with equal keys whose periods strictly
    overlap: ``l_start < coalesce(r_end, MAX)`` and ``r_start < coalesce(l_end, MAX)``.

    Both sides are listed under the bins they cover in which any row starts, and a pair is kept only in the bin of its later start, so it is found
    once; an empty or reversed left period is listed under its start only (only a
    right period around that start can meet it).  Left rows without a partner are
    restored once, with null right columns, by an anti-join on the whole left row.
    """
    tick = F.expr("INTERVAL 1 MICROSECOND")
    lcols = left.columns
    lft = (left.withColumn("__ls", l_start).withColumn("__le", F.coalesce(l_end, max_value))
           .withColumn("__lrow", F.struct(*[F.col(c) for c in lcols])))
    rgt = (right.withColumn("__rs", F.col(r_start))
           .withColumn("__re", F.coalesce(F.col(r_end), max_value)))
    bins = _bins_in_use(lft.select(bin_of(F.col("__ls"))).union(rgt.select(bin_of(F.col("__rs")))))

    def listed(side: DataFrame, first: str, last: str) -> DataFrame:
        """A side's rows under each bin; rows with a null start meet nothing."""
        s, e = F.col(first), F.col(last)
        hi = F.when(e <= s, bin_of(s)).otherwise(bin_of(e - tick))
        return side.where(s.isNotNull()).withColumn("__bin", F.explode(_within(bins, bin_of(s), hi)))

    lb = listed(lft, "__ls", "__le").alias("__l")
    rb = listed(rgt, "__rs", "__re").alias("__r")

    def lc(c):
        return F.col(f"__l.`{c}`")

    def rc(c):
        return F.col(f"__r.`{c}`")

    cond = ((lc("__bin") == rc("__bin")) & (lc("__ls") < rc("__re")) & (rc("__rs") < lc("__le"))
            & (bin_of(F.greatest(lc("__ls"), rc("__rs"))) == lc("__bin")))
    for lk, rk in keys:
        cond = cond & (lc(lk) == rc(rk))
    rcols = list(right.columns)
    matched = lb.join(rb, cond).select(*[lc(c).alias(c) for c in lcols], lc("__lrow").alias("__lrow"),
                                       *[rc(c).alias(c) for c in rcols])
    unmatched = (lft.join(matched.select("__lrow"), "__lrow", "left_anti")
                 .select(*lcols, "__lrow", *[F.lit(None).cast(right.schema[c].dataType).alias(c)
                                             for c in rcols]))
    return matched.unionByName(unmatched).drop("__lrow")


def keyed_overlap_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                       l_start: Column, l_end: Column, r_start: str, r_end: str, max_value: Column) -> DataFrame:
    """:func:`overlap_join` that lists only the rows of long keys under bins.

    The rows of other keys are compared within their key, so each side is shuffled once and as it is.
    A key is long if both sides together have more than ``LONG_KEY_ROWS`` rows of it.
    """
    lkeys, rkeys = [k for k, _ in keys], [k for _, k in keys]
    long = frequent_keys(left.select(*lkeys).union(right.select(*rkeys)), lkeys, LONG_KEY_ROWS)
    in_left, in_right = has_key(lkeys, long), has_key(rkeys, long)

    def whole(lft: DataFrame, rgt: DataFrame) -> DataFrame:
        lft = lft.withColumns({"__ls": l_start, "__le": F.coalesce(l_end, max_value)})
        rgt = rgt.withColumns({"__rs": F.col(r_start), "__re": F.coalesce(F.col(r_end), max_value)})
        overlap = (F.col("__ls") < F.col("__re")) & (F.col("__rs") < F.col("__le"))
        return (lft.join(rgt, reduce(Column.__and__, (lft[lk] == rgt[rk] for lk, rk in keys), overlap), "left")
                .drop("__ls", "__le", "__rs", "__re"))

    if in_left is False:
        return whole(left, right)
    return whole(left.where(~in_left), right.where(~in_right)).unionByName(
        overlap_join(left.where(in_left), right.where(in_right), keys, l_start, l_end, r_start, r_end, max_value))


def settle_periods(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   ranking: Sequence[str]) -> DataFrame:
    """Settle overlapping periods of days into one timeline per key (nulls are a key of their own).

    On each covered day the row with the latest start wins, then the one greatest in ``ranking``
    in turn, null being greatest.  Returns ``keys``, the winner's last ranking column,
    ``valid_from`` and ``valid_to`` per maximal run of days with that value, and whether any day
    of the run had more than one row (``contested``).  Rows that cover no day are ignored.

    The winner changes only on days when a row starts or ends.  Rows are cut at the ends of those
    years and equal pieces are merged, so what is compared within a key and year is bounded by
    the calendar, however many rows the key has.
    """
    s, e, value = F.col(start), F.col(end), ranking[-1]
    rank = F.struct(s.alias("start"), *[
        F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("it")).alias(c) for c in ranking])
    rows = (df.where(s.isNotNull() & (e.isNull() | (e > s)))
            .groupBy(F.struct(*keys).alias("__k"), s.alias("__s"), e.alias("__e"))
            .agg(F.max(rank).alias("__best"), F.count(F.lit(1)).alias("__n")))
    turns = (rows.select("__k", F.explode(F.array("__s", "__e")).alias("__day"))
             .where(F.col("__day").isNotNull()).distinct().withColumn("__year", F.year("__day")))
    last_year = F.coalesce(F.year(F.date_sub("__e", 1)), F.lit(2**31 - 1))
    pieces = (rows.join(_start_bins(turns, ["__k"], "__year"), "__k")
              .withColumn("__year", F.explode(_within("__key_bins", F.year("__s"), last_year)))
              .groupBy("__k", "__year", F.greatest("__s", F.make_date("__year", F.lit(1), F.lit(1))).alias("__s"),
                       F.least("__e", F.make_date(F.col("__year") + 1, F.lit(1), F.lit(1))).alias("__e"))
              .agg(F.max("__best").alias("__best"), F.sum("__n").alias("__n")))
    days = turns.groupBy("__k", "__year").agg(F.collect_set("__day").alias("__days"))
    covered = pieces.join(days, ["__k", "__year"]).select("__k", "__best", "__n", F.explode(F.filter(
        "__days", lambda day: (day >= F.col("__s")) & (day < F.col("__e")))).alias("__day"))
    free = turns.select("__k", F.lit(None).cast(covered.schema["__best"].dataType).alias("__best"),
                        F.lit(0).cast("long").alias("__n"), "__day")
    states = (covered.unionByName(free).groupBy("__k", "__day")
              .agg(F.max("__best")[value]["it"].alias(value), F.sum("__n").alias("__n")))
    in_order = Window.partitionBy("__k").orderBy("__day")     # at most one row per day of the calendar
    state = F.struct(F.col("__n") > 0, F.col(value))
    runs = (states.withColumn("__next", F.lead("__day").over(in_order))
            .withColumn("__turn", (~state.eqNullSafe(F.lag(state).over(in_order))).cast("int"))
            .withColumn("__run", F.sum("__turn").over(in_order)))
    return (runs.where("__n > 0").groupBy("__k", "__run").agg(
                F.min_by(value, "__day").alias(value), F.min("__day").alias("valid_from"),
                F.max_by("__next", "__day").alias("valid_to"), (F.max("__n") > 1).alias("contested"))
            .select(*[F.col("__k")[k].alias(k) for k in keys], value, "valid_from", "valid_to", "contested"))


def merge_periods(df: DataFrame, keys: Sequence[str], start: str, end: str, bucket: Column,
                  max_value: Column, amount: Column | None = None) -> DataFrame:
    """Merge overlapping or touching periods of each key into continuous spans.

    Periods covering nothing (end on or before start) and rows with a null
    start are ignored.  A period opens a new span when it starts after every
    earlier period of its key has ended; each row's span is the latest such
    opening at or before it.  Both steps are skew-safe running maxima, so a
    key with very many periods is spread over its buckets.  Returns ``keys``,
    ``span_start``, ``span_end`` (null when open) and ``period_count``, which adds up
    ``amount`` (1 per period by default).
    """
    amount = F.lit(1) if amount is None else amount
    v = (df.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
         .select(*keys, start, F.coalesce(F.col(end), max_value).alias("__e"), amount.cast("long").alias("__n")))
    order = [start, "__e"]
    reach = running_max_before(v, keys, order, "__e", bucket, "__reach")
    opens = reach.withColumn(
        "__open", F.when(F.col("__reach").isNull() | (F.col(start) > F.col("__reach")),
                         F.col(start)))
    spans = running_max_before(opens, keys, order, "__open", bucket, "__open_before") \
        .withColumn("__span", F.coalesce(F.col("__open"), F.col("__open_before")))
    merged = spans.groupBy(*keys, "__span").agg(F.max("__e").alias("__end"),
                                                F.sum("__n").alias("period_count"))
    return merged.select(*keys, F.col("__span").alias("span_start"),
                         F.when(F.col("__end") == max_value, F.lit(None))
                          .otherwise(F.col("__end")).alias("span_end"), "period_count")
