"""Work on inclusive date intervals: days, weeks, busy periods, overlaps.

Interval tables repeat the same ranges many times (one product's offers,
one category's events), so every step that would otherwise gather a whole
group into one task first folds identical intervals into one weighted row.
A group's work is then bounded by its distinct intervals, which the
calendar bounds, not by how many rows share the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedprep.functions.dates import week_ending


def expand_days(df: DataFrame, start: str, end: str, day_col: str = "day") -> DataFrame:
    """One row per input row and each day from ``start`` to ``end`` inclusive."""
    return df.withColumn(day_col, F.explode(F.sequence(F.col(start), F.col(end))))


def expand_weeks(df: DataFrame, start: str, end: str, week_col: str = "week") -> DataFrame:
    """One row per input row and each Sunday-labelled week its range touches."""
    weeks = F.sequence(week_ending(F.col(start)), week_ending(F.col(end)), F.expr("INTERVAL 7 DAYS"))
    return df.withColumn(week_col, F.explode(weeks))


def fold_intervals(df: DataFrame, group: Sequence[str], start: str, end: str, weight_col: str = "__n") -> DataFrame:
    """Distinct (group, start, end) with how many rows carried each."""
    return df.groupBy(*group, start, end).agg(F.count(F.lit(1)).alias(weight_col))


def merge_periods(
    df: DataFrame,
    group: Sequence[str],
    start: str,
    end: str,
    out_start: str = "start",
    out_end: str = "end",
    count_col: str = "events",
) -> DataFrame:
    """Merge intervals that overlap or touch (one starts the day after
    another ends) into continuous periods per group, transitively.

    Gaps-and-islands over folded intervals: sorted by start, an interval
    opens a new period when it starts more than one day after every earlier
    interval of its group has ended.
    """
    folded = fold_intervals(df, group, start, end)
    w = Window.partitionBy(*group).orderBy(F.col(start), F.col(end))
    prev_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(prev_end.isNull() | (F.col(start) > F.date_add(prev_end, 1)), 1).otherwise(0)
    flagged = folded.withColumn("__open", opens)
    numbered = flagged.withColumn(
        "__period", F.sum("__open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy(*group, "__period").agg(
        F.min(start).alias(out_start), F.max(end).alias(out_end), F.sum("__n").cast("long").alias(count_col)
    ).drop("__period")


def daily_running(df: DataFrame, group: Sequence[str], start: str, end: str, day_col: str = "day") -> DataFrame:
    """How many intervals hold each day, per group (days with none omitted)."""
    folded = fold_intervals(df, group, start, end)
    days = expand_days(folded, start, end, day_col)
    return days.groupBy(*group, day_col).agg(F.sum("__n").cast("long").alias("running"))


def overlap_summary(df: DataFrame, group: Sequence[str], start: str, end: str) -> DataFrame:
    """Per group: days covered by two or more intervals (``overlap_days``)
    and the most intervals covering one day (``max_running``).

    A sweep line: each interval adds +1 on its first day and -1 on the day
    after its last, the changes are summed per group and day (bounded by
    the calendar, however many intervals share a group), and a running sum
    over the sorted change days gives the count on each stretch of days up
    to the next change. No interval is expanded into its days.
    """
    folded = fold_intervals(df, group, start, end)
    changes = folded.select(
        *group,
        F.inline(
            F.array(
                F.struct(F.col(start).alias("day"), F.col("__n").alias("delta")),
                F.struct(F.date_add(F.col(end), 1).alias("day"), (-F.col("__n")).alias("delta")),
            )
        ),
    )
    per_day = changes.groupBy(*group, "day").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*group).orderBy("day")
    running = per_day.withColumns(
        {
            "running": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "__next": F.lead("day").over(w),
        }
    )
    span = F.datediff(F.col("__next"), F.col("day"))
    return running.groupBy(*group).agg(
        F.coalesce(F.sum(F.when(F.col("running") >= 2, span)), F.lit(0)).cast("long").alias("overlap_days"),
        F.max("running").cast("long").alias("max_running"),
    )


def weekly_running(df: DataFrame, group: Sequence[str], start: str, end: str, week_col: str = "week") -> DataFrame:
    """Per group and Sunday-labelled week: how many intervals touch the week
    (``running``); weeks touched by none are omitted.

    A sweep line over weeks: +1 at the week of the start, -1 at the week
    after the week of the end, summed per group and week; a running sum over
    the change weeks gives each stretch's count, and each stretch with a
    positive count is expanded into its weeks. Work is bounded by the
    calendar per group, not by the number of intervals.
    """
    folded = fold_intervals(df, group, start, end)
    first = week_ending(F.col(start))
    after = F.date_add(week_ending(F.col(end)), 7)
    changes = folded.select(
        *group,
        F.inline(
            F.array(
                F.struct(first.alias("__wk"), F.col("__n").alias("delta")),
                F.struct(after.alias("__wk"), (-F.col("__n")).alias("delta")),
            )
        ),
    )
    per_week = changes.groupBy(*group, "__wk").agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy(*group).orderBy("__wk")
    stretches = per_week.withColumns(
        {
            "running": F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "__next": F.lead("__wk").over(w),
        }
    ).where((F.col("running") > 0) & F.col("__next").isNotNull())
    weeks = F.sequence(F.col("__wk"), F.date_sub(F.col("__next"), 7), F.expr("INTERVAL 7 DAYS"))
    return stretches.select(*group, F.explode(weeks).alias(week_col), F.col("running").cast("long"))
