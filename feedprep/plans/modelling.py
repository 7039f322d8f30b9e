"""What a marketing model needs beyond the feeds: media pressure that carries
over from week to week, orders expected but not yet in, how long orders take to
become active, weeks out of the ordinary, and a first model on the weekly panel.

Raw documents are aggregated first; everything after that works on rows bounded
by calendar weeks or days, also where a window covers them all.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedprep.errors import FeedError
from feedprep.functions.dates import MS_PER_DAY, epoch_ms_of, to_epoch_ms, week_ending_from_epoch_ms
from feedprep.functions.text import title_strip
from feedprep.plans import orders, paid_media, sales
from feedprep.plans.publish import PANEL_FIRST_WEEK, PANEL_LAST_WEEK, weekly_model_panel
from feedprep.session import stage
from feedprep.sources.tables import read_table

WEEK = "INTERVAL 7 DAYS"


def weeks_between(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr(WEEK)))


# ---------------------------------------------------------------- media


def media_carry_over(weekly: DataFrame, kept: float = 0.5, last_week: dt.date = PANEL_LAST_WEEK) -> DataFrame:
    """Weekly spend per channel and ``carried``, the pressure it leaves: the
    week's spend and a share ``kept`` of the pressure of the week before.

    ``weekly`` has media_channel, week and spend. Every channel, the null one
    included, has a row for each week from its first to ``last_week`` or the last
    week of any channel.
    """
    spend = weekly.select("media_channel", "week", F.coalesce("spend", F.lit(0.0)).alias("spend"))
    last = spend.agg(F.greatest(F.max("week"), F.lit(last_week)).alias("last"))
    weeks = spend.groupBy("media_channel").agg(F.min("week").alias("first")).join(F.broadcast(last))
    empty = weeks.select("media_channel", weeks_between(F.col("first"), F.col("last")).alias("week"), F.lit(0.0).alias("spend"))
    filled = spend.unionByName(empty).groupBy("media_channel", "week").agg(F.sum("spend").alias("spend"))
    so_far = F.collect_list("spend").over(Window.partitionBy("media_channel").orderBy("week"))
    return filled.withColumn("carried", F.aggregate(so_far, F.lit(0.0), lambda carried, week: carried * kept + week))


def media_carry_over_job(spark: SparkSession, root: str) -> DataFrame:
    feed = paid_media.paid_media_feed(read_table(spark, root, "paid_media_rows"), sort=False)
    return media_carry_over(paid_media.weekly_paid_media(feed))


# ---------------------------------------------------------------- orders


def expected_final_orders(latest: DataFrame, as_of: dt.date = PANEL_LAST_WEEK, start: dt.date = sales.START) -> DataFrame:
    """Orders per creation week that reached 90% probability by the end of
    ``as_of`` (a Sunday), and how many are expected in the end.

    Recent weeks are still filling up. How much the count of a week grows from
    one week of age to the next is taken from all weeks old enough to show it,
    and a week's count is multiplied by the growth still ahead of it. ``latest``
    has one document per order.
    """
    created, reached = F.col("funnel_create_date"), F.col("probability_90_date")
    end = epoch_ms_of(as_of + dt.timedelta(days=1))
    week = week_ending_from_epoch_ms(created)
    lag = F.datediff(week_ending_from_epoch_ms(reached), week) / 7
    rows = latest.where((reached >= created) & (reached < end)).select(week.alias("week"), lag.cast("int").alias("age"))
    counts = rows.where(F.col("week") >= F.lit(start)).groupBy("week", "age").agg(F.count("*").alias("n"))
    now = (F.datediff(F.lit(as_of), "week") / 7).cast("int")
    ages = counts.select("week").distinct().select("week", F.explode(F.sequence(F.lit(0), now)).alias("age"))
    by_age = Window.partitionBy("week").orderBy("age")
    triangle = ages.join(counts, ["week", "age"], "left").select(
        "week", "age", now.alias("now"), F.sum(F.coalesce("n", F.lit(0))).over(by_age).alias("reached")
    )
    triangle = stage(triangle.withColumn("next", F.lead("reached").over(by_age)), "run-off")
    growth = triangle.groupBy("age").agg(F.sum("next").alias("later"), F.sum(F.when(F.col("next").isNotNull(), F.col("reached"))).alias("earlier"))
    factor = F.when(F.col("earlier") > 0, F.col("later") / F.col("earlier")).otherwise(1.0)
    ahead = F.product(factor).over(Window.orderBy(F.desc("age")))
    growth = growth.select(F.col("age").alias("now"), ahead.alias("ahead"))
    final = triangle.where("age = now").join(F.broadcast(growth), "now")
    return final.select("week", F.col("reached").alias("orders"), (F.col("reached") * F.col("ahead")).alias("expected"))


def expected_final_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return expected_final_orders(orders.latest_per_order(read_table(spark, root, "funnel_orders")))


def order_activation_curve(docs: DataFrame, status: str = "active") -> DataFrame:
    """Share of orders not yet active by whole days since creation: days,
    at_risk, activated and open_share.

    An order that never became active is followed up to its last change and
    counts as open until then, whatever became of it later (a Kaplan-Meier
    curve).
    """
    history = orders.order_status_history(docs).where(F.col("status") == status)
    active = history.groupBy("so_no").agg(F.min_by("valid_from", "step").alias("since"), F.lit(True).alias("activated"))
    spans = docs.groupBy(orders.order_key().alias("so_no")).agg(
        F.min("funnel_create_date").alias("created"), F.max("funnel_last_modified").alias("last")
    )
    spans = spans.where(F.col("so_no").isNotNull()).join(active, "so_no", "left")
    until = F.when(F.col("activated"), to_epoch_ms("since")).otherwise(F.col("last"))
    followed = spans.select((until - F.col("created")).alias("ms"), F.coalesce("activated", F.lit(False)).alias("activated")).where("ms >= 0")
    days = F.floor(F.col("ms") / MS_PER_DAY).alias("days")
    counts = followed.groupBy(days).agg(F.count("*").alias("n"), F.count_if("activated").alias("activated"))
    counts = counts.withColumn("at_risk", F.sum("n").over(Window.orderBy(F.desc("days"))))
    still_open = F.product(1 - F.col("activated") / F.col("at_risk")).over(Window.orderBy("days"))
    return counts.where("activated > 0").select("days", "at_risk", "activated", still_open.alias("open_share"))


def order_activation_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return order_activation_curve(read_table(spark, root, "funnel_orders"))


def median(values: Column) -> Column:
    """Middle value of an array, or the mean of the two in the middle."""
    ordered, size = F.array_sort(values), F.size(values)
    low, high = F.floor((size + 1) / 2).cast("int"), F.floor(size / 2).cast("int") + 1
    return (F.element_at(ordered, low) + F.element_at(ordered, high)) / 2


def unusual_sales_weeks(
    weekly: DataFrame,
    around: int = 6,
    limit: float = 4.0,
    first_week: dt.date = PANEL_FIRST_WEEK,
    last_week: dt.date = PANEL_LAST_WEEK,
) -> DataFrame:
    """Every week of every state with its orders, what is usual around it (the
    median of the weeks from ``around`` before to ``around`` after), their
    spread (median distance from usual, at least 1), and whether the orders lie
    more than ``limit`` spreads away.

    ``weekly`` is the flagship feed. Labels are cleaned after counting, once
    per spelling and week.
    """
    counts = weekly.where(F.col(sales.P90_DATE).between(first_week, last_week))
    counts = counts.groupBy("blk_state", F.col(sales.P90_DATE).alias("week")).agg(F.sum(sales.ORDER_NO).alias("orders"))
    counts = counts.groupBy(title_strip("blk_state").alias("state"), "week").agg(F.sum("orders").alias("orders"))
    weeks = weeks_between(F.lit(first_week), F.lit(last_week)).alias("week")
    empty = counts.select("state").distinct().select("state", weeks, F.lit(0).cast("long").alias("orders"))
    filled = counts.unionByName(empty).groupBy("state", "week").agg(F.sum("orders").alias("orders"))
    near = Window.partitionBy("state").orderBy("week").rowsBetween(-around, around)
    found = filled.withColumn("near", F.collect_list("orders").over(near)).withColumn("usual", median(F.col("near")))
    distances = F.transform("near", lambda orders: F.abs(orders - F.col("usual")))
    found = found.withColumn("spread", F.greatest(median(distances), F.lit(1.0)))
    unusual = F.abs(F.col("orders") - F.col("usual")) > limit * F.col("spread")
    return found.select("state", "week", "orders", "usual", "spread", unusual.alias("unusual"))


def unusual_sales_weeks_job(spark: SparkSession, root: str) -> DataFrame:
    return unusual_sales_weeks(sales.weekly_sales(read_table(spark, root, "funnel_orders")))


# ---------------------------------------------------------------- model


#: How much of an input the others may explain before it counts as determined by them.
DETERMINED = 1 - 1e-9


def fit_linear_model(rows: DataFrame, target: str, inputs: list[str]) -> DataFrame:
    """Ordinary least squares with a constant: term, coefficient, std_error,
    contribution (to the target's sum over all rows) and vif (how much an input
    overlaps with the others; null for the constant).

    An input that never changes is left out; one that the others determine is an
    error. Columns are centred and scaled before their products are summed, in
    one aggregation each, so units don't matter and only sums reach the driver.
    """
    columns = [target, *inputs]
    stats = rows.agg(F.count("*"), *[f(c) for c in columns for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()
    n, stats = stats[0], np.array(stats[1:], float).reshape(len(columns), 4)
    moving = [i for i in range(1, len(columns)) if stats[i, 2] < stats[i, 3]]
    if n <= len(moving) + 1:
        raise FeedError(f"{n} rows are too few for {len(moving) + 1} terms")
    mean, scale = stats[:, 0], np.where(stats[:, 2] < stats[:, 3], stats[:, 1], 1.0)
    scaled = [(F.col(c) - F.lit(float(mean[i]))) / F.lit(float(scale[i])) for i, c in enumerate(columns)]
    used = [0, *moving]
    sums = rows.agg(*[F.sum(scaled[i] * scaled[j]) for i in used for j in used]).first()
    moments = np.array(sums, float).reshape(len(used), len(used))
    inner, outer = moments[1:, 1:], moments[1:, 0]
    for place, i in enumerate(moving):
        others = np.delete(np.arange(len(moving)), place)
        explained = inner[place, others] @ np.linalg.lstsq(inner[np.ix_(others, others)], inner[others, place], rcond=None)[0]
        if explained > DETERMINED * inner[place, place]:
            raise FeedError(f"{columns[i]} is fully determined by the other inputs")
    inverse = np.linalg.inv(inner)
    slopes = inverse @ outer
    variance = max(moments[0, 0] - slopes @ outer, 0.0) / (n - len(moving) - 1)
    unit = scale[0] / scale[moving]
    slopes = slopes * unit
    constant = mean[0] - slopes @ mean[moving]
    ratio = mean[moving] / scale[moving]
    constant_error = scale[0] * np.sqrt(variance * (1 / n + ratio @ inverse @ ratio))
    terms = [("constant", float(constant), float(constant_error), float(constant * n), None)]
    errors, overlap = np.sqrt(variance * np.diag(inverse)) * unit, np.diag(inverse) * np.diag(inner)
    for place, i in enumerate(moving):
        slope = float(slopes[place])
        terms.append((columns[i], slope, float(errors[place]), float(slope * mean[i] * n), float(overlap[place])))
    return rows.sparkSession.createDataFrame(terms, "term string, coefficient double, std_error double, contribution double, vif double")


def media_mix_model(panel: DataFrame, carried: DataFrame) -> DataFrame:
    """What media, events, press coverage and offers add to weekly orders.

    ``panel`` is the weekly model panel and ``carried`` the media pressure per
    channel and week.
    """
    media = carried.groupBy("week").agg(F.sum("carried").alias("media"))
    rows = panel.join(media, "week", "left").fillna(0.0, ["media"])
    return fit_linear_model(stage(rows, "model-rows"), "orders", ["media", "events", "ad_value", "offers"])


def media_mix_model_job(spark: SparkSession, root: str) -> DataFrame:
    return media_mix_model(weekly_model_panel(spark, root), media_carry_over_job(spark, root))


# ---------------------------------------------------------------- reference SQL

MEDIA_CARRY_OVER_SQL = f"""
WITH w AS (SELECT media_channel, week, coalesce(spend, 0.0) AS spend FROM ({paid_media.WEEKLY_PAID_MEDIA_SQL})),
g AS (SELECT media_channel, CAST(unnest(generate_series(CAST(min(week) AS TIMESTAMP),
        CAST(greatest(DATE '2024-10-20', (SELECT max(week) FROM w)) AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week
      FROM w GROUP BY media_channel),
s AS (SELECT g.media_channel, g.week, coalesce(w.spend, 0.0) AS spend
      FROM g LEFT JOIN w ON g.media_channel IS NOT DISTINCT FROM w.media_channel AND w.week = g.week)
SELECT *, list_reduce(list(spend) OVER (PARTITION BY media_channel ORDER BY week), lambda carried, week: carried * 0.5 + week) AS carried
FROM s
"""

EXPECTED_FINAL_ORDERS_SQL = f"""
WITH o AS (
  SELECT CAST(date_trunc('week', epoch_ms(funnel_create_date)) AS DATE) + 6 AS week,
         CAST(date_trunc('week', epoch_ms(probability_90_date)) AS DATE) + 6 AS reached
  FROM ({orders.UPSERT_SALES_ORDERS_SQL})
  WHERE probability_90_date >= funnel_create_date AND probability_90_date < 1729468800000),
w AS (SELECT week, CAST((DATE '2024-10-20' - week) / 7 AS INTEGER) AS age, count(*) AS orders
      FROM o WHERE week >= DATE '2022-01-01' GROUP BY week),
r AS (SELECT w.week, w.age, k, count(o.week) AS n
      FROM w CROSS JOIN generate_series(0, 200) AS s(k)
      LEFT JOIN o ON o.week = w.week AND (o.reached - o.week) / 7 <= k
      WHERE k <= w.age GROUP BY ALL),
f AS (SELECT a.k, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS factor
      FROM r a JOIN r b ON a.week = b.week AND b.k = a.k + 1 GROUP BY a.k)
SELECT w.week, w.orders, w.orders * coalesce((SELECT product(factor) FROM f WHERE f.k >= w.age), 1.0) AS expected FROM w
"""

ORDER_ACTIVATION_CURVE_SQL = f"""
WITH h AS ({orders.ORDER_STATUS_HISTORY_SQL}),
a AS (SELECT so_no, arg_min(coalesce(epoch_ms(valid_from), -1), step) AS since FROM h WHERE status = 'active' GROUP BY so_no),
s AS (SELECT trim(funnel_so_no) AS so_no, min(funnel_create_date) AS created, max(funnel_last_modified) AS last
      FROM funnel_orders WHERE trim(funnel_so_no) NOT IN ('', '-') GROUP BY 1),
d AS (SELECT CASE WHEN a.so_no IS NULL THEN last ELSE nullif(since, -1) END - created AS ms, a.so_no IS NOT NULL AS active
      FROM s LEFT JOIN a ON s.so_no = a.so_no),
e AS (SELECT CAST(ms // 86400000 AS BIGINT) AS days, active FROM d WHERE ms >= 0),
t AS (SELECT x.days, (SELECT count(*) FROM e WHERE e.days >= x.days) AS at_risk, x.activated
      FROM (SELECT days, count(*) AS activated FROM e WHERE active GROUP BY days) AS x)
SELECT days, at_risk, activated, product(1 - activated / at_risk) OVER (ORDER BY days) AS open_share FROM t
"""

UNUSUAL_SALES_WEEKS_SQL = f"""
WITH c AS (SELECT {sales._TITLE_STRIP_SQL.format(c="blk_state")} AS state, probability_90_date AS week, sum(funnel_so_no) AS n
           FROM ({sales.WEEKLY_SALES_SQL}) WHERE probability_90_date BETWEEN DATE '2022-01-02' AND DATE '2024-10-20' GROUP BY ALL),
g AS (SELECT s.state, w.week, CAST(coalesce(c.n, 0) AS BIGINT) AS orders
      FROM (SELECT DISTINCT state FROM c) AS s
      CROSS JOIN (SELECT CAST(unnest(generate_series(TIMESTAMP '2022-01-02', TIMESTAMP '2024-10-20', INTERVAL 7 DAY)) AS DATE) AS week) AS w
      LEFT JOIN c ON c.state = s.state AND c.week = w.week),
u AS (SELECT a.state, a.week, a.orders, median(b.orders) AS usual
      FROM g a JOIN g b ON a.state = b.state AND b.week BETWEEN a.week - 42 AND a.week + 42 GROUP BY ALL),
v AS (SELECT u.*, greatest(median(abs(b.orders - u.usual)), 1.0) AS spread
      FROM u JOIN g b ON u.state = b.state AND b.week BETWEEN u.week - 42 AND u.week + 42 GROUP BY ALL)
SELECT state, week, orders, usual, spread, abs(orders - usual) > 4 * spread AS unusual FROM v
"""
