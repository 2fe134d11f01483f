"""Reports on how sales develop: retention of shops, restated months and a forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.dates import month_number, month_start
from velostat.functions.numeric import safe_divide
from velostat.operators.joins import broadcast_if_small
from velostat.operators.orderlines import KEY, VERSION_ORDER, has_key, valid_lines
from velostat.plans.wide import VALID_LINES_CTE as _V
from velostat.plans.wide import valid_current_lines
from velostat.session import ensure_checkpoint_dir
from velostat.sources.tables import read_bikes, read_bikeshops, read_orderlines


def cohort_retention(v: DataFrame) -> DataFrame:
    """Shops by the month of their first order: how many order again, and for how much, in each later month.

    The order lines are summed per shop and month once; first months and cohort sizes come from those sums.
    """
    monthly = v.groupBy("customer_id", month_start("order_date").alias("month")).agg(F.sum("total_price").alias("revenue"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (month_number("month") - month_number("cohort_month")).cast("int")
    cohorts = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_shops"), F.sum("revenue").alias("revenue")
    )
    # All shops of a cohort are active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_shops"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_shops", size).select(
        "cohort_month", "months_since", "cohort_shops", "active_shops", (F.col("active_shops") / F.col("cohort_shops")).alias("retention"), "revenue"
    )


def shop_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many shops keep ordering in the months after their first order."""
    return cohort_retention(valid_current_lines(spark, data_dir))


def restated_months(orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame, months_open: int = 2) -> DataFrame:
    """Each month's sales as first reported, when it was closed, and as known now.

    A month is closed ``months_open`` months after its first day. A version of a line was current at that
    time if it had been loaded and the line's next version had not, so the next load time of each version
    answers this for all closing dates in one pass. Of an exact repeat the later copy counts.
    """
    later = F.lead("loaded_at").over(Window.partitionBy(*KEY).orderBy(*VERSION_ORDER))
    closed = F.add_months(month_start("order_date"), months_open).cast("timestamp_ntz")
    versions = orderlines.where(has_key(orderlines)).withColumn("_next", later)
    first = (F.col("loaded_at") < closed) & (F.col("_next").isNull() | (F.col("_next") >= closed))
    versions = versions.withColumn("first", first).withColumn("now", F.col("_next").isNull()).where("first or now")
    months = valid_lines(versions, bikes, bikeshops, keep=["first", "now"]).groupBy(month_start("order_date").alias("year_month"))

    def total(flag: str):
        return F.sum(F.when(F.col(flag), F.col("total_price")).otherwise(0.0)).alias(f"sales_{flag}")

    out = months.agg(total("first"), total("now")).withColumn("diff", F.col("sales_now") - F.col("sales_first"))
    return out.withColumn("pct_diff", safe_divide("diff", "sales_first"))


def monthly_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales as first reported beside the sales after all late and re-sent lines."""
    return restated_months(read_orderlines(spark, data_dir), read_bikes(spark, data_dir), read_bikeshops(spark, data_dir))


def seasonal_forecast(v: DataFrame, by: str = "category_2", ahead: int = 12) -> DataFrame:
    """Sales per ``by`` and month for the ``ahead`` months after the last one, from a straight trend and a
    level for each calendar month, fitted by least squares.

    With one level per calendar month, the slope is that of the deviations from the means of the calendar
    months, and each level is such a mean less the trend there; so sums per series and calendar month are
    enough. Months without sales count as 0. Under 13 months no trend can be told from the season, and
    there are no rows.
    """
    ensure_checkpoint_dir(v.sparkSession)
    monthly = v.groupBy(F.col(by), month_start("order_date").alias("month")).agg(F.sum("total_price").alias("sales")).checkpoint()
    span = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    span = span.select("first", "last", (month_number("last") - month_number("first") + 1).alias("n")).first()
    months = span.n or 0
    calendar = v.sparkSession.range(1, months + ahead + 1).select(
        F.col("id").alias("t"), F.add_months(F.lit(span.first), F.col("id").cast("int") - 1).alias("year_month")
    )
    calendar = calendar.withColumn("season", F.month("year_month"))
    seasons = calendar.where(F.col("t") <= months).groupBy("season").agg(
        F.count(F.lit(1)).alias("years"), F.avg("t").alias("mean_t"), F.var_pop("t").alias("var_t")
    )
    seasons = seasons.withColumn("spread", F.sum(F.col("years") * F.col("var_t")).over(Window.partitionBy()))
    known = monthly.join(broadcast_if_small(calendar), monthly["month"] == calendar["year_month"]).join(broadcast_if_small(seasons), "season")
    slopes = known.groupBy(by).agg((F.sum((F.col("t") - F.col("mean_t")) * F.col("sales")) / F.first("spread")).alias("slope"))
    levels = known.groupBy(F.col(by).alias("_series"), "season").agg(F.sum("sales").alias("season_sales"))
    coming = calendar.where((F.col("t") > months) & F.lit(months > 12)).join(seasons, "season")
    # Every series gets every coming month: as many rows as the result has.
    grid = slopes.join(broadcast_if_small(coming)).alias("g")
    same = F.col(f"g.{by}").eqNullSafe(F.col("_series")) & (F.col("g.season") == levels["season"])
    mean = F.coalesce(F.col("season_sales"), F.lit(0.0)) / F.col("years")
    forecast = mean + F.col("slope") * (F.col("t") - F.col("mean_t"))
    return grid.join(broadcast_if_small(levels), same, "left").select(f"g.{by}", "year_month", forecast.alias("forecast"))


def category_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next twelve months of sales per secondary category."""
    return seasonal_forecast(valid_current_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.

SHOP_COHORT_RETENTION_SQL = _V + """
, f AS (SELECT customer_id, date_trunc('month', min(order_date)) AS c FROM v GROUP BY customer_id),
n AS (SELECT c, count(*) AS shops FROM f GROUP BY c)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(date_diff('month', f.c, date_trunc('month', order_date)) AS INTEGER) AS months_since,
       any_value(n.shops) AS cohort_shops, count(DISTINCT v.customer_id) AS active_shops,
       count(DISTINCT v.customer_id) / any_value(n.shops) AS retention, SUM(total_price) AS revenue
FROM v JOIN f USING (customer_id) JOIN n ON f.c = n.c GROUP BY 1, 2"""

# Works out the current versions once for every month, by its own closing date.
MONTHLY_SALES_RESTATEMENT_SQL = _V + """
, m AS (SELECT DISTINCT date_trunc('month', order_date) AS m FROM orderlines WHERE order_date IS NOT NULL),
k AS (SELECT m.m, o.*, row_number() OVER (PARTITION BY m.m, order_id, order_line
                                          ORDER BY loaded_at DESC, source_file DESC, row_index DESC) AS rn
      FROM m JOIN orderlines o ON o.loaded_at < m.m + INTERVAL 2 MONTH
      WHERE order_id IS NOT NULL AND order_line IS NOT NULL),
a AS (SELECT k.m, SUM(b.price * k.quantity) AS s FROM k JOIN bikes b ON k.product_id = b.bike_id
      JOIN bikeshops s ON k.customer_id = s.bikeshop_id
      WHERE rn = 1 AND date_trunc('month', order_date) = k.m AND k.quantity IS NOT NULL AND b.price IS NOT NULL GROUP BY k.m),
z AS (SELECT date_trunc('month', order_date) AS m, SUM(total_price) AS s FROM v GROUP BY 1),
r AS (SELECT CAST(coalesce(a.m, z.m) AS DATE) AS year_month, coalesce(a.s, 0) AS sales_first, coalesce(z.s, 0) AS sales_now
      FROM a FULL JOIN z ON a.m = z.m)
SELECT *, sales_now - sales_first AS diff, CASE WHEN sales_first <> 0 THEN (sales_now - sales_first) / sales_first END AS pct_diff FROM r"""
