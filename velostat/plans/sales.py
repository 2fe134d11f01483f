"""Revenue reports over the wide table: totals, categories, periods and period-over-period change.

Each report is a function of ``(spark, data_dir)``; the ``*_of`` functions take the wide table (or
the period table) so reports compose. Group-bys aggregate partially before the shuffle, so a hot
key (a shop or a month holding a large share of lines) does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.functions.dates import month_abbrev, month_start
from velostat.functions.formats import with_dollar_text, with_percent_text
from velostat.functions.numeric import safe_ln, safe_sqrt
from velostat.operators.periods import first_value, linear_trend, period_change, running_sum
from velostat.plans.wide import VALID_LINES_CTE as _V
from velostat.plans.wide import valid_current_lines

# ---------------------------------------------------------------------------------------------
# Totals


def total_revenue_of(v: DataFrame) -> DataFrame:
    return v.agg(F.coalesce(F.sum("total_price"), F.lit(0.0)).alias("revenue"))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue of all valid current lines; 0 when there are none."""
    return total_revenue_of(valid_current_lines(spark, data_dir))


def mean_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value of an order line."""
    v = valid_current_lines(spark, data_dir)
    return v.agg(F.avg("total_price").alias("mean_total_price"))


def line_value_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural log and square root of each line value; null where undefined."""
    v = valid_current_lines(spark, data_dir)
    return v.select(
        "order_id",
        "order_line",
        "total_price",
        safe_ln("total_price").alias("total_price_log"),
        safe_sqrt("total_price").alias("total_price_sqrt"),
    )


# ---------------------------------------------------------------------------------------------
# Categories


def _positioned(df: DataFrame, name: str, order) -> DataFrame:
    # One row per category: a report-sized table, so a single ordered window is cheap.
    return df.withColumn(name, F.row_number().over(Window.partitionBy().orderBy(*order)))


def revenue_by_category_1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per primary category, largest first."""
    v = valid_current_lines(spark, data_dir)
    agg = v.groupBy("category_1").agg(F.sum("total_price").alias("revenue"))
    out = _positioned(agg, "position", [F.desc("revenue"), F.asc_nulls_last("category_1")])
    return out.select("position", "category_1", "revenue")


def revenue_by_category_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per primary category, secondary category and frame material, largest first."""
    v = valid_current_lines(spark, data_dir)
    keys = ["category_1", "category_2", "frame_material"]
    agg = v.groupBy(*keys).agg(F.sum("total_price").alias("revenue"))
    out = _positioned(agg, "position", [F.desc("revenue")] + [F.asc_nulls_last(k) for k in keys])
    return out.select("position", *keys, "revenue")


def revenue_by_subcategory_of(v: DataFrame) -> DataFrame:
    """Revenue per secondary category; ``level`` 1 is the largest. The null category has no level."""
    agg = v.groupBy("category_2").agg(F.sum("total_price").alias("revenue"))
    w = Window.partitionBy(F.col("category_2").isNull()).orderBy(F.desc("revenue"), F.asc("category_2"))
    level = F.when(F.col("category_2").isNotNull(), F.row_number().over(w))
    return agg.select("category_2", level.cast("int").alias("level"), "revenue")


def revenue_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per secondary category; ``level`` 1 is the largest. The null category has no level."""
    return revenue_by_subcategory_of(valid_current_lines(spark, data_dir))


def sales_by_category_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per primary category with dollar text, as in the category summary table."""
    v = valid_current_lines(spark, data_dir)
    agg = v.groupBy("category_1").agg(F.sum("total_price").alias("Sales"))
    agg = agg.withColumnRenamed("category_1", "Primary Category")
    return with_dollar_text(agg, "Sales", "Sales1")


def distinct_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (primary, secondary) category pairs that were sold."""
    return valid_current_lines(spark, data_dir).select("category_1", "category_2").distinct()


def distinct_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sold values of each category column and of frame material, one row per value."""
    v = valid_current_lines(spark, data_dir)
    cols = ["category_1", "category_2", "frame_material"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
    return v.select(F.inline(pairs)).distinct()


def lines_in_subcategories(spark: SparkSession, data_dir: str, categories=("Over Mountain", "Trail", "Endurance Road")) -> DataFrame:
    """Lines whose secondary category is one of ``categories`` (exact text)."""
    v = valid_current_lines(spark, data_dir)
    return v.where(F.coalesce(F.col("category_2").isin(*categories), F.lit(False)))


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the numeric columns of the wide table, in its column order."""
    from velostat.operators.columns import select_numeric

    return select_numeric(valid_current_lines(spark, data_dir))


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's position, name and Spark type name."""
    from velostat.operators.columns import structure

    return structure(valid_current_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Periods


def sales_by_year_of(v: DataFrame) -> DataFrame:
    return v.groupBy(F.year("order_date").alias("year")).agg(F.sum("total_price").alias("sales"))


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per calendar year."""
    return sales_by_year_of(valid_current_lines(spark, data_dir))


def sales_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per year and month with an English month label; ``month_num`` sorts by calendar."""
    v = valid_current_lines(spark, data_dir)
    agg = v.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month_num")).agg(
        F.sum("total_price").alias("sales"), F.min("order_date").alias("_d")
    )
    return agg.select("year", month_abbrev("_d").alias("month"), "month_num", "sales")


def sales_by_month_of(v: DataFrame) -> DataFrame:
    return v.groupBy(month_start("order_date").alias("year_month")).agg(F.sum("total_price").alias("sales"))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales; months without lines are absent."""
    return sales_by_month_of(valid_current_lines(spark, data_dir))


def monthly_sales_by_category_of(v: DataFrame) -> DataFrame:
    return v.groupBy(month_start("order_date").alias("year_month"), "category_1").agg(
        F.sum("total_price").alias("sales")
    )


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per primary category."""
    return monthly_sales_by_category_of(valid_current_lines(spark, data_dir))


def _with_pct_text(df: DataFrame) -> DataFrame:
    return with_percent_text(df, "pct_diff_1", "pct_diff_1_chr")


def yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of sales as amount, ratio and percent text."""
    years = sales_by_year_of(valid_current_lines(spark, data_dir))
    return _with_pct_text(period_change(years, "sales", ["year"]))


def monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of sales as amount, ratio and percent text."""
    months = sales_by_month_of(valid_current_lines(spark, data_dir))
    return _with_pct_text(period_change(months, "sales", ["year_month"]))


def category_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change within each primary category."""
    months = monthly_sales_by_category_of(valid_current_lines(spark, data_dir))
    return period_change(months, "sales", ["year_month"], by=["category_1"])


def customer_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year sales change of every shop; the window is partitioned by shop."""
    v = valid_current_lines(spark, data_dir)
    years = v.groupBy("customer_id", F.year("order_date").alias("year")).agg(F.sum("total_price").alias("sales"))
    return period_change(years, "sales", ["year"], by=["customer_id"])


def yearly_sales_vs_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's sales beside the sales of the earliest year."""
    years = sales_by_year_of(valid_current_lines(spark, data_dir))
    return first_value(years, "sales", "sales_first", ["year"])


def yearly_cumulative_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total of yearly sales."""
    years = sales_by_year_of(valid_current_lines(spark, data_dir))
    return running_sum(years, "sales", "cumulative_sales", ["year"])


def yearly_sales_trend_of(v: DataFrame) -> DataFrame:
    """Least-squares line of yearly sales on year, with fitted values."""
    years = sales_by_year_of(v)
    return linear_trend(years, "year", "sales").select("year", "sales", "slope", "intercept", "fitted")


def yearly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of yearly sales on year, with fitted values."""
    return yearly_sales_trend_of(valid_current_lines(spark, data_dir))


def revenue_by_year_labelled_of(v: DataFrame) -> DataFrame:
    """Yearly revenue with a label in millions of dollars, such as ``$11.29M``."""
    years = sales_by_year_of(v).withColumnRenamed("sales", "revenue")
    return with_dollar_text(years, "revenue", "label", scale=1e-6, suffix="M")


def revenue_by_year_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly revenue with a label in millions of dollars, such as ``$11.29M``."""
    return revenue_by_year_labelled_of(valid_current_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Orders and shops


def order_value_of(v: DataFrame) -> DataFrame:
    return v.groupBy("order_id").agg(
        F.sum("quantity").alias("total_quantity"), F.sum("total_price").alias("total_price")
    )


def order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and value of each order."""
    return order_value_of(valid_current_lines(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and number of distinct buying shops per state."""
    v = valid_current_lines(spark, data_dir)
    return v.groupBy("state").agg(
        F.sum("total_price").alias("revenue"), F.count_distinct("customer_id").alias("shops")
    )


def shop_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines, quantity, revenue and mean order value per shop."""
    v = valid_current_lines(spark, data_dir)
    agg = v.groupBy("customer_id").agg(
        F.first("bikeshop_name", ignorenulls=True).alias("bikeshop_name"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_price").alias("revenue"),
    )
    return agg.withColumn("avg_order_value", F.try_divide("revenue", F.col("orders").cast("double")))


def shop_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last order date and the number of active months of each shop."""
    v = valid_current_lines(spark, data_dir)
    return v.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct(month_start("order_date")).alias("active_months"),
    )


def customer_preference_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each shop buys mostly Road or mostly Mountain bikes, by quantity."""
    v = valid_current_lines(spark, data_dir)
    agg = v.groupBy("bikeshop_name").agg(
        F.sum(F.when(F.col("category_1") == "Road", F.col("quantity")).otherwise(0.0)).alias("road_qty"),
        F.sum(F.when(F.col("category_1") == "Mountain", F.col("quantity")).otherwise(0.0)).alias("mountain_qty"),
    )
    share = F.try_divide(F.col("road_qty"), F.col("road_qty") + F.col("mountain_qty"))
    agg = agg.withColumn("road_share", share)
    pref = (
        F.when(F.col("road_share") > 0.5, "Road")
        .when(F.col("road_share") < 0.5, "Mountain")
        .when(F.col("road_share") == 0.5, "Even")
    )
    return agg.withColumn("preference", pref)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.


def _percent_text_sql(table: str, value: str) -> str:
    """SQL pieces that give ``{value}_txt`` over ``table`` with digits chosen over the column."""
    return f"""
, pv AS (SELECT DISTINCT {value} * 100 AS x FROM {table} WHERE {value} IS NOT NULL AND NOT isnan({value})),
pg AS (SELECT min(x - lx) AS gap FROM (SELECT x, lag(x) OVER (ORDER BY x) AS lx FROM pv)),
pe AS (SELECT CASE WHEN gap IS NULL OR gap < 1.5e-8 THEN NULL ELSE CAST(floor(log10(gap)) - 1 AS INTEGER) END AS ex FROM pg),
pd AS (SELECT CASE WHEN ex IS NULL THEN 0
                   WHEN (SELECT max(abs(round_even(x / pow(10, ex), 0)) % 10) FROM pv) = 0 THEN -least(ex + 1, 0)
                   ELSE -least(ex, 0) END AS d FROM pe)"""


def _fmt(expr: str, digits: str, sep: str) -> str:
    cases = " ".join(
        f"WHEN {digits} = {d} THEN replace(format('{{:,.{d}f}}', abs(round_even({expr}, {d}))), ',', '{sep}')"
        for d in range(0, 9)
    )
    return f"(CASE {cases} END)"


def _percent_column(expr: str) -> str:
    x = f"({expr}) * 100"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE "
        f"(CASE WHEN round_even({x}, pd.d) < 0 THEN '-' ELSE '' END) || {_fmt(x, 'pd.d', ' ')} || '%' END"
    )


TOTAL_REVENUE_SQL = _V + "\nSELECT COALESCE(SUM(total_price), 0.0) AS revenue FROM v"
MEAN_LINE_VALUE_SQL = _V + "\nSELECT AVG(total_price) AS mean_total_price FROM v"
LINE_VALUE_TRANSFORMS_SQL = _V + """
SELECT order_id, order_line, total_price,
       CASE WHEN total_price > 0 THEN ln(total_price) END AS total_price_log,
       CASE WHEN total_price >= 0 THEN sqrt(total_price) END AS total_price_sqrt
FROM v"""
REVENUE_BY_CATEGORY_1_SQL = _V + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_1 ASC NULLS LAST) AS INTEGER) AS position,
       category_1, revenue
FROM (SELECT category_1, SUM(total_price) AS revenue FROM v GROUP BY category_1)"""
REVENUE_BY_CATEGORY_FRAME_SQL = _V + """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category_1 ASC NULLS LAST, category_2 ASC NULLS LAST,
                                        frame_material ASC NULLS LAST) AS INTEGER) AS position,
       category_1, category_2, frame_material, revenue
FROM (SELECT category_1, category_2, frame_material, SUM(total_price) AS revenue FROM v GROUP BY ALL)"""
REVENUE_BY_SUBCATEGORY_SQL = _V + """
SELECT category_2,
       CAST(CASE WHEN category_2 IS NOT NULL THEN
            row_number() OVER (PARTITION BY category_2 IS NULL ORDER BY revenue DESC, category_2) END AS INTEGER) AS level,
       revenue
FROM (SELECT category_2, SUM(total_price) AS revenue FROM v GROUP BY category_2)"""
DISTINCT_CATEGORY_PAIRS_SQL = _V + "\nSELECT DISTINCT category_1, category_2 FROM v"
DISTINCT_CATEGORY_VALUES_SQL = _V + """
SELECT DISTINCT 'category_1' AS column_name, category_1 AS value FROM v
UNION SELECT DISTINCT 'category_2', category_2 FROM v
UNION SELECT DISTINCT 'frame_material', frame_material FROM v"""
LINES_IN_SUBCATEGORIES_SQL = _V + "\nSELECT * FROM v WHERE category_2 IN ('Over Mountain', 'Trail', 'Endurance Road')"
NUMERIC_COLUMNS_SQL = _V + "\nSELECT order_id, customer_id, product_id, order_line, quantity, price, total_price FROM v"
TABLE_STRUCTURE_SQL = _V + """
SELECT t.position, t.column_name, t.data_type, c.row_count
FROM (VALUES (1, 'order_date', 'date'), (2, 'order_id', 'bigint'), (3, 'customer_id', 'bigint'),
             (4, 'product_id', 'bigint'), (5, 'order_line', 'bigint'), (6, 'quantity', 'double'),
             (7, 'price', 'double'), (8, 'total_price', 'double'), (9, 'model', 'string'),
             (10, 'category_1', 'string'), (11, 'category_2', 'string'), (12, 'frame_material', 'string'),
             (13, 'bikeshop_name', 'string'), (14, 'city', 'string'), (15, 'state', 'string'))
     AS t(position, column_name, data_type)
JOIN (SELECT count(*) AS row_count FROM v) c ON TRUE"""
SALES_BY_YEAR_SQL = _V + "\nSELECT CAST(year(order_date) AS INTEGER) AS year, SUM(total_price) AS sales FROM v GROUP BY 1"
SALES_BY_YEAR_MONTH_SQL = _V + """
SELECT CAST(year(order_date) AS INTEGER) AS year, strftime(min(order_date), '%b') AS month,
       CAST(month(order_date) AS INTEGER) AS month_num, SUM(total_price) AS sales
FROM v GROUP BY year(order_date), month(order_date)"""
SALES_BY_MONTH_SQL = _V + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month, SUM(total_price) AS sales FROM v GROUP BY 1"""
MONTHLY_SALES_BY_CATEGORY_SQL = _V + """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month, category_1, SUM(total_price) AS sales
FROM v GROUP BY 1, 2"""


def _change_sql(periods: str, order: str, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    return f"""
, p AS ({periods}),
c AS (SELECT *, COALESCE(lag(sales) OVER ({part}ORDER BY {order}), sales) AS sales_lag_1 FROM p),
d AS (SELECT *, sales - sales_lag_1 AS diff_1,
             CASE WHEN sales_lag_1 = 0 THEN NULL ELSE (sales - sales_lag_1) / sales_lag_1 END AS pct_diff_1 FROM c)"""


_YEARS = "SELECT CAST(year(order_date) AS INTEGER) AS year, SUM(total_price) AS sales FROM v GROUP BY 1"
_MONTHS = "SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month, SUM(total_price) AS sales FROM v GROUP BY 1"

YEARLY_CHANGE_SQL = (
    _V + _change_sql(_YEARS, "year") + _percent_text_sql("d", "pct_diff_1")
    + f"\nSELECT year, sales, sales_lag_1, diff_1, pct_diff_1, {_percent_column('pct_diff_1')} AS pct_diff_1_chr FROM d, pd"
)
MONTHLY_CHANGE_SQL = (
    _V + _change_sql(_MONTHS, "year_month") + _percent_text_sql("d", "pct_diff_1")
    + f"\nSELECT year_month, sales, sales_lag_1, diff_1, pct_diff_1, {_percent_column('pct_diff_1')} AS pct_diff_1_chr FROM d, pd"
)
CATEGORY_MONTHLY_CHANGE_SQL = (
    _V
    + _change_sql(
        "SELECT CAST(date_trunc('month', order_date) AS DATE) AS year_month, category_1, SUM(total_price) AS sales FROM v GROUP BY 1, 2",
        "year_month",
        "category_1",
    )
    + "\nSELECT year_month, category_1, sales, sales_lag_1, diff_1, pct_diff_1 FROM d"
)
CUSTOMER_YEARLY_CHANGE_SQL = (
    _V
    + _change_sql(
        "SELECT customer_id, CAST(year(order_date) AS INTEGER) AS year, SUM(total_price) AS sales FROM v GROUP BY 1, 2",
        "year",
        "customer_id",
    )
    + "\nSELECT customer_id, year, sales, sales_lag_1, diff_1, pct_diff_1 FROM d"
)
YEARLY_SALES_VS_FIRST_YEAR_SQL = _V + f"""
SELECT year, sales, first_value(sales) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS sales_first
FROM ({_YEARS})"""
YEARLY_CUMULATIVE_SALES_SQL = _V + f"""
SELECT year, sales, SUM(sales) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_sales
FROM ({_YEARS})"""
YEARLY_SALES_TREND_SQL = _V + f"""
, y AS ({_YEARS}),
f AS (SELECT regr_slope(sales, year) AS slope, regr_intercept(sales, year) AS intercept FROM y)
SELECT year, sales, slope, intercept, intercept + slope * year AS fitted FROM y, f"""
REVENUE_BY_YEAR_LABELLED_SQL = _V + f"""
, y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, SUM(total_price) AS revenue FROM v GROUP BY 1),
dd AS (SELECT CASE WHEN max(abs(revenue * 0.000001)) <= 100000
                    AND bool_or(revenue * 0.000001 != floor(revenue * 0.000001)) THEN 2 ELSE 0 END AS d FROM y)
SELECT year, revenue,
       (CASE WHEN round_even(revenue * 0.000001, dd.d) < 0 THEN '-' ELSE '' END) || '$'
       || {_fmt('revenue * 0.000001', 'dd.d', ',')} || 'M' AS label
FROM y, dd"""
SALES_BY_CATEGORY_FORMATTED_SQL = _V + f"""
, y AS (SELECT category_1 AS "Primary Category", SUM(total_price) AS "Sales" FROM v GROUP BY 1),
dd AS (SELECT CASE WHEN max(abs("Sales")) <= 100000 AND bool_or("Sales" != floor("Sales")) THEN 2 ELSE 0 END AS d FROM y)
SELECT "Primary Category", "Sales",
       (CASE WHEN round_even("Sales", dd.d) < 0 THEN '-' ELSE '' END) || '$' || {_fmt('"Sales"', 'dd.d', ',')} AS "Sales1"
FROM y, dd"""
ORDER_VALUE_SQL = _V + """
SELECT order_id, SUM(quantity) AS total_quantity, SUM(total_price) AS total_price FROM v GROUP BY order_id"""
REVENUE_BY_STATE_SQL = _V + """
SELECT state, SUM(total_price) AS revenue, count(DISTINCT customer_id) AS shops FROM v GROUP BY state"""
SHOP_ORDER_SUMMARY_SQL = _V + """
SELECT customer_id, any_value(bikeshop_name) AS bikeshop_name, count(DISTINCT order_id) AS orders,
       count(*) AS lines, SUM(quantity) AS total_quantity, SUM(total_price) AS revenue,
       SUM(total_price) / count(DISTINCT order_id) AS avg_order_value
FROM v GROUP BY customer_id"""
SHOP_FIRST_LAST_ORDER_SQL = _V + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT date_trunc('month', order_date)) AS active_months
FROM v GROUP BY customer_id"""
CUSTOMER_PREFERENCE_SPLIT_SQL = _V + """
, s AS (SELECT bikeshop_name,
               SUM(CASE WHEN category_1 = 'Road' THEN quantity ELSE 0 END) AS road_qty,
               SUM(CASE WHEN category_1 = 'Mountain' THEN quantity ELSE 0 END) AS mountain_qty
        FROM v GROUP BY bikeshop_name),
r AS (SELECT *, CASE WHEN road_qty + mountain_qty = 0 THEN NULL ELSE road_qty / (road_qty + mountain_qty) END AS road_share FROM s)
SELECT *, CASE WHEN road_share > 0.5 THEN 'Road' WHEN road_share < 0.5 THEN 'Mountain'
               WHEN road_share = 0.5 THEN 'Even' END AS preference
FROM r"""
