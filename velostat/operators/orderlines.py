"""Order-line versioning, validation and the wide table.

Order lines arrive in monthly files; a line can be delivered twice in the same file (an exact
repeat) and re-sent in a later revision file with corrections. The *current version* of a line
``(order_id, order_line)`` is its row with the latest ``loaded_at``, ties broken by the greatest
``source_file`` and then ``row_index``. Only current versions are validated; a key whose current
version fails validation has no row in the wide table (an older, valid version does not come back).

The current version is a per-key maximum over a struct ordered by the version fields, so exact
repeats collapse for free. Keys are nearly unique (a line has one row unless repeated or re-sent),
so a map-side partial aggregate would barely shrink the data; the rows are hash-partitioned by key
first and the aggregate runs entirely in the reducers, in parallel however the input is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostat.functions.text import split_pieces
from velostat.operators.joins import broadcast_if_small

KEY = ["order_id", "order_line"]
VERSION_ORDER = ["loaded_at", "source_file", "row_index"]
ORDERLINE_COLUMNS = [
    "source_file",
    "row_index",
    "order_id",
    "order_line",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "loaded_at",
]
WIDE_COLUMNS = [
    "order_date",
    "order_id",
    "customer_id",
    "product_id",
    "order_line",
    "quantity",
    "price",
    "total_price",
    "model",
    "category_1",
    "category_2",
    "frame_material",
    "bikeshop_name",
    "city",
    "state",
]

# Reasons a current version is kept out of the wide table, in the order they are checked.
REJECT_REASONS = [
    "null order_date",
    "null quantity",
    "null customer_id",
    "unknown customer",
    "null product_id",
    "unknown product",
    "null price",
]
NULL_KEY = "null key"

# Tables of versions are stored by ranges of this many order numbers, dealt into so many buckets.
ORDERS_PER_RANGE = 2**18
ORDER_BUCKETS = 1024
LINES_PER_TASK = 250_000


def has_key(df: DataFrame) -> Column:
    return F.col("order_id").isNotNull() & F.col("order_line").isNotNull()


def order_bucket(buckets: int = ORDER_BUCKETS) -> Column:
    """Where a line is stored. Neighbouring order numbers share a bucket, so new orders touch few of them."""
    return F.pmod(F.xxhash64(F.floor(F.col("order_id") / ORDERS_PER_RANGE)), F.lit(buckets)).cast("int")


def spread(lines: DataFrame, *columns: str) -> DataFrame:
    """Deal ``lines`` by ``columns`` over enough tasks for each to hold about ``LINES_PER_TASK`` lines.

    Lines are nearly unique, so grouping them before a shuffle saves nothing and takes memory for all lines
    of an input split; grouped after this, they need none for more than one task's share."""
    return lines.repartition(max(1, -(-lines.count() // LINES_PER_TASK)), *columns)


def current_versions(orderlines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per non-null ``(order_id, order_line)``: its current version, all columns kept.

    ``extra`` names additional per-key aggregates to compute in the same pass; ``"versions"``
    adds the number of distinct rows of the key.
    """
    payload = [c for c in ORDERLINE_COLUMNS if c not in KEY and c not in VERSION_ORDER]
    latest = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + payload])).alias("_v")
    aggs = [latest]
    if extra and "versions" in extra:
        aggs.append(F.count_distinct(F.struct(*ORDERLINE_COLUMNS)).alias("versions"))
    keyed = orderlines.where(has_key(orderlines)).repartition(*KEY)
    grouped = keyed.groupBy(*KEY).agg(*aggs)
    cols = [F.col(f"_v.{c}").alias(c) if c not in KEY else F.col(c) for c in ORDERLINE_COLUMNS]
    if extra and "versions" in extra:
        cols.append(F.col("versions"))
    return grouped.select(*cols)


def null_key_rows(orderlines: DataFrame) -> DataFrame:
    """Distinct rows whose ``order_id`` or ``order_line`` is null."""
    return orderlines.where(~has_key(orderlines)).distinct()


def _bike_columns(bikes: DataFrame) -> DataFrame:
    return bikes.select(
        F.col("bike_id"),
        F.col("model"),
        F.col("price"),
        *[p.alias(n) for p, n in zip(split_pieces("description", " - ", 3), ["category_1", "category_2", "frame_material"])],
    )


def _shop_columns(bikeshops: DataFrame) -> DataFrame:
    return bikeshops.select(
        F.col("bikeshop_id"),
        F.col("bikeshop_name"),
        *[p.alias(n) for p, n in zip(split_pieces("location", ", ", 2), ["city", "state"])],
    )


def valid_lines(current: DataFrame, bikes: DataFrame, bikeshops: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The wide table over current versions that pass validation (the *valid current lines*).

    Null checks run before the joins so they reach the scan; the joins are inner joins, which
    drop unknown products, products without a price and unknown shops.
    """
    checked = current.where(
        F.col("order_date").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("product_id").isNotNull()
    )
    products = broadcast_if_small(_bike_columns(bikes).where(F.col("price").isNotNull()))
    shops = broadcast_if_small(_shop_columns(bikeshops))
    joined = checked.join(products, checked["product_id"] == products["bike_id"], "inner").join(
        shops, checked["customer_id"] == shops["bikeshop_id"], "inner"
    )
    extra = [F.col(c) for c in (keep or [])]
    return joined.select(*_wide_exprs(), *extra)


def _wide_exprs() -> list[Column]:
    return [
        F.to_date("order_date").alias("order_date"),
        F.col("order_id"),
        F.col("customer_id"),
        F.col("product_id"),
        F.col("order_line"),
        F.col("quantity"),
        F.col("price"),
        (F.col("price") * F.col("quantity")).alias("total_price"),
        F.col("model"),
        F.col("category_1"),
        F.col("category_2"),
        F.col("frame_material"),
        F.col("bikeshop_name"),
        F.col("city"),
        F.col("state"),
    ]


def with_reject_reason(current: DataFrame, bikes: DataFrame, bikeshops: DataFrame) -> DataFrame:
    """Current versions with ``reason``: the first validation that fails, null when valid."""
    products = broadcast_if_small(bikes.select(F.col("bike_id").alias("_bike_id"), F.col("price").alias("_price")))
    shops = broadcast_if_small(bikeshops.select(F.col("bikeshop_id").alias("_shop_id")))
    joined = current.join(products, current["product_id"] == products["_bike_id"], "left").join(
        shops, current["customer_id"] == shops["_shop_id"], "left"
    )
    reason = (
        F.when(F.col("order_date").isNull(), F.lit(REJECT_REASONS[0]))
        .when(F.col("quantity").isNull(), F.lit(REJECT_REASONS[1]))
        .when(F.col("customer_id").isNull(), F.lit(REJECT_REASONS[2]))
        .when(F.col("_shop_id").isNull(), F.lit(REJECT_REASONS[3]))
        .when(F.col("product_id").isNull(), F.lit(REJECT_REASONS[4]))
        .when(F.col("_bike_id").isNull(), F.lit(REJECT_REASONS[5]))
        .when(F.col("_price").isNull(), F.lit(REJECT_REASONS[6]))
    )
    return joined.select(*current.columns, reason.alias("reason"))


def rejected_lines(orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame) -> DataFrame:
    """Rows kept out of the wide table with their reason.

    One row per distinct row with a null key, and one per current version that fails validation.
    """
    cols = ["source_file", "row_index", "order_id", "order_line", "reason"]
    null_keys = null_key_rows(orderlines).select(*cols[:-1], F.lit(NULL_KEY).alias("reason"))
    failed = with_reject_reason(current_versions(orderlines), bikes, bikeshops).where(F.col("reason").isNotNull())
    return null_keys.unionByName(failed.select(*cols))


def wide_table(orderlines: DataFrame, bikes: DataFrame, bikeshops: DataFrame) -> DataFrame:
    """The validated wide table: one row per key whose current version passes validation."""
    return valid_lines(current_versions(orderlines), bikes, bikeshops)
