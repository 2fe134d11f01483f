"""What is bought together: products that share orders, and products to suggest to a shop."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostat.operators.joins import broadcast_if_small
from velostat.plans.wide import VALID_LINES_CTE as _V
from velostat.plans.wide import valid_current_lines
from velostat.session import ensure_checkpoint_dir

# Products of one basket that are paired in one step; larger baskets are cut into blocks of this size.
BLOCK = 256


def baskets_of(v: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` with its distinct ``products`` in ascending order, stored for repeated use."""
    ensure_checkpoint_dir(v.sparkSession)
    baskets = v.groupBy(key).agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    return baskets.where(F.size("products") > 0).checkpoint()


def _block_pairs(products: Column, block: int) -> Column:
    """Every two blocks of ``products``, in order, each block also with itself."""
    last = F.floor((F.size(products) - 1) / block).cast("int")

    def piece(k: Column) -> Column:
        return F.slice(products, k * block + 1, block)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.transform(F.sequence(i, last), lambda j: F.struct(piece(i).alias("first"), piece(j).alias("second"))),
        )
    )


def shared_baskets(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``product_id_1 < product_id_2`` and ``baskets``: in how many baskets both products are.

    Pairs are counted in the task that makes them before anything is shuffled. The pairs of a basket with
    more than ``block`` products are made block by block, dealt over all tasks.
    """
    large = F.size("products") > block
    whole = baskets.where(~large).select(F.col("products").alias("first"), F.col("products").alias("second"))
    blocks = baskets.where(large).select(F.inline(_block_pairs(F.col("products"), block)))
    sides = whole.unionByName(blocks.repartition(blocks.sparkSession.sparkContext.defaultParallelism))
    pairs = sides.select(F.explode("first").alias("product_id_1"), "second")
    pairs = pairs.select("product_id_1", F.explode("second").alias("product_id_2")).where("product_id_1 < product_id_2")
    return pairs.groupBy("product_id_1", "product_id_2").agg(F.count(F.lit(1)).alias("baskets"))


def basket_counts(baskets: DataFrame, number: str) -> DataFrame:
    """In how many baskets each product is, as ``product_id_<number>`` and ``baskets_<number>``."""
    single = baskets.select(F.explode("products").alias(f"product_id_{number}"))
    return broadcast_if_small(single.groupBy(f"product_id_{number}").agg(F.count(F.lit(1)).alias(f"baskets_{number}")))


def bought_together(v: DataFrame) -> DataFrame:
    """One row per two products that share an order, with ``lift``: how many times more orders hold both
    than if the products were ordered independently."""
    orders = baskets_of(v, "order_id")
    pairs = shared_baskets(orders).join(basket_counts(orders, "1"), "product_id_1").join(basket_counts(orders, "2"), "product_id_2")
    chance = F.col("baskets_1").cast("double") * F.col("baskets_2")
    return pairs.select(
        "product_id_1",
        "product_id_2",
        F.col("baskets").alias("orders_both"),
        F.col("baskets_1").alias("orders_1"),
        F.col("baskets_2").alias("orders_2"),
        (F.col("baskets").cast("double") * orders.count() / chance).alias("lift"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are ordered together, and how much more often than by chance."""
    return bought_together(valid_current_lines(spark, data_dir))


def likeness_of(shops: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All products in order, and the likeness of every two of them: the shops that bought both over the
    geometric mean of the shops that bought each. It has the size of the catalog squared."""
    counts = dict(shops.select(F.explode("products").alias("p")).groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect())
    products = np.array(sorted(counts), np.int64)
    alike = np.zeros((len(products), len(products)))
    for first, second, both in shared_baskets(shops).toLocalIterator():
        i, j = np.searchsorted(products, (first, second))
        alike[i, j] = alike[j, i] = both / math.sqrt(counts[first] * counts[second])
    return products, alike


def suggestions(v: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` products for each shop that it has not bought, by how much they go with what it buys.

    A product's score for a shop adds up its likeness to everything the shop has bought. Scores of many
    shops are one matrix product, so each task scores its own shops and nothing is shuffled; scores that
    differ by rounding only go by product.
    """
    shops = baskets_of(v, "customer_id")
    shared = v.sparkSession.sparkContext.broadcast(likeness_of(shops))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, alike = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                rows = batch.slice(at, 1024)
                bought = np.zeros((rows.num_rows, len(products)))
                row = np.repeat(np.arange(rows.num_rows), rows.column("products").value_lengths().to_numpy())
                bought[row, np.searchsorted(products, rows.column("products").flatten().to_numpy())] = 1
                scores = np.where(bought > 0, 0, bought @ alike)
                order = np.argsort(-np.round(scores, 9), axis=1, kind="stable")[:, :n]
                found = np.take_along_axis(scores, order, axis=1)
                shop, place = np.nonzero(found > 0)
                columns = [rows.column("customer_id").to_numpy()[shop], place.astype(np.int32) + 1, products[order[shop, place]], found[shop, place]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["customer_id", "place", "product_id", "score"])

    return shops.mapInArrow(best, "customer_id long, place int, product_id long, score double")


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten products to suggest to each shop, judged by the purchases of all shops."""
    return suggestions(valid_current_lines(spark, data_dir))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB), each an independent statement of a report above, for the tests.


def _pairs_sql(key: str) -> str:
    return f"""
, b AS (SELECT DISTINCT {key} AS basket, product_id FROM v),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS p1, y.product_id AS p2, count(*) AS both_n
      FROM b x JOIN b y ON x.basket = y.basket AND x.product_id <> y.product_id GROUP BY ALL)"""


PRODUCTS_BOUGHT_TOGETHER_SQL = _V + _pairs_sql("order_id") + """
SELECT p1 AS product_id_1, p2 AS product_id_2, both_n AS orders_both, n1.n AS orders_1, n2.n AS orders_2,
       both_n * (SELECT count(DISTINCT basket) FROM b)::DOUBLE / (n1.n::DOUBLE * n2.n) AS lift
FROM p JOIN n n1 ON p1 = n1.product_id JOIN n n2 ON p2 = n2.product_id WHERE p1 < p2"""
SUGGEST_PRODUCTS_SQL = _V + _pairs_sql("customer_id") + """,
l AS (SELECT p1, p2, both_n / sqrt(n1.n::DOUBLE * n2.n) AS likeness
      FROM p JOIN n n1 ON p1 = n1.product_id JOIN n n2 ON p2 = n2.product_id),
s AS (SELECT b.basket AS customer_id, l.p2 AS product_id, SUM(likeness) AS score FROM b JOIN l ON b.product_id = l.p1
      WHERE NOT EXISTS (SELECT 1 FROM b x WHERE x.basket = b.basket AND x.product_id = l.p2) GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY round(score, 9) DESC, product_id) AS place FROM s)
SELECT customer_id, CAST(place AS INTEGER) AS place, product_id, score FROM o WHERE place <= 10"""
