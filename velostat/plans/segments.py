"""Shops grouped by what they buy, whatever their size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostat.operators.joins import broadcast_if_small
from velostat.plans.wide import valid_current_lines
from velostat.session import run_dir

CATEGORY = ["category_1", "category_2"]


def category_shares(v: DataFrame) -> DataFrame:
    """Each shop's share of bought quantity per category pair; returns do not count, nulls are categories."""
    bought = v.where(F.col("quantity") > 0).groupBy("customer_id", *CATEGORY).agg(F.sum("quantity").alias("quantity"))
    return bought.withColumn("share", F.col("quantity") / F.sum("quantity").over(Window.partitionBy("customer_id"))).drop("quantity")


def share_vectors(shares: DataFrame) -> DataFrame:
    """One row per shop with ``mix``: its share of every category pair, 0 where it never bought."""
    pairs = shares.select(*CATEGORY).distinct().select(F.struct(*CATEGORY).alias("pair"))
    order = pairs.agg(F.sort_array(F.collect_list("pair")).alias("pairs"))  # as many as the catalog has
    place = order.select(F.posexplode("pairs").alias("place", "pair"))
    same = F.struct(*CATEGORY).eqNullSafe(F.col("pair"))
    placed = shares.join(F.broadcast(place), same).groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "share"))).alias("of"))
    size = place.count()
    mix = F.transform(F.sequence(F.lit(0), F.lit(max(size, 1) - 1)), lambda i: F.coalesce(F.try_element_at("of", i), F.lit(0.0)))
    return placed.select("customer_id", mix.alias("mix"))


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = ((points[:, None] - centres) ** 2).sum(axis=2)
    return squares.argmin(axis=1), squares.min(axis=1)


def spread_centres(points: np.ndarray, segments: int, starts: int, steps: int = 50) -> np.ndarray:
    """The best centres that ``starts`` runs of k-means find for ``points``, each from points far apart."""
    found = []
    for seed in range(starts):
        rng = np.random.default_rng(seed)
        centres = points[rng.integers(len(points), size=1)]
        while len(centres) < segments:
            gap = _nearest(points, centres)[1]
            far = rng.choice(len(points), p=gap / gap.sum()) if gap.sum() > 0 else 0
            centres = np.vstack([centres, points[far]])
        for _ in range(steps):
            segment = _nearest(points, centres)[0]
            moved = np.array([points[segment == s].mean(axis=0) if (segment == s).any() else centres[s] for s in range(segments)])
            if np.allclose(moved, centres, rtol=0, atol=1e-12):
                break
            centres = moved
        found.append((_nearest(points, centres)[1].sum(), seed, centres))
    return min(found, key=lambda f: f[:2])[2]


def segment_shops(vectors: DataFrame, segments: int = 4, starts: int = 20, sample: int = 10_000, rounds: int = 50) -> DataFrame:
    """``customer_id`` and ``segment`` (from 1) by k-means: every shop is nearest to the mean of its segment.

    The starting centres come from a sample of at most ``sample`` shops; they are then moved to the means of
    all shops, one grouped pass a round, until they stay. Fewer distinct vectors than segments leave some
    segments empty.
    """
    picked = np.array([r.mix for r in vectors.orderBy(F.xxhash64("customer_id")).limit(sample).collect()])
    if not len(picked):
        return vectors.select("customer_id", F.lit(1).alias("segment"))
    centres = spread_centres(picked, segments, starts)

    def assign(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment, _ = _nearest(batch.column("mix").flatten().to_numpy().reshape(batch.num_rows, -1), centres)
            yield pa.RecordBatch.from_arrays([batch.column("customer_id"), pa.array(segment + 1, pa.int32()), batch.column("mix")], ["customer_id", "segment", "mix"])

    def assigned(centres: np.ndarray) -> DataFrame:
        return vectors.mapInArrow(lambda batches: assign(batches, centres), "customer_id long, segment int, mix array<double>")

    for _ in range(rounds):
        moved = centres.copy()
        means = assigned(centres).select("segment", F.posexplode("mix")).groupBy("segment", "pos").agg(F.avg("col").alias("mean"))
        for segment, place, mean in means.collect():
            moved[segment - 1, place] = mean
        still = np.allclose(moved, centres, rtol=0, atol=1e-9)
        centres = moved
        if still:
            break
    return assigned(centres).drop("mix")


def write_segments(spark: SparkSession, v: DataFrame, out_dir: str) -> DataFrame:
    """Write the shops' segments, and each segment's mean share per category pair; return the segments."""
    category_shares(v).write.parquet(f"{out_dir}/shares")
    shares = spark.read.parquet(f"{out_dir}/shares")
    share_vectors(shares).write.parquet(f"{out_dir}/vectors")
    segment_shops(spark.read.parquet(f"{out_dir}/vectors")).write.parquet(f"{out_dir}/segments")
    segments = spark.read.parquet(f"{out_dir}/segments")
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("shops"))
    totals = shares.join(segments, "customer_id").groupBy("segment", *CATEGORY).agg(F.sum("share").alias("share"))
    means = totals.join(broadcast_if_small(sizes), "segment").select("segment", "shops", *CATEGORY, (F.col("share") / F.col("shops")).alias("mean_share"))
    means.write.parquet(f"{out_dir}/segment_means")
    return segments


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four segments of shops with like purchasing preferences."""
    return write_segments(spark, valid_current_lines(spark, data_dir), run_dir(spark, "customer_segments"))
