"""Order-line files that arrive one after another, with repeats; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from velostat.operators.joins import broadcast_if_small
from velostat.sources.tables import BIKES_SCHEMA, BIKESHOPS_SCHEMA, ORDERLINES_SCHEMA

DAY = dt.datetime(2014, 3, 1)


def line(source_file: str, row_index: int, quantity: float | None = 1.0) -> dict:
    ids = {"order_id": row_index, "order_line": 1, "customer_id": 2, "product_id": 3}
    return ids | {"source_file": source_file, "row_index": row_index, "order_date": DAY, "quantity": quantity, "loaded_at": DAY}


def test_wide_rows_are_not_broadcast(spark):
    texts = spark.range(100).selectExpr("id", "repeat('x', 1000) as text", "array(id, null) as pair")

    def is_broadcast(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert is_broadcast(broadcast_if_small(texts))
    assert not is_broadcast(broadcast_if_small(texts, max_bytes=50_000))
    assert not is_broadcast(broadcast_if_small(texts, max_rows=99))
    assert is_broadcast(broadcast_if_small(texts.where("false"), max_bytes=1))


@pytest.fixture
def deliver(spark, tmp_path):
    """Runs a job over one more delivery of made-up lines; each call restarts the job."""
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    bikes = spark.createDataFrame([(3, "Alpha", "Road - Elite Road - Carbon", 10.0)], BIKES_SCHEMA)
    shops = spark.createDataFrame([(1, "One", "Town, State"), (2, "Two", "Town, State")], BIKESHOPS_SCHEMA)

    def run(job, read, rows):
        ordered = [tuple(r[c] for c in ORDERLINES_SCHEMA.names) for r in rows]
        spark.createDataFrame(ordered, ORDERLINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        job(spark, landing, bikes, shops, out, checkpoint)
        assert not os.path.exists(f"{checkpoint}/state"), "all lines are held in memory"
        return read(spark, out).collect()

    return run


FIRST = [line("march.xlsx", i) for i in range(1, 5)]
# Line 1 sent again later: for more, by another shop, without a quantity; and a version older than all.
MORE = line("april.xlsx", 1, 5.0) | {"loaded_at": DAY + dt.timedelta(30)}
MOVED = line("may.xlsx", 1, 5.0) | {"loaded_at": DAY + dt.timedelta(60), "customer_id": 1}
EMPTY = line("june.xlsx", 1, None) | {"loaded_at": DAY + dt.timedelta(90)}
OLDER = line("february.xlsx", 1, 9.0) | {"loaded_at": DAY - dt.timedelta(30)}
