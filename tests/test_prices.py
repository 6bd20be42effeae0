import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from assay.operators.prices import price_table, SNAPSHOT_SCHEMA
from assay.streaming import price_ingest


def _snap(coin, day, landed, price, cap=None):
    md = {"current_price": {"usd": price}}
    if cap is not None:
        md["market_cap"] = {"usd": cap}
    return (f"{coin}-{day}.json", coin, day, dt.datetime.fromisoformat(landed), json.dumps({"market_data": md}))


def test_stream_restart_equals_batch(spark, tmp_path):
    # Landed snapshots made up for the test: a correction, a late backfill, a bad file.
    first = [_snap("a", "2024-01-01", "2024-01-02 03:00", 10), _snap("a", "2024-01-02", "2024-01-03 03:00", 12),
             _snap("b", "2024-01-01", "2024-01-02 03:00", 5, 100)]
    second = [_snap("a", "2024-01-01", "2024-02-05 03:00", 7), _snap("b", "2023-06-01", "2024-02-06 03:00", 4),
              ("bad.json", "b", "2024-13-01", dt.datetime(2024, 2, 1), "{")]
    src, root, ckpt = str(tmp_path / "landed"), str(tmp_path / "tables"), str(tmp_path / "ckpt")
    spark.createDataFrame(first, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/part1")
    spark.createDataFrame(second, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/part2")
    os.makedirs(src)

    def land(part):
        for f in os.listdir(f"{tmp_path}/{part}"):
            if f.endswith(".parquet"):
                os.link(f"{tmp_path}/{part}/{f}", f"{src}/{part}-{f}")

    land("part1")
    price_ingest.start_ingest(spark, src, root, ckpt).awaitTermination()
    # The stream stops; more files land; the restarted stream applies only the new batch.
    land("part2")
    price_ingest.start_ingest(spark, src, root, ckpt).awaitTermination()
    assert sorted(os.listdir(f"{ckpt}/applied")) == ["batch=0", "batch=1"]
    got = {(r.coin_id, r.day): r.price for r in price_ingest.read_prices(spark, root).collect()}
    batch = price_table(spark.createDataFrame(first + second, SNAPSHOT_SCHEMA))
    assert got == {(r.coin_id, r.day): r.price for r in batch.collect()}
    assert got[("a", dt.date(2024, 1, 1))] == Decimal("7.0000000000")
    ext = {(r.coin_id, r.month): (r.min_price, r.max_price) for r in price_ingest.read_extremes(spark, root).collect()}
    assert ext[("a", dt.date(2024, 1, 1))] == (Decimal("7.0000000000"), Decimal("12.0000000000"))
    assert ("b", dt.date(2023, 6, 1)) in ext
    quarantined = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.file_name, r.reason) for r in quarantined] == [("bad.json", "bad_date")]


def test_range_load_rejects_bad_ranges(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/coin_snapshots.parquet")
    with pytest.raises(ValueError):
        price_ingest.load_range(spark, raw, str(tmp_path), "x", "2024-03-31", "2024-01-01")
    with pytest.raises(ValueError):
        price_ingest.load_range(spark, raw, str(tmp_path), "x", "2024-1-01", "2024-03-01")


def test_range_load_is_idempotent(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/coin_snapshots.parquet")
    coin = raw.agg(F.min("coin_id")).first()[0]
    a = price_ingest.load_range(spark, raw, str(tmp_path), coin, "2024-01-01", "2024-03-31").collect()
    b = price_ingest.load_range(spark, raw, str(tmp_path), coin, "2024-01-01", "2024-03-31").collect()
    assert a == b and len(a) == 91
    batch = {r.day: r.price for r in price_table(raw).where(F.col("coin_id") == coin).collect()}
    for r in a:
        assert r.price == batch.get(r.day) and r.loaded == (r.day in batch)


def test_replayed_batch_changes_nothing(spark, sf001, tmp_path):
    """A batch applied twice (as after a failure between writes) leaves both tables unchanged."""
    raw = spark.read.parquet(f"{sf001}/coin_snapshots.parquet")
    root = str(tmp_path)
    price_ingest.create_tables(spark, root)
    price_ingest.merge_snapshots(spark, raw, root, batch_id=0)
    first = sorted(price_ingest.read_prices(spark, root).collect())
    ext = sorted(price_ingest.read_extremes(spark, root).collect())
    price_ingest.merge_snapshots(spark, raw, root, batch_id=0)
    assert sorted(price_ingest.read_prices(spark, root).collect()) == first
    assert sorted(price_ingest.read_extremes(spark, root).collect()) == ext
    batch = sorted(price_table(raw).select("coin_id", "day", "price", "market_cap", "payload").collect())
    assert first == batch
