"""Streaming jobs on small topic folders that the tests lay out batch by batch."""

import datetime as dt
import json

import pytest
from deskstar.sinks import tables as tsink
from deskstar.streaming import windows

BASE = dt.datetime(2024, 1, 1, 12, 0, 0)


def _messages(spark, rows):
    """Topic rows from (offset, seconds after BASE, payload dict or raw text)."""
    data = []
    for off, sec, payload in rows:
        value = payload if isinstance(payload, str) else json.dumps(payload)
        data.append((None, bytearray(value.encode()), "products", 0, off, BASE + dt.timedelta(seconds=sec)))
    return spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def _write_batches(spark, folder, batches):
    off = 0
    for batch in batches:
        rows = []
        for item in batch:
            rows.append((off, *item))
            off += 1
        # One file per batch, so one file per trigger replays the batches in their order.
        _messages(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_stored_windows_are_replaced_by_key_within_their_day(spark, tmp_path):
    store = str(tmp_path / "store")
    window = lambda category, day, n: (category, BASE + dt.timedelta(days=day), BASE + dt.timedelta(days=day, minutes=1), n, 1.0)
    load = lambda i, *rows: windows.upsert_windows(None, store)(spark.createDataFrame(rows, windows.WINDOW_SCHEMA), i)
    load(0)
    assert windows.read_windows(spark, None, store).collect() == []
    load(1, window("a", 0, 1), window("a", 1, 1), window("b", 1, 1))
    first = tsink.store_parts(spark, store)
    for _ in range(2):  # the second time as a replay
        load(2, window("b", 1, 5), window("c", 1, 1))
    want = [window("a", 0, 1), window("a", 1, 1), window("b", 1, 5), window("c", 1, 1)]
    assert sorted(map(tuple, windows.read_windows(spark, None, store).collect())) == want
    assert len(first) == 2 and len(set(first.items()) & set(tsink.store_parts(spark, store).items())) == 1
