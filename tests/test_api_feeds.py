"""API feeds and product messages: SQL statements, brute-force decoding and JSON round trips."""

import json
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deskstar.operators import metrics, nested


def _decode_by_hand(value: bytes | None, month: str):
    """The decoding rules written out in plain Python, one message at a time."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError, AttributeError):
        return None
    if not isinstance(obj, dict):
        return None

    def text(k):
        v = obj.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    def as_int(v):
        if isinstance(v, bool):
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and v.strip().lstrip("-").isdigit() and v.strip().count("-") <= 1 and not v.strip().startswith("--"):
            return int(v.strip())
        return None

    def as_float(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        try:
            f = float(v.strip())
        except ValueError:
            return None
        return None if math.isnan(f) or math.isinf(f) else f

    pid = as_int(obj.get("id"))
    price = as_float(obj.get("price"))
    return (0 if pid is None else pid, text("title") or "", 0.0 if price is None else price,
            text("description") or "", text("category") or "unknown", text("image") or "",
            text("snapshot_month") or month)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_matches_hand_decoding(spark, request, which):
    root = request.getfixturevalue(which)
    table = pq.read_table(f"{root}/product_messages.parquet").to_pylist()
    want = {}
    for m in table:
        d = _decode_by_hand(m["value"], "2024-07")
        if d is not None:
            want[(m["topic"], m["partition"], m["offset"])] = d
    got = {}
    for r in nested.decode_products(spark.read.parquet(f"{root}/product_messages.parquet"), "2024-07-01").collect():
        got[(r["topic"], r["partition"], r["offset"])] = (r["id"], r["title"], r["price"], r["description"],
                                                          r["category"], r["image"], r["snapshot_month"])
        assert r["ingested_at"] == "2024-07-01T00:00:00+00:00"
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1:2] == want[k][1:2] and got[k][3:] == want[k][3:], k
        assert got[k][2] == pytest.approx(want[k][2])


def test_decode_edge_cases(spark):
    # Made-up messages: empty object, quoted id, JSON null, truncated and invalid payloads.
    rows = [(b"{}", 0), (b'{"id": "7"}', 1), (b"null", 2), (b'{"id": 5, "ti', 3), (b"", 4),
            (b'{"id": null, "price": "2.5", "category": null}', 5)]
    df = spark.createDataFrame(rows, "value binary, offset long").select(
        F.lit("products").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit("2024-01-01 00:00:00").cast("timestamp").alias("timestamp"), "value")
    decoded, rejects = nested.decode_products_split(df, "2024-02-29 23:00:00")
    got = {r["offset"]: r for r in decoded.collect()}
    assert set(got) == {0, 1, 5}
    assert (got[0]["id"], got[0]["price"], got[0]["category"], got[0]["snapshot_month"]) == (0, 0.0, "unknown", "2024-02")
    assert got[1]["id"] == 7
    assert (got[5]["id"], got[5]["price"], got[5]["category"]) == (0, 2.5, "unknown")
    assert sorted(r["offset"] for r in rejects.collect()) == [2, 3, 4]


def test_dominant_snapshot_prefers_earliest_on_tie(spark):
    df = spark.createDataFrame([("2024-02",), ("2024-01",), ("2024-02",), ("2024-01",), ("2024-03",)], "snapshot_month string")
    r = metrics.dominant_value(df, "snapshot_month").first()
    assert (r["snapshot_month"], r["n_rows"]) == ("2024-01", 2)


def test_review_stats_and_empty_carts(spark):
    prods = spark.createDataFrame(
        [(1, None), (2, []), (3, [(4, "a", None), (None, "b", None), (2, "c", None)])],
        "id long, reviews array<struct<rating:int, comment:string, date:timestamp>>")
    got = {r["id"]: (r["avg_review_rating"], r["review_count"])
           for r in prods.select("id", nested.mean_of_field("reviews", "rating").alias("avg_review_rating"),
                                 nested.review_count("reviews").alias("review_count")).collect()}
    assert got == {1: (None, 0), 2: (None, 0), 3: (3.0, 3)}
    carts = spark.createDataFrame([(1, 7, []), (2, 8, None), (3, 9, [(5, "t", 1, 2.0, 2.0, None)] * 2)],
                                  "id long, userId long, products array<struct<id:long,title:string,quantity:int,"
                                  "price:double,total:double,discountPercentage:double>>")
    rows = nested.explode_carts(carts, "2024-01").collect()
    assert len(rows) == 2 and all(r["discount_pct"] == 0.0 and r["cart_id"] == 3 for r in rows)
