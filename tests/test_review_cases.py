"""Malformed values, ticket versions, replays and whole texts, on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from deskstar.functions.columns import is_decimal_text, is_integer_text
from deskstar.operators import facts, metrics
from deskstar.operators.nested import decode_products_split
from deskstar.plans.quality_checks import ISO_WITH_OFFSET

NOW = "2024-07-01 00:00:00"
MESSAGE = "value binary, topic string, partition int, offset long, timestamp timestamp"


def _messages(spark, values):
    rows = [(v.encode(), "products", 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE)


def test_numbers_and_load_times_must_fill_the_value(spark):
    rows = spark.createDataFrame([("12\n",), ("12",), ("4.5\n",), ("4.5",)], "v string")
    got = [tuple(r) for r in rows.select(is_integer_text("v"), is_decimal_text("v")).collect()]
    assert got == [(False, False), (True, True), (False, False), (False, True)]
    times = spark.createDataFrame([("2024",), ("2024-06-30 12:00:00",), ("2024-06-30T12:00:00+00:00",), ("2024-06-30T12:00:00Z",)], "v string")
    assert [r[0] for r in times.select(F.col("v").rlike(ISO_WITH_OFFSET)).collect()] == [False, False, True, True]


def test_only_single_json_objects_are_decoded(spark):
    values = ['{"id":1}', '{"id":1} trailing', '{"id":2}{"id":3}', '{"id":2},{"id":3}', "null", "[1]", "", '{"id":4', ' {"id":5} ']
    good, bad = decode_products_split(_messages(spark, values), NOW)
    assert sorted(r["offset"] for r in good.collect()) == [0, 8]
    assert bad.count() == len(values) - 2


def test_latest_close_time_wins(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("t", at(1), at(2), at(3), "old"), ("t", at(1), None, at(5), "new"), ("u", at(1), at(4), None, "resolved")]
    tickets = spark.createDataFrame(rows, "ticket_id string, created_at timestamp, resolved_at timestamp, closed_at timestamp, status string")
    assert {r["ticket_id"]: r["status"] for r in facts.latest_ticket_versions(tickets).collect()} == {"t": "new", "u": "resolved"}


def test_attainment_against_the_target_of_each_priority(spark):
    at = lambda hour: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)
    rows = [("a", "High", at(0), at(8)), ("a", "high", at(0), at(9)), ("b", "HIGH", at(0), at(2)), ("c", None, at(0), at(1)), ("d", "Low", at(0), None)]
    tickets = spark.createDataFrame(rows, "ticket_id string, priority string, created_at timestamp, resolved_at timestamp")
    targets = spark.createDataFrame([("High", 8), ("high", None), ("Low", 4)], "priority string, target_hours int")
    got = {tuple(r) for r in metrics.sla_targets_by_priority(tickets, targets).collect()}
    assert got == {("high", 8, 2, 1, 0.5), (None, None, 1, None, None)}
