"""Ticket histories, catalogue comparisons and recovered tickets against DuckDB, and histories of hot
customers against plain Python."""

import datetime as dt
import random

import pytest

from deskstar.operators import history, staging
from deskstar.plans import catalogue, product_star, service_desk
from deskstar.session import DEFAULT_AS_OF
from tests.oracle import assert_same

CASES = [
    (service_desk.ticket_history_table, service_desk.TICKET_HISTORY_SQL),
    (catalogue.product_snapshot_changes_report, catalogue.PRODUCT_SNAPSHOT_CHANGES_SQL),
    (catalogue.catalogue_reconciliation_report, catalogue.CATALOGUE_RECONCILIATION_SQL),
    (catalogue.stock_shortfalls_report, catalogue.STOCK_SHORTFALLS_SQL),
    (product_star.recovered_tickets_table, product_star.RECOVERED_TICKETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert len(assert_same(job(spark, root), root, sql)) > 0


def test_history_of_hot_customers_and_products(spark):
    # Made-up tickets: one customer and one product hold most of them, and many times are equal.
    pick, start = random.Random(3), dt.datetime(2024, 1, 1)
    hours = lambda n: dt.timedelta(hours=n)
    tickets = []
    for i in range(2500):
        created = start + hours(pick.randint(0, 1500))
        resolved = created + hours(pick.choice([-5, 0, 1, 48, 49, 200])) if i % 3 else None
        tickets.append((f"T{i:05d}", 1 if i % 10 else pick.choice([2, 3, None]), 7 if i % 4 else pick.choice([8, None]), created, resolved))
    schema = "ticket_id string, customer_id long, product_id long, created_at timestamp, resolved_at timestamp"
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.ticket_id: r for r in history.ticket_history_at_creation(spark.createDataFrame(tickets + tickets[:50], schema)).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(got) == len(tickets)
    for ticket_id, customer, product, created, resolved in tickets:
        earlier = [t for t in tickets if t[3] < created]
        same = [t for t in earlier if t[1] == customer] if customer else []
        r = got[ticket_id]
        assert r.customer_tickets == len(same)
        assert r.customer_open_tickets == sum(t[4] is None or t[4] > created for t in same)
        assert r.hours_since_last == (min((created - t[3]).total_seconds() for t in same) / 3600 if same else None)
        assert r.product_tickets_30d == sum(t[2] == product and created - t[3] <= hours(720) for t in earlier if product)
        assert r.resolved_late == (None if resolved is None else int(resolved - created > hours(48)))


def test_staged_and_recovered_tickets_are_all_tickets(spark, odd):
    export = spark.read.parquet(f"{odd}/ticket_export.parquet")
    staged, recovered = staging.stg_tickets(export, DEFAULT_AS_OF), staging.recover_tickets(export, DEFAULT_AS_OF)
    assert recovered.columns == [*staged.columns, "failed_columns"]
    with_id = staging.stg_tickets_hashed(export, DEFAULT_AS_OF).where("ticket_id != ''")
    ids = lambda df: sorted(r[0] for r in df.select("ticket_id").collect())
    assert ids(staged.select("ticket_id").union(recovered.select("ticket_id"))) == ids(with_id)
