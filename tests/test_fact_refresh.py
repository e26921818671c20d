"""The refreshed ticket fact against a full rebuild."""

import pytest
from pyspark.sql import functions as F

from deskstar.operators import staging
from deskstar.plans import fact_refresh
from deskstar.plans.product_star import ProductStar
from deskstar.session import DEFAULT_AS_OF
from deskstar.sinks.tables import read_store, store_parts
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_equals_a_full_rebuild(spark, request, which, tmp_path):
    root, store = request.getfixturevalue(which), str(tmp_path / "fact")
    assert_same(fact_refresh.catalogue_load_refresh(spark, root, store), root, fact_refresh.CATALOGUE_LOAD_REFRESH_SQL)
    full, stored = ProductStar(spark, root).fact, read_store(spark, store)
    assert stored.exceptAll(full).isEmpty() and full.exceptAll(stored).isEmpty()


def test_months_without_a_changed_product_keep_their_files(spark, tmp_path):
    # Made-up catalogue: in June, lamps get dearer and rugs lose their category; cups stay as they were.
    lake = "id long, title string, price double, category string, description string, image string, snapshot_month string"
    product = lambda i, title, price, category, month: (i, title, price, category, "", "", month)
    catalogue = [product(1, "Lamp", 10.0, "home", "2024-05"), product(2, "Cup", 5.0, "home", "2024-05"), product(3, "Rug", 9.0, "home", "2024-05")]
    june = [product(1, "Lamp", 12.0, "home", "2024-06"), product(2, "Cup", 5.0, "home", "2024-06"), product(3, "Rug", 9.0, None, "2024-06")]
    ticket = lambda i, day: (f"T{i}{day}", str(i), day, "Question", "Open", "3", "1.5", "x", "2024-06")
    export = [ticket(1, "2024-01-05"), ticket(2, "2024-01-06"), ticket(2, "2024-02-06"), ticket(3, "2024-03-01"), ticket(2, None)]
    tickets = staging.stg_tickets(spark.createDataFrame(export, "ticket_id string, product_id string, date_of_purchase string, ticket_type string, "
                                  "ticket_status string, customer_satisfaction_rating string, resolution_time_hrs string, product_purchased string, snapshot_month string"), DEFAULT_AS_OF)
    store = str(tmp_path / "fact")
    fact_refresh.refresh_fact(spark.createDataFrame(catalogue, lake), tickets, "2024-05", store)
    before = store_parts(spark, store)
    got = fact_refresh.refresh_fact(spark.createDataFrame(catalogue + june, lake), tickets, "2024-06", store).collect()
    after = store_parts(spark, store)
    assert {(str(r[0]), *r[1:]) for r in got} == {("2024-01-01", 2, 2, 1, 1, True), ("2024-02-01", 1, 1, 0, 0, False),
                                                  ("2024-03-01", 1, 0, 1, 0, True), ("None", 1, 1, 0, 0, False)}
    assert {p for p in after if after[p] != before.get(p)} == {"2024-01-01", "2024-03-01"} and after["2024-03-01"][1] is None
    assert {(r.ticket_id, r.price_usd) for r in read_store(spark, store).where(F.col("product_id") == 1).collect()} == {("T12024-01-05", 12.0)}
