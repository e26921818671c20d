"""Readers and sinks on small files the tests write: API documents, CSV variants, catalog tables."""

import csv
import datetime as dt
import json
import os

import pytest
from deskstar.sinks import tables as tsink
from deskstar.sinks.files import write_csv
from deskstar.sources import files as fsrc


def test_csv_raw_and_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text("Ticket ID,Customer Age,Rating\nT1,30,4.5\nT2,,\nT3,41\n")
    raw = fsrc.read_csv_raw(spark, str(tmp_path / "t.csv"))
    assert [f.dataType.typeName() for f in raw.schema.fields] == ["string"] * 3
    inferred = fsrc.read_csv_inferred(spark, str(tmp_path / "t.csv"))
    types = {f.name: f.dataType.typeName() for f in inferred.schema.fields}
    assert types["Customer Age"] == "integer" and types["Rating"] == "double"
    assert [r["Rating"] for r in inferred.orderBy("Ticket ID").collect()] == [4.5, None, None]
    view = fsrc.sql_over_view(raw, "raw_tickets", "SELECT count(*) AS n FROM raw_tickets WHERE `Customer Age` IS NOT NULL")
    assert view.first()["n"] == 2


def test_catalog_tables(spark):
    db = f"io_{os.getpid()}"
    tsink.ensure_database(spark, db)
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b")], "k int, v string")
    assert tsink.create_table_if_absent(first, f"{db}.once") is True
    assert tsink.create_table_if_absent(second, f"{db}.once") is False
    assert [tuple(r) for r in spark.table(f"{db}.once").collect()] == [(1, "a")]
    tsink.replace_table(first, f"{db}.rebuilt")
    tsink.replace_table(first, f"{db}.rebuilt")
    assert spark.table(f"{db}.rebuilt").count() == 1
    assert tsink.publish_layer(first, "silver", "io_silver_view") == "io_silver_view"
    assert spark.table("io_silver_view").count() == 1
    tsink.publish_layer(second, "gold", "gold_t", db)
    assert [tuple(r) for r in spark.table(f"{db}.gold_t").collect()] == [(2, "b")]


def test_csv_with_a_header(spark, tmp_path):
    rows = [("T1", 'says "hi", twice'), ("T2", "é")]
    write_csv(spark.createDataFrame(rows, "id string, note string"), str(tmp_path / "out"))
    files = [p.read_text(encoding="utf-8") for p in (tmp_path / "out").glob("*.csv")]
    assert all(f.startswith("id,note\n") for f in files)
    found = [tuple(r) for f in files for r in csv.reader(f.splitlines()[1:])]
    assert sorted(found) == rows
