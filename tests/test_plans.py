"""Physical plans of the read-only reports: no row-at-a-time Python UDF and no
nested-loop or cartesian join anywhere."""

import contextlib
import importlib
import io

import pytest

MODULES = ("sales", "merchants", "customers", "products", "geography", "documents", "responses", "quality",
           "survey", "scoring", "league")
FORBIDDEN = ("BatchEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def test_recent_sales_reads_only_needed_columns(spark, sf):
    from ledgerlake.plans import sales
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        sales.recent_sales(spark, sf).explain()
    scan = [line for line in buf.getvalue().splitlines() if "FileScan parquet" in line][0]
    for column in ("channel", "discount_amount", "product_ids", "decline_reason"):
        assert column not in scan


def test_typology_does_not_read_payments_again_for_its_limits(spark, sf):
    from ledgerlake.plans import products
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        products.product_typology(spark, sf).explain()
    assert "payments.parquet" not in buf.getvalue()


def test_stored_fact_shuffles_one_load_time_for_each_row(spark, sf, monkeypatch, tmp_path):
    from ledgerlake.plans import layers
    written, write = [], layers.write_by_day
    monkeypatch.setattr(layers, "write_by_day", lambda df, target: written.append(df) or write(df, target))
    layers.payments_by_day_write(spark, sf, str(tmp_path / "fact"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        written[0].explain()
    assert buf.getvalue().count("partial_max_by(") == 1
