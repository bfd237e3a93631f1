"""Named layers, tables read in place, stored views and appended rows. All rows are made up for the tests."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerlake.operators import stats
from ledgerlake.plans import layers
from ledgerlake.sources import catalog, files


@pytest.fixture
def layer(spark):
    yield catalog.reset_layer(spark, "test_layer")
    catalog.reset_layer(spark, "test_layer")


def test_a_layer_is_declared_filled_and_reset(spark, layer):
    table = catalog.declare_table(spark, f"{layer}.people", "id bigint, name string, born date")
    assert catalog.read_named(spark, table).dtypes == [("id", "bigint"), ("name", "string"), ("born", "date")]
    assert catalog.read_named(spark, table).count() == 0
    catalog.append_rows(spark.sql("select 'Ann' name, 1 id"), table)
    catalog.append_rows(spark.sql("select 2L id, date '2001-02-03' born"), table)
    held = catalog.read_named(spark, table)
    assert sorted((r.id, r.name, str(r.born)) for r in held.collect()) == [(1, "Ann", "None"), (2, None, "2001-02-03")]
    catalog.reset_layer(spark, layer)
    assert not spark.catalog.tableExists(table) and held.count() == 2
    catalog.declare_table(spark, table, "id int")
    assert catalog.read_named(spark, table).count() == 0


def test_values_that_do_not_fit_fail(spark, layer):
    table = catalog.declare_table(spark, f"{layer}.small", "id int")
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        catalog.append_rows(spark.sql("select 3000000000L id"), table)
    with pytest.raises(AnalysisException):
        catalog.append_rows(spark.sql("select 'x' id"), table)
    with pytest.raises(AnalysisException):
        catalog.append_rows(spark.sql("select 1 id, 2 other"), table)
    assert catalog.read_named(spark, table).count() == 0


def test_a_stored_view_shows_new_rows(spark, layer):
    table = catalog.declare_table(spark, f"{layer}.sales", "amount int")
    view = catalog.store_view(spark, f"{layer}.total", f"SELECT sum(amount) AS total FROM {table}")
    for amount, total in ((5, 5), (7, 12)):
        catalog.append_rows(spark.createDataFrame([(amount,)], "amount int"), table)
        assert catalog.read_named(spark, view).first().total == total


def test_csv_tables_are_read_in_place(spark, layer, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "a.csv").write_text('id;note\n1;" kept; as ""it"" is"\n\n2;\n')
    table = catalog.declare_csv_table(spark, f"{layer}.notes", str(tmp_path), ["id", "note"], ";")
    assert sorted(catalog.read_named(spark, table).collect()) == [("1", ' kept; as "it" is'), ("2", None)]
    (tmp_path / "deep" / "b.csv").write_text("id;note\n3;x\n")
    assert catalog.read_named(spark, table).count() == 3


def test_types_are_inferred_from_latin_1_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("ciudad,precio,fecha\nMálaga,1.5,2024-01-02\nLogroño,2,\n".encode("latin-1"))
    found = files.csv_read_inferred(spark, str(tmp_path))
    assert found.dtypes == [("ciudad", "string"), ("precio", "double"), ("fecha", "date")]
    assert {r.ciudad: r.precio for r in found.collect()} == {"Málaga": 1.5, "Logroño": 2.0}


def test_lookups_are_the_same_for_small_and_large_tables(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (3, "c")], "n int, k string")
    table = spark.createDataFrame([("a", 10), ("b", 20)], "k string, v int")
    results = []
    for limit in (100, 1):
        monkeypatch.setattr(stats, "SMALL_TABLE_ROWS", limit)
        joined = stats.join_lookup(rows, table, ["k"])
        results.append(sorted((r.n, r.k or "", r.v or 0) for r in joined.collect()))
    assert results[0] == results[1] == [(1, "", 0), (1, "a", 10), (2, "b", 20), (3, "c", 0)]


def test_recent_sales_come_from_the_stored_days(spark, tmp_path):
    fact = spark.sql("""select * from values ('a', 'b-1', 1L, timestamp '2024-12-20 10:00:00', 5.00BD, 0), ('b', 'b-1', 1L, timestamp '2024-12-21 10:00:00', 5.00BD, 1),
                     ('c', 'b-1', 1L, timestamp '2024-01-01 10:00:00', 5.00BD, 0) t(id, business_id, user_id, timestamp, amount, declined)""")
    stored = layers.write_by_day(fact.withColumn("day", F.to_date("timestamp")), str(tmp_path / "fact"))
    recent = layers.payments_recent_by_partition(spark, "no folder", stored=stored)
    assert [r.id for r in recent.collect()] == ["a"]
    assert "PartitionFilters: [isnotnull(day" in recent._jdf.queryExecution().toString()
