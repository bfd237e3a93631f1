"""Generic operators, scalar functions and file round trips on small tables built here."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions import rules
from ledgerlake.operators import profile, relational as rel
from ledgerlake.operators.current import latest_per_key
from ledgerlake.sources import files


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("whole_rows", [False, True])
def test_latest_row_of_odd_keys_and_values(spark, whole_rows):
    df = spark.createDataFrame([("a", 1, "old", 1), ("a", 2, None, 2), ("b", 1, "copy", 3), ("b", 1, "copy", 3), (None, 1, "x", 4),
                                (None, 3, "y", None), ("c", None, "undated", 5), ("d", None, "undated", 6), ("d", 1, "dated", 7)],
                               "k string, o int, s string, n int")
    latest = latest_per_key(df, "k", "o", whole_rows=whole_rows)
    assert latest.columns == ["k", "o", "s", "n"]
    assert rows(latest, "k", "o", "s", "n") == [("a", 2, None, 2), ("b", 1, "copy", 3), ("c", None, None, None),
                                                ("d", 1, "dated", 7), (None, 3, "y", None)]
    assert rows(latest_per_key(df, "k", "o", [], whole_rows), "k", "o") == rows(latest, "k", "o")
    assert latest_per_key(df.limit(0), "k", "o", whole_rows=whole_rows).count() == 0


def test_upsert_updates_inserts_and_lets_null_overwrite(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, None, 30)], "k int, s string, n int")
    changes = spark.createDataFrame([(2, None), (4, "d")], "k int, s string")
    out = rel.upsert(target, changes, "k", ["s"])
    assert rows(out, "k", "s", "n") == [(1, "a", 10), (2, None, 20), (3, None, 30), (4, "d", None)]


def test_delete_update_insert(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "k int, s string")
    assert rows(rel.delete_where(df, F.col("s") == "x"), "k") == [(2,), (3,)]
    upd = rel.update_where(df, F.col("s") == "y", {"s": F.lit("z")})
    assert rows(upd, "k", "s") == [(1, "x"), (2, None), (3, "z")]


def test_key_checks(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "b"), (2, None), (3, None)], "k int, u string")
    out = rows(rel.check_keys(df, primary=["k"], unique=["u"]), "key_column", "key_value", "n")
    assert sorted(out, key=str) == sorted([("k", "1", 2), ("k", None, 1), ("u", "b", 2)], key=str)
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    assert rows(rel.check_foreign_keys(df, parent, "k"), "k", "n") == [(3, 1)]


def test_reshaping(spark):
    df = spark.createDataFrame([(1, "M", "X", 10.0), (2, "F", "X", 20.0), (3, "F", "Y", None), (4, "F", "Y", 40.0)],
                               "id int, g string, c string, v double")
    long = rel.melt(df, ["id"], ["g", "v"])
    assert long.count() == 8 and long.where("value IS NULL").count() == 1
    piv = {(r.g, r.c): (r.rows, r.mean) for r in rel.pivot_with_margins(df, "g", "c", "v").collect()}
    assert piv[("All", "All")] == (3, (10 + 20 + 40) / 3) and piv[("F", "All")] == (2, 30.0)
    shares = rel.crosstab_normalized(df, "g", "c", ["X", "Y"]).collect()
    assert {r.g: (r.X, r.Y) for r in shares} == {"M": (0.5, 0.0), "F": (0.5, 1.0)}


def test_sets_and_dedup(spark):
    a = spark.createDataFrame([(1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,)], "k int")
    assert rows(rel.key_mismatch(a, b, "k"), "k", "side") == [(1, "left_only"), (3, "right_only")]
    df = spark.createDataFrame([(1, "a", "x"), (2, "a", "x"), (3, "b", None), (4, None, "z"), (5, None, None)],
                               "row_no int, k string, v string")
    once = rel.drop_exact_duplicates(df, "row_no")
    assert rows(once, "row_no") == [(1,), (3,), (4,), (5,)]
    assert rows(rel.drop_exact_duplicates(once, "row_no"), "row_no") == rows(once, "row_no")
    assert rows(rel.keep_latest(df, "k", "row_no"), "row_no") == [(2,), (3,), (5,)]
    back = rows(rel.backfill_latest(df, "k", "row_no"), "row_no", "k", "v")
    assert back == [(2, "a", "x"), (3, "b", None), (5, None, "z")]
    pooled = rows(rel.distinct_values(spark.createDataFrame([("A", "B"), ("B", "C")], "h string, w string"),
                                      ["h", "w"]), "value")
    assert pooled == [("A",), ("B",), ("C",)]


def test_sorting_and_top_k(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 7.0), (4, 5.0)], "k int, v double")
    assert [r.k for r in rel.top_k(df, "v", 2, tie="k").collect()] == [3, 1]
    assert [r.k for r in rel.sort_by(df, ["v", "k"], [False, True]).collect()] == [3, 1, 4, 2]
    s1 = [r.k for r in rel.sample_rows(df, 2, 7, "k").collect()]
    assert s1 == [r.k for r in rel.sample_rows(df, 2, 7, "k").collect()] and len(s1) == 2


def test_profiling(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (2, None, 2.0), (4, "b", None)],
                               "k int, s string, v double")
    assert {r.column_name: r.nulls for r in profile.null_counts(df).collect()} == {"k": 0, "s": 2, "v": 1}
    assert [tuple(r) for r in profile.value_counts(df, "s").collect()] == [(None, 2), ("a", 1), ("b", 1)]
    assert profile.duplicate_rows(df).count() == 2
    assert rows(profile.rule_violations(df, {"no_s": "s IS NULL", "big": "v > 1"}), "rule", "rows") == \
        [("big", 2), ("no_s", 2)]
    hist = profile.histogram(df, "v", bins=4).collect()
    assert [r.rows for r in hist] == [1, 0, 0, 2] and hist[-1].upper == 2.0
    desc = {r.column_name: r for r in profile.describe_numeric(df, ["v"]).collect()}
    assert desc["v"]["count"] == 3 and desc["v"].median == 2.0


def test_scalar_rules(spark):
    df = spark.createDataFrame([(65.0, "2-1", "a, b, a", "x|y|z"), (85.0, " 0-3", "c", "nosep"), (None, None, None, None)],
                               "cost double, score string, toks string, text string")
    out = df.select(
        rules.bucketize(F.col("cost"), [60, 70, 80, float("inf")], ["60-70", "70-80", "80+"]).alias("band"),
        rules.cap(F.col("cost"), 70.0).alias("capped"),
        rules.row_sum([F.col("cost"), F.lit(None)]).alias("total"),
        rules.parse_score(F.col("score")).alias("goals"),
        rules.weighted_token_sum(F.split("toks", r"\s*,\s*"), {"a": 2, "b": 3}).alias("w"),
        *rules.split_head_tail(F.col("text"), "|")).collect()
    assert [r.band for r in out] == ["60-70", "80+", None]
    assert [r.capped for r in out] == [65.0, 70.0, None]
    assert [r.total for r in out] == [65.0, 85.0, 0.0]
    assert out[0].goals == [2, 1] and out[1].goals == [0, 3]
    assert out[0].w == 7 and out[1].w is None
    assert tuple(out[0])[-2:] == ("x", "y|z") and tuple(out[1])[-2:] == ("nosep", None)
    rules.register_price_with_tax(spark)
    assert str(spark.sql("SELECT price_with_tax(10.00, 21) AS p").first().p) == "12.10"
    red = spark.createDataFrame([(str(i),) for i in range(50)], "k string").select(
        rules.redate_recent(F.col("k"), "2025-01-01").alias("t")).collect()
    assert all(dt.datetime(2024, 11, 12) <= r.t <= dt.datetime(2025, 1, 1) for r in red)


def test_file_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlake-files-")
    df = spark.createDataFrame([(1, "A 1", 2.5), (2, "B", None), (3, None, 1.0)], "k int, g string, v double")
    files.csv_export(df, f"{folder}/plain")
    back = files.csv_load_typed(spark, f"{folder}/plain", "k int, g string, v double")
    assert rows(back, "k", "g", "v") == rows(df, "k", "g", "v")
    files.csv_export_by_group(df, "g", f"{folder}/by_group")
    assert sorted(d for d in os.listdir(f"{folder}/by_group") if d.startswith("folder=")) == [
        "folder=A1", "folder=B", "folder=unknown"]
    grouped = spark.read.option("header", True).schema("k int, g string, v double, folder string").csv(
        f"{folder}/by_group")
    assert rows(grouped, "k", "g") == rows(df, "k", "g")
    with open(f"{folder}/policy.json", "w") as fh:
        json.dump({"grade": {"A": 2.0, "B": "n/a"}, "rules": {"cap": 15}}, fh)
    pol = rows(files.json_policy_table(spark, f"{folder}/policy.json"), "section", "key", "value")
    assert pol == [("grade", "A", 2.0), ("grade", "B", None), ("rules", "cap", 15.0)]
    with open(f"{folder}/matches.tsv", "w") as fh:
        fh.write("  Home\t2-1\tAway\nX\t0-0\n")
    recs = files.text_records(spark, f"{folder}/matches.tsv", "\t", ["home", "score", "away"]).collect()
    assert [tuple(r) for r in recs] == [("Home", "2-1", "Away"), ("X", "0-0", None)]
    seq = spark.createDataFrame([(i, f"v{i}") for i in range(7)], "pos int, value string")
    rec = files.sequence_to_records(seq, "pos", "value", ["a", "b", "c"]).orderBy("record").collect()
    assert [tuple(r) for r in rec] == [(0, "v0", "v1", "v2"), (1, "v3", "v4", "v5"), (2, "v6", None, None)]


def test_cleaning_operators(spark):
    from ledgerlake.operators import cleaning
    df = spark.createDataFrame([("A", " Female ", 10.0, 1), ("A", "m", None, 1), ("A", None, 30.0, 1),
                                ("B", "x", None, 0), (None, "f", None, 1)],
                               "grp string, gender string, km double, owner int")
    named = cleaning.normalize_column_names(df.withColumnRenamed("grp", "my group"), {"km": "annual_km"})
    assert named.columns == ["My_group", "Gender", "annual_km", "Owner"]
    canon = cleaning.canonicalize(df, "gender", {"female": "Female", "m": "Male", "f": "Female"}, fill="unknown")
    assert [r.gender for r in canon.collect()] == ["Female", "Male", "unknown", "x", "Female"]
    filled = cleaning.impute_group_median(df, "km", ["grp"]).collect()
    assert [r.km for r in filled] == [10.0, 20.0, 30.0, None, None]
    fb = cleaning.impute_with_fallback(df, "km", ["grp"], F.col("owner") == 1, F.col("owner") == 1).collect()
    assert [r.km for r in fb] == [10.0, 20.0, 30.0, None, 20.0]
    assert cleaning.drop_missing(df, ["km"]).count() == 2
    bounded = cleaning.null_out_of_range(df, {"km": (0, 15)}).collect()
    assert [r.km for r in bounded] == [10.0, None, None, None, None]
    # Made-up names: one mis-decoded, one correct.
    text = spark.createDataFrame([("JosÃ©",), ("José",)], "t string")
    assert [r.t for r in cleaning.repair_text(text, ["t"]).collect()] == ["José", "José"]
    assert [r.t for r in cleaning.repair_text(text, ["t"], lossy=True).collect()] == ["José", "Jos"]


def test_validate_records_names_the_failed_rule(spark):
    from ledgerlake.operators.relational import validate_records
    df = spark.createDataFrame([("5",), ("x",), ("50",), (None,)], "n string")
    out = validate_records(df, {"n": "int"}, {"n": (0, 9)}).collect()
    assert [(r.n, r.reason) for r in out] == [(5, None), (None, "n is not a int"), (50, "n out of range"), (None, None)]


def test_strict_code_lookup_fails_on_an_unknown_code(spark):
    from ledgerlake.operators.relational import enrich_by_code
    lookup = spark.createDataFrame([("a", 1)], "code string, value int")
    assert enrich_by_code(spark.createDataFrame([("a",)], "code string"), "code", lookup, strict=True).collect()[0].value == 1
    with pytest.raises(Exception, match="unknown code: b"):
        enrich_by_code(spark.createDataFrame([("b",)], "code string"), "code", lookup, strict=True).collect()


def test_price_with_tax_keeps_fractions_of_the_rate(spark):
    from ledgerlake.functions.money import price_with_tax
    assert float(spark.range(1).select(price_with_tax(F.lit(10000), 7.125)).first()[0]) == 10712.5


def test_the_first_sheet_is_the_one_the_workbook_names_first(spark):
    import io
    import zipfile

    from ledgerlake.sources import workbook

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="B1" t="inlineStr"><is><t>%s</t></is></c></row></sheetData></worksheet>'
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="new" r:id="r2"/><sheet name="old" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/><Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", cell % "second")
        book.writestr("xl/worksheets/sheet2.xml", cell % "first")
    files = spark.createDataFrame([("a.xlsx", bytearray(content.getvalue()))], "path string, content binary")
    assert [tuple(r) for r in workbook.read_cells(files).collect()] == [("a.xlsx", 1, 2, "first")]
