"""Reports over a few made-up rows, with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions.text import capitalize
from ledgerlake.operators.profile import value_range
from ledgerlake.plans import customers, dashboard, sales, survey
from test_jobs import write_tables


def test_capitalize(spark):
    texts = ["ana maría", "ÉLODIE", "x", "", None, " leading"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(capitalize(F.col("t")).alias("t")).collect()
    assert [r.t for r in found] == ["Ana maría", "Élodie", "X", "", None, " leading"]


def payments_folder(spark):
    at = lambda text: dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    rows = [("a", "b-1", 1, at("2023-05-01T10:00"), 30, 0, "1, 2"), ("b", "b-2", 1, at("2023-05-20T10:00"), 10, 0, "2"), ("c", "b-1", 2, at("2023-06-01T10:00"), 60, 0, "1"),
            ("d", "b-1", 3, at("2024-06-01T10:00"), 99, 1, "1"), ("e", "b-2", 3, at("2022-01-01T10:00"), 500, 0, "9")]
    payments = [(i, m, u, t, p, amount, d, t) for i, m, u, t, amount, d, p in rows]
    return write_tables(spark, {
        "payments": ([(i, m, u, t, p, float(a), d, x) for i, m, u, t, p, a, d, x in payments],
                     "id string, business_id string, user_id bigint, timestamp timestamp, product_ids string, amount double, declined int, ingested_at timestamp"),
        "merchants": ([("b-1", "One", "Arvenia"), ("b-2", "Two", "Calda")], "company_id string, company_name string, country string"),
        "products": ([(1, "Lamp", "home", "$5.00"), (2, "Pen", "office", "€ 2.50")], "id bigint, product_name string, category string, price string"),
        "cardholders": ([(1, "Ann", "Ash", None), (3, "Cy", "Cole", "c@example.org")], "id bigint, name string, surname string, email string")})


def with_decimals(spark, folder):
    """The folder with amounts as decimals, as the stored table has them."""
    copy = write_tables(spark, {})
    for name in ("payments", "merchants", "products", "cardholders"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.withColumn("amount", F.col("amount").cast("decimal(10,2)")) if name == "payments" else table).write.parquet(f"{copy}/{name}.parquet")
    return copy


def test_dashboard_datasets(spark, tmp_path):
    folder = with_decimals(spark, payments_folder(spark))
    report = {r.dataset: r.rows for r in dashboard.sales_dashboard(spark, folder, 2023, 2023, str(tmp_path / "d")).collect()}
    assert report == {"kpis": 1, "monthly": 2, "pareto": 2, "top_products": 2, "recency": 3}
    read = lambda name: spark.read.parquet(str(tmp_path / "d" / name))
    assert {(r.month, r.transactions) for r in read("monthly").collect()} == {("2023-05", 2), ("2023-06", 1)}
    kpis = read("kpis").first().asDict()
    assert sorted(float(v) for v in kpis.values()) == sorted([100.0, 3, 2, 33.33])
    pareto = sorted(read("pareto").collect(), key=lambda r: r.country)
    assert [(r.country, float(r.amount)) for r in pareto] == [("Arvenia", 90.0), ("Calda", 10.0)]
    products = {r.product_id: [float(v) for v in r.asDict().values() if not isinstance(v, str)] for r in read("top_products").collect()}
    assert 10.0 in products[1] and 5.0 in products[2]
    assert {r.user_id: r.days_since for r in read("recency").collect()} == {1: 378, 2: 366, 3: 0}


def test_win_back_list(spark):
    folder = with_decimals(spark, payments_folder(spark))
    found = customers.win_back_list(spark, folder, lapsing=366, lost=400).orderBy("position").collect()
    assert [(r.position, r.user_id, r.name, r.segment, r.days_since, float(r.total_spend)) for r in found] == [
        (1, 2, None, "lapsing", 366, 60.0), (2, 1, "Ann", "lapsing", 378, 40.0), (3, 3, "Cy", "lost", 882, 500.0)]


def test_survey_cleaning_of_a_few_people(spark):
    columns = {**dict.fromkeys(survey.DATA_COLUMNS), "source_file": "a.xlsx", "origin_country": "Arvenia", "city": "Port", "grade": "A", "birth_day": 3.0, "birth_month": 2.0}
    people = [
        {"row_no": 1, "national_id": "1", "name": "MÃ¡laga", "gender": "f", "monthly_salary": "2.000", "job_title": " data ANALYST ", "birth_year": 1990.0, "has_car": True, "annual_km": 100.0, "litres_per_100km": 5.0},
        {"row_no": 2, "national_id": "2", "name": "Bo", "gender": "Man", "monthly_salary": "3000", "job_title": "Data analyst", "birth_year": 1980.0, "has_car": True, "annual_km": 300.0, "litres_per_100km": 5.0},
        {"row_no": 3, "national_id": "3", "name": "Cy", "gender": "other", "monthly_salary": "no data", "job_title": "data analyst", "birth_year": 1901.0, "has_car": True, "litres_per_100km": 6.0},
        {"row_no": 4, "national_id": "3", "name": "Cy", "gender": "nb", "monthly_salary": None, "job_title": "data analyst", "birth_year": None, "has_car": True, "litres_per_100km": 6.0}]
    kinds = {**dict.fromkeys(survey.DATA_COLUMNS, "string"), **dict.fromkeys(survey.NUMERIC_COLUMNS, "double"), **dict.fromkeys(("has_children", "no_children", "has_car"), "boolean")}
    rows = [(p["row_no"], *[p.get(c, columns[c]) for c in survey.DATA_COLUMNS]) for p in people]
    cleaned = {r.row_no: r for r in survey.clean_survey(spark.createDataFrame(rows, "row_no bigint, " + ", ".join(f"{c} {kinds[c]}" for c in survey.DATA_COLUMNS))).collect()}
    assert sorted(cleaned) == [1, 2, 4]
    assert [cleaned[i].name for i in (1, 2, 4)] == ["Málaga", "Bo", "Cy"]
    assert [cleaned[i].gender for i in (1, 2, 4)] == ["Female", "Male", "Non-binary"]
    assert {cleaned[i].job_title for i in cleaned} == {"Data analyst"}
    assert [cleaned[i].salary_filled for i in (1, 2, 4)] == [2000.0, 3000.0, 2500.0]
    assert [cleaned[i].annual_km for i in (1, 2, 4)] == [100.0, 300.0, 200.0]
    assert [str(cleaned[i].birth_date) for i in (1, 2, 4)] == ["1990-02-03", "1980-02-03", "1985-02-03"]


def test_rehearsal_payments_fall_in_the_days_before_the_date(spark):
    folder = payments_folder(spark)
    moved = sales.rehearsal_payments(spark, folder, "2024-03-01", 10)
    span = value_range(moved, "timestamp").first()
    assert dt.datetime(2024, 2, 20) <= span["min"] <= span["max"] <= dt.datetime(2024, 3, 1) and span.spread == span["max"] - span["min"]
    assert moved.select("id", "timestamp").exceptAll(sales.rehearsal_payments(spark, folder, "2024-03-01", 10).select("id", "timestamp")).isEmpty()
    assert sorted(r.id for r in moved.collect()) == ["a", "b", "c", "d", "e"]


def test_survey_rows_with_report_headings(spark):
    # Made-up people.
    folder = write_tables(spark, {"survey_responses": ([("Ona", "1X", 3), (None, "2X", 4)], "name string, national_id string, `annual km` int")})
    named = survey.survey_named_rows(spark, folder)
    assert named.columns == ["Name", "National_ID", "Annual_km"] and [tuple(r) for r in named.collect()] == [("Ona", "1X", 3)]
