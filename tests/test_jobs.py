"""Jobs without a SQL twin, checked on small tables built here.

Names, phone numbers, transaction ids and JSON bodies below are made up for
the tests.
"""

import itertools
import json
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import global_row_number
from ledgerlake.operators.stats import exact_quantiles
from ledgerlake.plans import customers, layers, league, merchants, products, quality, routes
from ledgerlake.plans import survey
from ledgerlake.functions.text import repair_mojibake
from ledgerlake.streaming import jobs


def write_tables(spark, tables):
    """Write small tables (name -> (rows, schema)) into a new folder."""
    folder = tempfile.mkdtemp(prefix="ledgerlake-test-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


FEED_SCHEMA = "line_id long, feed string, file_name string, line_no long, line string"


def feed(name, lines, file_name="f_00.txt", start=1):
    return [(start + i, name, file_name, i + 1, line) for i, line in enumerate(lines)]


# ---------------------------------------------------------------- scoring golden cases


# ---------------------------------------------------------------- league and routes

def test_league_table_law_and_leaders(spark):
    lines = ["  Alpha\t2-1\tBeta", "Beta\t0-0\tGamma", "Gamma\t3-1\tAlpha", "Alpha\t1-1\tBeta", "bad line"]
    folder = write_tables(spark, {"text_feeds": (feed("matches", lines), FEED_SCHEMA)})
    table = {r.team: r for r in league.league_table(spark, folder).collect()}
    assert sum(r.goals_for for r in table.values()) == sum(r.goals_against for r in table.values())
    assert table["Alpha"].points == 4 and table["Gamma"].points == 4 and table["Beta"].points == 2
    assert sorted(r.position for r in table.values()) == [1, 2, 3]
    leaders = {(r.measure, r.team, r.goals) for r in league.league_leaders(spark, folder).collect()}
    assert leaders == {("most_scored", "Alpha", 4), ("most_conceded", "Alpha", 5)}


def greedy(dist, origin, destination):
    path, km, here = [origin], 0.0, origin
    while here != destination:
        options = sorted((d, c) for c, d in dist[here].items() if c not in path)
        if not options:
            return None, None
        d, here = options[0]
        path.append(here)
        km += d
    return path, km


def test_greedy_routes_match_a_plain_walk(spark):
    rng = random.Random(7)
    cities = [f"C{i}" for i in range(7)]
    dist = {a: {} for a in cities}
    for a, b in itertools.combinations(cities, 2):
        dist[a][b] = dist[b][a] = float(rng.choice([10, 20, 30, 40, 50]))  # ties on purpose
    header = "city," + ",".join(cities)
    matrix = [header] + [a + "," + ",".join("0" if a == b else str(int(dist[a][b])) for b in cities) for a in cities]
    trips = ["origin,destination"] + [f"{a},{b}" for a in cities for b in cities] + ["C1,Nowhere"]
    rows = feed("distances", matrix, "d.csv") + feed("trips", trips, "t.csv", start=100)
    folder = write_tables(spark, {"text_feeds": (rows, FEED_SCHEMA)})
    out = {(r.origin, r.destination): r for r in routes.greedy_routes(spark, folder).collect()}
    assert out[("C1", "Nowhere")].status == "unknown_city" and out[("C1", "Nowhere")].path is None
    for a in cities:
        for b in cities:
            path, km = greedy(dist, a, b)
            assert out[(a, b)].path == path and math.isclose(out[(a, b)].km, km), (a, b)
            assert out[(a, b)].status == "ok"


# ---------------------------------------------------------------- operators

def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 1, 2, 3])) for i in range(500)]  # one value holds most rows
    df = spark.createDataFrame(rows, "k long, v long")
    ranked = global_row_number(df, [F.desc("v"), F.asc("k")], partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.k) for r in ranked) == [(i + 1, k) for i, (k, _) in enumerate(expected)]


def linear_quantile(values, p):
    values = sorted(values)
    pos = p * (len(values) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return values[lo] + (values[hi] - values[lo]) * (pos - lo)


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.randint(0, 20)) if rng.random() > 0.1 else None) for g in "abc" for _ in range(37)]
    rows += [("d", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], "n").collect()}
    for g in "abcd":
        vals = [v for k, v in rows if k == g and v is not None]
        assert out[g].n == len(vals)
        for p, name in [(0.25, "q1"), (0.5, "q2"), (0.75, "q3")]:
            assert math.isclose(out[g][name], linear_quantile(vals, p))


def test_repair_mojibake_keeps_correct_text(spark):
    rows = [("JosÃ©",), ("José",), ("Peña",), ("plain",), (None,), ("Łódź",), ("GustitasÃ±ez",)]
    df = spark.createDataFrame(rows, "t string")
    once = [r.r for r in df.select(repair_mojibake(F.col("t")).alias("r")).collect()]
    assert once == ["José", "José", "Peña", "plain", None, "Łódź", "Gustitasñez"]
    twice = [r.r for r in spark.createDataFrame([(x,) for x in once], "t string")
             .select(repair_mojibake(F.col("t")).alias("r")).collect()]
    assert twice == once


# ---------------------------------------------------------------- payments jobs

PAYMENT_SCHEMA = ("id string, card_id string, business_id string, timestamp timestamp, amount decimal(10,2), "
                  "declined int, product_ids string, user_id long, lat double, longitude double, "
                  "channel string, device_type string, ingested_at timestamp")


def payments_rows(n=300, seed=5):
    import datetime as dt
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        ts = base + dt.timedelta(hours=rng.randint(0, 24 * 40))
        business = "b-0" if rng.random() < 0.4 else f"b-{rng.randint(1, 5)}"  # one hot merchant
        amount = None if rng.random() < 0.05 else round(rng.uniform(0, 500), 2)
        basket = None if rng.random() < 0.05 else ", ".join(str(rng.randint(1, 9)) for _ in range(rng.randint(1, 4)))
        rows.append((f"t{i:04d}", f"c{rng.randint(1, 30)}", business, ts, amount, rng.choice([0, 0, 0, 1, None]),
                     basket, rng.randint(1, 40), 1.0, 2.0, "web", "mobile", ts + dt.timedelta(minutes=5)))
    # Re-deliveries: exact copies and later corrections of some ids.
    for r in rows[:20]:
        rows.append(r)
    for r in rows[20:40]:
        rows.append(r[:5] + (1 - (r[5] or 0),) + r[6:12] + (r[12] + dt.timedelta(days=2),))
    return [tuple(x if not isinstance(x, float) or j != 4 else __import__("decimal").Decimal(str(x))
                  for j, x in enumerate(r)) for r in rows]


@pytest.fixture(scope="module")
def pay_folder(spark):
    return write_tables(spark, {"payments": (payments_rows(), PAYMENT_SCHEMA)})


def test_basket_bridge_unique_keys(spark, pay_folder):
    bridge = products.basket_bridge(spark, pay_folder)
    rows = bridge.collect()
    assert len({r.bridge_id for r in rows}) == len(rows)
    assert len({(r.transaction_id, r.position) for r in rows}) == len(rows)
    expected = sum(len(r[6].split(", ")) for r in {r[0]: r for r in sorted(payments_rows(), key=lambda r: r[12])}.values()
                   if r[6] is not None)
    assert len(rows) == expected


def test_typology_of_missing_buyers_baskets_and_prices(spark):
    import datetime as dt

    def payment(id_, day, declined, basket, user, loaded=0):
        at = dt.datetime(2024, 1, day)
        return id_, None, None, at, None, declined, basket, user, None, None, None, None, at + dt.timedelta(days=loaded)

    rows = [payment("a", 1, 0, "1, 1, x", 1), payment("b", 2, 0, "2", 1), payment("b", 2, 0, "2", 1),
            payment("c", 1, 0, "2, 9", 2), payment("d", 1, 0, "1", None), payment("e", 1, 0, None, 3),
            payment("f", 2, 0, "2", 3), payment("g", 1, 0, "3", 4), payment("g", 1, 1, "3", 4, loaded=1),
            payment("h", 1, None, "3", 4), payment("i", 3, 0, "4", 4), payment("j", 2, 0, "5", None)]
    prices = [(1, "$10.00"), (2, "5"), (3, "1"), (4, None), (5, "45")]
    folder = write_tables(spark, {"payments": (rows, PAYMENT_SCHEMA), "products": (prices, "id long, price string")})
    found = {r.product_id: (int(r.revenue), r.new_buyer_pct and round(r.new_buyer_pct), r.typology)
             for r in products.product_typology(spark, folder).collect()}
    assert found == {1: (30, 100, "acquisition"), 2: (15, 33, "stagnant"), 4: (0, 100, "emerging"),
                     5: (45, None, "repeat purchase")}
    empty = write_tables(spark, {"payments": ([], PAYMENT_SCHEMA), "products": (prices, "id long, price string")})
    assert products.product_typology(spark, empty).count() == 0


def test_approximations_stay_within_bounds(spark, pay_folder):
    approx = {r.business_id: r for r in merchants.approx_distinct_buyers(spark, pay_folder).collect()}
    cur = customers.current_sales(spark, pay_folder, ["business_id", "user_id", "amount"])
    truth = {r.business_id: r for r in cur.groupBy("business_id").agg(
        F.count_distinct("user_id").alias("buyers"), F.count(F.lit(1)).alias("sales")).collect()}
    for b, r in truth.items():
        assert approx[b].sales == r.sales
        assert abs(approx[b].buyers_estimate - r.buyers) <= 0.1 * r.buyers
    quart = {r.business_id: r for r in merchants.approx_amount_quantiles(spark, pay_folder).collect()}
    amounts = {}
    for r in cur.where(F.col("amount").isNotNull()).collect():
        amounts.setdefault(r.business_id, []).append(float(r.amount))
    for b, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert quart[b].n == n
        for p, got in [(0.25, quart[b].q25), (0.5, quart[b].q50), (0.75, quart[b].q75)]:
            assert got in vals
            rank = vals.index(got)
            assert min(abs(rank - p * (n - 1)), abs(vals[::-1].index(got) - (1 - p) * (n - 1))) <= max(1, 0.01 * n) + 1


def test_sample_payments_is_exact_and_seeded(spark, pay_folder):
    a = [r.id for r in quality.sample_payments(spark, pay_folder, n=50, seed=1).collect()]
    b = [r.id for r in quality.sample_payments(spark, pay_folder, n=50, seed=1).collect()]
    c = [r.id for r in quality.sample_payments(spark, pay_folder, n=50, seed=2).collect()]
    assert len(a) == 50 == len(set(a)) and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert len(quality.sample_payments(spark, pay_folder, n=10_000).collect()) == 300


def test_refresh_after_each_load_equals_full_totals(spark, pay_folder, tmp_path):
    payments = spark.read.parquet(f"{pay_folder}/payments.parquet")
    source, root = str(tmp_path / "source"), str(tmp_path / "totals")
    marks = sorted(r[0] for r in payments.select("ingested_at").distinct().collect())
    from ledgerlake.plans.sales import daily_sales_refresh, daily_totals as totals_of
    from ledgerlake.operators.current import latest_per_key, is_sale
    before = None
    for mark in [marks[100], marks[250], marks[-1]]:
        upto = payments.where(F.col("ingested_at") <= F.lit(mark))
        new = upto if before is None else upto.where(F.col("ingested_at") > F.lit(before))
        new.write.mode("append").parquet(f"{source}/payments.parquet")
        before = mark
        stored = daily_sales_refresh(spark, source, root)
        cur = latest_per_key(upto, "id", "ingested_at").where(is_sale())
        want = {r.day: r.total_sales for r in totals_of(cur).collect()}
        assert {r.day: r.total_sales for r in stored.collect()} == want
    # A rerun of a finished refresh changes nothing.
    again = daily_sales_refresh(spark, source, root)
    assert sorted(again.collect()) == sorted(stored.collect())


def test_dedup_stream_emits_each_id_once_across_runs(spark, pay_folder):
    payments = spark.read.parquet(f"{pay_folder}/payments.parquet")
    landing = tempfile.mkdtemp(prefix="ledgerlake-landing-")
    cut = payments.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    payments.where(F.col("ingested_at") <= cut).coalesce(1).write.parquet(f"{landing}/a")
    root = tempfile.mkdtemp(prefix="ledgerlake-stream-")
    jobs.run_dedup_stream(spark, f"{landing}/*", root, f"{root}/ckpt")
    payments.where(F.col("ingested_at") > cut).coalesce(1).write.parquet(f"{landing}/b")
    out = jobs.run_dedup_stream(spark, f"{landing}/*", root, f"{root}/ckpt").collect()
    assert len(out) == len({r.id for r in out}) == 300
    first = {}
    for r in payments.collect():
        if r.id not in first or r.ingested_at < first[r.id]:
            first[r.id] = r.ingested_at
    assert all(r.ingested_at == first[r.id] for r in out)


# ---------------------------------------------------------------- landed files and responses

def test_silver_transactions_quarantine_and_merge_rerun(spark, pay_folder):
    lines = ["id;card_id;business_id;timestamp;amount;declined;product_ids;user_id;lat;longitude",
             't0001;c1;b-1;2024-02-01 10:00:00;12.50;1;"1, 2, 2";7;1.5;2.5',
             "tnew;c2;b-2;2024-02-02 11:00:00;abc;x;;8;bad;3.0",
             "tbad;c3;b-3;2024/02/02 11:00;5;0;3;9;1;1",
             "tbad2;c3;b-3;2024-02-02 11:00:00;5;0;3;nine;1;1",
             't0001;c9;b-9;2024-02-03 10:00:00;99.00;0;"4";7;1.5;2.5']
    folder = write_tables(spark, {"text_feeds": (feed("transactions_csv", lines, "tx_00.csv"), FEED_SCHEMA),
                                  "payments": (payments_rows(), PAYMENT_SCHEMA)})
    out = tempfile.mkdtemp(prefix="ledgerlake-silver-")
    silver = {r.line_no: r for r in layers.silver_transactions(spark, folder, f"{out}/s").collect()}
    assert sorted(silver) == [2, 3, 6]
    assert silver[2].product_ids == [1, 2, 2] and silver[3].amount == 0 and silver[3].declined is None
    assert silver[3].product_ids is None and silver[3].lat is None
    quarantine = {r.line_no: r.reason for r in spark.read.parquet(f"{out}/s/quarantine").collect()}
    assert sorted(quarantine) == [4, 5]
    first = layers.merge_transaction_batch(spark, folder, f"{out}/m1").collect()
    second = layers.merge_transaction_batch(spark, folder, f"{out}/m2").collect()
    assert sorted(first) == sorted(second)
    merged = {r.id: r for r in first}
    assert merged["t0001"].business_id == "b-9" and merged["t0001"].product_ids == "4" and merged["t0001"].from_batch
    assert merged["tnew"].ingested_at is None and merged["tnew"].from_batch
    assert not merged["t0002"].from_batch and len(merged) == 301


API_SCHEMA = "response_id long, endpoint string, requested_at timestamp, status int, body string"


def test_survey_dedup_blocklist_and_null_group(spark):
    cols = ("row_no long, source_file string, name string, surname string, origin_country string, city string, "
            "national_id string, birth_day double, birth_month double, birth_year double, gender string, "
            "monthly_salary string, has_children boolean, no_children boolean, children double, grade string, "
            "job_title string, has_car boolean, annual_km double, litres_per_100km double, city_temperature double")
    base = ["s.xlsx", "Ana", "Ro", "X", "Lumen", "1A", 1.0, 2.0, 1990.0, "F", "2000", None, None, None, "A",
            "analyst", None, None, None, None]
    rows = [(1, *base), (2, *base)]                                    # exact repeat
    rows.append((3, *base[:5], "1A", *base[6:10], "2500", *base[11:]))  # later version
    rows.append((4, *base[:5], None, *base[6:]))                       # NULL id group
    rows.append((5, *base[:5], None, *base[6:10], "9", *base[11:]))
    rows.append((6, "s.xlsx", *[None] * 19))                           # empty row
    rows.append((7, *base[:5], "BLOCK", *base[6:]))
    folder = write_tables(spark, {"survey_responses": (rows, cols)})
    kept = {r.row_no: r for r in survey.survey_dedup(spark, folder, blocklist=["BLOCK"]).collect()}
    assert sorted(kept) == [3, 5]
    back = {r.national_id: r.row_no for r in survey.survey_backfill_latest(spark, folder).collect()}
    assert back["1A"] == 3 and back[None] == 6


def test_day_partitioned_fact_prunes_on_day(spark, pay_folder):
    import contextlib
    import io
    out = tempfile.mkdtemp(prefix="ledgerlake-byday-") + "/fact"
    stored = layers.payments_by_day_write(spark, pay_folder, out)
    days = sorted({r.day for r in stored.select("day").collect()})
    one = spark.read.parquet(out).where(F.col("day") == days[3])
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        one.explain()
    assert "PartitionFilters: [isnotnull(day" in plan.getvalue()
    assert one.count() == stored.where(F.col("day") == days[3]).count() > 0
    # Each file holds one day, sorted by merchant.
    per_file = stored.select(F.input_file_name().alias("f"), "day", "business_id").collect()
    by_file = {}
    for r in per_file:
        by_file.setdefault(r.f, []).append((r.day, r.business_id))
    assert all(len({d for d, _ in rows}) == 1 for rows in by_file.values())
    assert all([b for _, b in rows] == sorted(b for _, b in rows) for rows in by_file.values())


def test_bad_batch_lines_are_quarantined_and_a_rerun_leaves_no_stale_day(spark, sf, tmp_path):
    merged = str(tmp_path / "merged")
    layers.merge_transaction_batch(spark, sf, merged)
    stored = spark.read.parquet(f"{merged}_quarantine")
    assert stored.columns == ["file_name", "line_no", "line", "reason"]
    assert stored.count() == layers.transaction_quarantine(spark, sf).count() > 0
    rows = spark.createDataFrame([("a", "b-1", "2024-01-01"), ("c", "b-1", "2024-01-02")], "id string, business_id string, day string")
    for kept in (rows, rows.where("id = 'c'")):
        layers.write_by_day(kept, str(tmp_path / "days"))
    assert [r.id for r in spark.read.parquet(str(tmp_path / "days")).collect()] == ["c"]


def test_daily_totals_follow_moved_emptied_and_late_rows(spark, tmp_path):
    from datetime import datetime
    from decimal import Decimal

    landing, root = str(tmp_path / "landing"), str(tmp_path / "totals")

    def totals():
        return {r.day.day: r.total_sales for r in jobs.run_daily_sales_stream(spark, landing, root, f"{root}/progress", None).collect()}

    def after(*rows):
        rows = [(i, datetime(2024, 1, t), datetime(2024, 1, d), a and Decimal(a), x) for i, t, d, a, x in rows]
        schema = "id string, ingested_at timestamp, timestamp timestamp, amount decimal(10,2), declined int"
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        return totals()

    assert after(("a", 5, 1, "10.00", 0), ("b", 5, 2, "7.00", 0), ("c", 5, 2, None, 0)) == {1: Decimal("10.00"), 2: Decimal("7.00")}
    # A row with the same ingestion time that arrives after the refresh counts too; a re-delivered one changes nothing.
    assert after(("d", 5, 1, "1.50", 0), ("b", 5, 2, "7.00", 0)) == {1: Decimal("11.50"), 2: Decimal("7.00")}
    assert [r.day.day for r in spark.read.parquet(f"{root}/totals/load=1").collect()] == [1]
    # Day 1 is emptied: one sale moves to day 3, the other is declined. Day 2 keeps only a sale without amount.
    last = {2: None, 3: Decimal("10.00")}
    assert after(("a", 6, 3, "10.00", 0), ("d", 6, 1, "1.50", 1), ("b", 6, 2, "7.00", 1)) == last
    # A load that stopped after its rows were stored is repeated, and stores none of them twice.
    for name in ("2", ".2.crc"):
        (tmp_path / "totals" / "progress" / "commits" / name).unlink()
    stored = spark.read.parquet(f"{root}/totals").count()
    assert totals() == last
    assert (tmp_path / "totals" / "progress" / "commits" / "2").exists()
    assert spark.read.parquet(f"{root}/totals").count() == stored
    # An older row that comes late doesn't replace a newer one.
    assert after(("a", 4, 1, "99.00", 0)) == last


def test_a_new_checkpoint_over_an_old_store_is_refused(spark, pay_folder, tmp_path):
    root = str(tmp_path / "store")
    landing = str(tmp_path / "landing")
    spark.read.parquet(f"{pay_folder}/payments.parquet").write.parquet(f"{landing}/a")
    for run in (jobs.run_daily_sales_stream, jobs.run_dedup_stream):
        run(spark, f"{landing}/*", f"{root}/{run.__name__}", f"{root}/{run.__name__}_progress")
        with pytest.raises(ValueError, match="another stream"):
            run(spark, f"{landing}/*", f"{root}/{run.__name__}", f"{root}/new_progress")
