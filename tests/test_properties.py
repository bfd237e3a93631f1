"""Properties of the core operators over generated small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators.cleaning import impute_group_median
from ledgerlake.operators.current import latest_per_key
from ledgerlake.operators.relational import drop_exact_duplicates, share_within_group
from ledgerlake.operators.stats import exact_quantiles

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keyed_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 5),
                                st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=25)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@SETTINGS
@given(keyed_rows)
def test_latest_per_key_is_idempotent_and_partition_independent(spark, rows):
    # Copies share (key, order) and must be identical rows, as the operator requires.
    data = {}
    for k, o, v in rows:
        data.setdefault((k, o), v)
    df = spark.createDataFrame([(k, o, v) for (k, o), v in data.items()], "k string, o int, v int")
    once = latest_per_key(df.repartition(1), "k", "o")
    again = latest_per_key(df.repartition(7), "k", "o")
    assert as_set(once) == as_set(again) == as_set(latest_per_key(once, "k", "o"))
    assert once.count() == len({k for k, _ in data})


@SETTINGS
@given(keyed_rows)
def test_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, _, v) in enumerate(rows)], "row_no int, k string, v int")
    once = drop_exact_duplicates(df, "row_no")
    assert as_set(drop_exact_duplicates(once, "row_no")) == as_set(once)
    assert once.count() == len({(k, v) for k, _, v in rows})


@SETTINGS
@given(keyed_rows)
def test_imputation_keeps_present_values(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, _, v) in enumerate(rows)], "i int, k string, v int") \
        .withColumn("v", F.col("v").cast("double"))
    got = {r.i: r.v for r in impute_group_median(df, "v", ["k"]).collect()}
    assert len(got) == len(rows)
    for i, (k, _, v) in enumerate(rows):
        if v is not None:
            assert got[i] == v
        elif k is None:
            assert got[i] is None


@SETTINGS
@given(keyed_rows)
def test_shares_sum_to_100_and_quantiles_ignore_partitioning(spark, rows):
    df = spark.createDataFrame([(k or "none", abs(v or 0) + 1, o) for k, o, v in rows], "g string, n int, o int")
    shares = share_within_group(df, "g", "n", digits=6).groupBy("g").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100) < 1e-3 for r in shares)
    q1 = exact_quantiles(df.repartition(1), ["g"], "o", [0.1, 0.5, 0.9], ["a", "b", "c"], "n")
    q2 = exact_quantiles(df.repartition(5), ["g"], "o", [0.1, 0.5, 0.9], ["a", "b", "c"], "n")
    assert as_set(q1) == as_set(q2)
