"""Employee survey: audit, deduplicate, repair, normalise, impute, reshape.

The survey arrives as workbook rows with a ``row_no`` (position in the file).
Each cleaning step is a column expression or an aggregate joined back:

* deduplication and "latest version per person" are aggregates keyed by the
  data columns or ``national_id`` (NULL ids form one group, which the partial
  aggregate collapses map-side however large it is);
* medians are exact and distributed (:func:`exact_quantiles`), computed per
  group before any fill and looked up where the rows are;
* whole-job runs checkpoint between imputation steps to cut the lineage, since
  each step reads its input twice (once for the medians, once for the rows).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.dates import date_from_parts
from ..functions.text import capitalize, digits_only, repair_mojibake, squeeze_spaces, strip
from ..operators.cleaning import drop_missing, impute_group_median, impute_with_fallback, normalize_column_names
from ..operators.current import latest_per_key
from ..operators.profile import duplicate_rows
from ..operators.stats import exact_quantiles
from ..session import new_output_dir, shared_dir
from ..sources.feeds import feed_lines
from ..tables import read_table

DATA_COLUMNS = ("source_file", "name", "surname", "origin_country", "city", "national_id",
                "birth_day", "birth_month", "birth_year", "gender", "monthly_salary", "has_children",
                "no_children", "children", "grade", "job_title", "has_car", "annual_km",
                "litres_per_100km", "city_temperature")
TEXT_COLUMNS = ("name", "surname", "origin_country", "city", "job_title")
NUMERIC_COLUMNS = ("birth_day", "birth_month", "birth_year", "children", "annual_km",
                   "litres_per_100km", "city_temperature")

# Gender spellings (trimmed, lower-cased) and the category each one means.
GENDER_SYNONYMS = {
    "f": "Female", "female": "Female", "woman": "Female",
    "m": "Male", "male": "Male", "man": "Male",
    "non-binary": "Non-binary", "nb": "Non-binary",
}

# Spelled-out monthly salaries and their amounts; the no-data marker.
SALARY_WORDS = {"one thousand five hundred": 1500, "two thousand": 2000, "three thousand": 3000}
NO_DATA = "no data"

# Plausible birth parts: day, month and year bounds.
BIRTH_BOUNDS = {"birth_day": (1, 31), "birth_month": (1, 12), "birth_year": (1955, 2007)}

# Year the ages of the raise policy are measured in.
POLICY_YEAR = 2025


def survey(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "survey_responses")


def _map_lookup(mapping: dict, key: Column) -> Column:
    pairs = [x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), key)


# ---------------------------------------------------------------- dedup

def dedup_rows(df: DataFrame, blocklist: Sequence[str] = ()) -> DataFrame:
    """Repeated submissions removed and each person's latest version kept.

    1. rows equal in every column but ``row_no`` count once (smallest row_no);
    2. blocklisted national ids are dropped;
    3. rows empty apart from ``row_no`` and ``source_file`` are dropped;
    4. one row per national_id, the largest row_no (NULL ids form one group).
    """
    data = [c for c in df.columns if c != "row_no"]
    once = df.groupBy(*data).agg(F.min("row_no").alias("row_no"))
    if blocklist:
        once = once.where(~F.coalesce(F.col("national_id").isin(list(blocklist)), F.lit(False)))
    content = [c for c in data if c != "source_file"]
    once = once.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in content]))
    latest = latest_per_key(once, "national_id", "row_no", data)
    return latest.select("row_no", *data)


def survey_dedup(spark: SparkSession, source: str, blocklist: Sequence[str] = ()) -> DataFrame:
    """Deduplicated survey rows (latest version per person)."""
    return dedup_rows(survey(spark, source), blocklist).select(
        "row_no", "national_id", "name", "surname", "city", "gender", "monthly_salary", "grade", "job_title")


def survey_named_rows(spark: SparkSession, source: str) -> DataFrame:
    """Survey rows that name a person, with headings as in printed reports."""
    return normalize_column_names(drop_missing(survey(spark, source), ["name"]), {"national_id": "National_ID"})


SURVEY_NAMED_ROWS_SQL = "SELECT * FROM survey_responses WHERE name IS NOT NULL"


REVIEWED_COLUMNS = ("national_id", "name", "surname", "city", "grade", "job_title", "monthly_salary")


def survey_duplicate_rows(spark: SparkSession, source: str) -> DataFrame:
    """The repeated survey rows themselves, by whole row and by national id, for review before any is removed."""
    rows = survey(spark, source)
    kinds = {"row": [c for c in rows.columns if c != "row_no"], "national_id": ["national_id"]}
    return reduce(DataFrame.unionByName, [
        duplicate_rows(rows, keys, "row_no").select(F.lit(kind).alias("kind"), "row_no", "first_row_no", "group_size",
                                                    *REVIEWED_COLUMNS) for kind, keys in kinds.items()])


SURVEY_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{kind}' AS kind, row_no, min(row_no) OVER w AS first_row_no, count(*) OVER w AS group_size, "
    f"{', '.join(REVIEWED_COLUMNS)} FROM survey_responses WINDOW w AS (PARTITION BY {', '.join(keys)}) "
    "QUALIFY count(*) OVER w > 1" for kind, keys in (("row", DATA_COLUMNS), ("national_id", ("national_id",))))


def survey_backfill_latest(spark: SparkSession, source: str) -> DataFrame:
    """Each person's latest row with its gaps filled from the row just before it."""
    cols = ["monthly_salary", "gender", "children", "has_car", "city"]
    df = survey(spark, source).select("row_no", "national_id", *cols)
    order = Window.partitionBy("national_id").orderBy(F.desc("row_no"))
    top2 = df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= 2)
    packed = F.struct("row_no", *cols)
    per = top2.groupBy("national_id").agg(F.max(F.when(F.col("_rn") == 1, packed)).alias("_a"),
                                          F.max(F.when(F.col("_rn") == 2, packed)).alias("_b"))
    return per.select(F.col("_a.row_no").alias("row_no"), "national_id",
                      *[F.coalesce(F.col(f"_a.{c}"), F.col(f"_b.{c}")).alias(c) for c in cols])


# ---------------------------------------------------------------- column repairs

def survey_repair_text(spark: SparkSession, source: str) -> DataFrame:
    """Survey text columns with mis-decoded UTF-8 repaired."""
    df = survey(spark, source)
    return df.select("row_no", *[repair_mojibake(F.col(c)).alias(c) for c in TEXT_COLUMNS])


def canonical_gender(gender: Column) -> Column:
    return _map_lookup(GENDER_SYNONYMS, F.lower(strip(gender)))


def survey_gender_canonical(spark: SparkSession, source: str) -> DataFrame:
    """Gender spellings mapped to Female, Male or Non-binary; others kept."""
    df = survey(spark, source)
    mapped = canonical_gender(F.col("gender"))
    return df.select("row_no", F.coalesce(mapped, F.col("gender")).alias("gender"),
                     mapped.isNotNull().alias("is_mapped"))


def clean_salary(text: Column) -> Column:
    """Free-text monthly salary as a whole number (digits only; see module doc)."""
    norm = F.lower(strip(text))
    digits = digits_only(norm)
    return (F.when(norm == NO_DATA, F.lit(None).cast("bigint"))
            .otherwise(F.coalesce(_map_lookup(SALARY_WORDS, norm).cast("bigint"),
                                  F.when(digits != "", digits.try_cast("bigint")))))


def survey_salary_clean(spark: SparkSession, source: str) -> DataFrame:
    """Monthly salary texts turned into whole numbers."""
    return survey(spark, source).select("row_no", clean_salary(F.col("monthly_salary")).alias("salary"))


SURVEY_SALARY_CLEAN_SQL = """
SELECT row_no, CASE
  WHEN lower(trim(monthly_salary)) = 'no data' THEN NULL
  WHEN lower(trim(monthly_salary)) = 'one thousand five hundred' THEN 1500
  WHEN lower(trim(monthly_salary)) = 'two thousand' THEN 2000
  WHEN lower(trim(monthly_salary)) = 'three thousand' THEN 3000
  ELSE TRY_CAST(nullif(regexp_replace(monthly_salary, '[^0-9]', '', 'g'), '') AS BIGINT) END AS salary
FROM survey_responses"""


def reconcile_children(df: DataFrame) -> DataFrame:
    """Fill a missing child count from the flags, then missing flags from the count."""
    no_kids = F.col("no_children") | ~F.col("has_children")
    step1 = df.withColumn("children", F.coalesce(F.col("children"), F.when(no_kids, F.lit(0.0))))
    return step1.withColumns({
        "has_children": F.coalesce(F.col("has_children"), F.col("children") > 0),
        "no_children": F.coalesce(F.col("no_children"), F.col("children") == 0),
    })


def survey_children_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Child counts and flags filled from each other; present values untouched."""
    df = survey(spark, source).select("row_no", "has_children", "no_children", "children")
    return reconcile_children(df)


SURVEY_CHILDREN_RECONCILE_SQL = """
WITH s AS (SELECT row_no, has_children, no_children,
  coalesce(children, CASE WHEN no_children OR NOT has_children THEN 0.0 END) AS children FROM survey_responses)
SELECT row_no, coalesce(has_children, children > 0) AS has_children,
  coalesce(no_children, children = 0) AS no_children, children FROM s"""


def infer_car_flag(df: DataFrame) -> DataFrame:
    """Missing car ownership inferred from mileage and fuel use; non-owners' fuel use set to 0."""
    km, litres = F.col("annual_km"), F.col("litres_per_100km")
    inferred = F.when((km > 0) | (litres > 0), True).when((km == 0) | (litres == 0), False)
    flag = F.coalesce(F.col("has_car"), inferred)
    any_measure = km.isNotNull() | litres.isNotNull()
    return df.withColumn("has_car_filled", flag).withColumn(
        "litres_filled", F.when(~flag & any_measure, F.lit(0.0)).otherwise(litres))


def survey_car_flag_infer(spark: SparkSession, source: str) -> DataFrame:
    """Car ownership inferred and non-owners' consumption set to zero."""
    df = survey(spark, source).select("row_no", "has_car", "annual_km", "litres_per_100km")
    return infer_car_flag(df).select("row_no", "has_car_filled", "annual_km", "litres_filled")


SURVEY_CAR_FLAG_INFER_SQL = """
WITH s AS (SELECT row_no, annual_km, litres_per_100km, coalesce(has_car,
  CASE WHEN annual_km > 0 OR litres_per_100km > 0 THEN true
       WHEN annual_km = 0 OR litres_per_100km = 0 THEN false END) AS f FROM survey_responses)
SELECT row_no, f AS has_car_filled, annual_km,
  CASE WHEN f = false AND (annual_km IS NOT NULL OR litres_per_100km IS NOT NULL) THEN 0.0
       ELSE litres_per_100km END AS litres_filled FROM s"""


# ---------------------------------------------------------------- imputation

def title_key(title: Column) -> Column:
    return F.lower(F.trim(title))


def survey_salary_impute(spark: SparkSession, source: str) -> DataFrame:
    """Missing salaries filled with the median of the same job title and grade."""
    rows = dedup_rows(survey(spark, source)).select(
        "row_no", "grade", title_key(F.col("job_title")).alias("title"),
        clean_salary(F.col("monthly_salary")).alias("salary"))
    filled = impute_group_median(rows, "salary", ["title", "grade"], "salary_filled")
    return filled.select("row_no", "salary", "salary_filled",
                         (F.col("salary").isNull() & F.col("salary_filled").isNotNull()).alias("imputed"))


def impute_km(df: DataFrame) -> DataFrame:
    """Car owners' missing mileage from the city median, else the owners' median.

    Applies to owners who gave their fuel use; both medians are taken first.
    """
    needs = F.coalesce(F.col("has_car") & F.col("litres_per_100km").isNotNull(), F.lit(False))
    return impute_with_fallback(df, "annual_km", ["city"], needs, F.col("has_car"), "km_filled")


def survey_km_impute(spark: SparkSession, source: str) -> DataFrame:
    """Car owners' missing annual mileage imputed."""
    df = survey(spark, source).select("row_no", "city", "has_car", "annual_km", "litres_per_100km")
    return impute_km(df).select("row_no", "annual_km", "km_filled")


SURVEY_KM_IMPUTE_SQL = """
WITH c AS (SELECT city, median(annual_km) AS m FROM survey_responses WHERE city IS NOT NULL GROUP BY city),
g AS (SELECT median(annual_km) AS m FROM survey_responses WHERE has_car)
SELECT s.row_no, s.annual_km, coalesce(s.annual_km,
  CASE WHEN s.has_car AND s.litres_per_100km IS NOT NULL THEN coalesce(c.m, (SELECT m FROM g)) END) AS km_filled
FROM survey_responses s LEFT JOIN c ON c.city = s.city"""


def bound(col: str) -> Column:
    lo, hi = BIRTH_BOUNDS[col]
    return F.when(F.col(col).between(lo, hi), F.col(col))


def build_birth_dates(df: DataFrame) -> DataFrame:
    """Impossible birth parts nulled, missing years imputed by title, dates built."""
    b = df.withColumns({c: bound(c) for c in BIRTH_BOUNDS}).withColumn(
        "_title", title_key(F.col("job_title")))
    filled = impute_group_median(b, "birth_year", ["_title"], "year_filled")
    return (filled.withColumn("birth_date", date_from_parts(F.col("year_filled"), F.col("birth_month"), F.col("birth_day")))
            .drop("_title"))


def survey_birth_dates(spark: SparkSession, source: str) -> DataFrame:
    """Bounded birth parts, imputed years and built birth dates."""
    df = survey(spark, source).select("row_no", "job_title", *BIRTH_BOUNDS)
    return build_birth_dates(df).select("row_no", "birth_day", "birth_month", "year_filled", "birth_date")


SURVEY_BIRTH_DATES_SQL = """
WITH b AS (SELECT row_no, lower(trim(job_title)) AS t,
  CASE WHEN birth_day BETWEEN 1 AND 31 THEN birth_day END AS d,
  CASE WHEN birth_month BETWEEN 1 AND 12 THEN birth_month END AS m,
  CASE WHEN birth_year BETWEEN 1955 AND 2007 THEN birth_year END AS y FROM survey_responses),
md AS (SELECT t, median(y) AS my FROM b WHERE t IS NOT NULL GROUP BY t),
f AS (SELECT b.row_no, b.d, b.m, coalesce(b.y, md.my) AS y FROM b LEFT JOIN md ON md.t = b.t)
SELECT row_no, d AS birth_day, m AS birth_month, y AS year_filled,
  CASE WHEN y = floor(y) AND m = floor(m) AND d = floor(d)
       THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(y AS INTEGER), CAST(m AS INTEGER), CAST(d AS INTEGER)) AS DATE) END
  AS birth_date FROM f"""


# ---------------------------------------------------------------- audits

def survey_range_violations(spark: SparkSession, source: str) -> DataFrame:
    """Impossible and missing birth days, months and years in the raw survey."""
    df = survey(spark, source)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c, (lo, hi) in BIRTH_BOUNDS.items():
        v = F.col(c)
        aggs += [F.count_if(~v.between(lo, hi) | (v != F.floor(v))).alias(f"_o_{c}"),
                 F.count_if(v.isNull()).alias(f"_m_{c}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"_o_{c}").alias("out_of_range"),
                              F.col(f"_m_{c}").alias("missing")) for c in BIRTH_BOUNDS])
    return stats.select(F.inline(rows), F.col("_rows").alias("rows"))


SURVEY_RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, count(*) FILTER (WHERE NOT ({c} BETWEEN {lo} AND {hi}) OR {c} <> floor({c})) AS out_of_range, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing, count(*) AS rows FROM survey_responses"
    for c, (lo, hi) in BIRTH_BOUNDS.items())

# Cross-field rules: name and condition (broken only when every value read is present).
SURVEY_RULES = (
    ("both_child_flags_true", "has_children AND no_children"),
    ("both_child_flags_false", "NOT has_children AND NOT no_children"),
    ("flag_no_but_children", "NOT has_children AND children > 0"),
    ("flag_yes_but_none", "has_children AND children = 0"),
    ("mileage_without_car", "NOT has_car AND annual_km > 0"),
)


def survey_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Rows breaking each cross-field rule on children and car data."""
    df = survey(spark, source)
    stats = df.agg(*[F.count_if(F.coalesce(F.expr(cond), F.lit(False))).alias(f"_r{i}")
                     for i, (_, cond) in enumerate(SURVEY_RULES)])
    rows = F.array(*[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("rows"))
                     for i, (name, _) in enumerate(SURVEY_RULES)])
    return stats.select(F.inline(rows))


SURVEY_RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, count(*) FILTER (WHERE coalesce({cond}, false)) AS rows FROM survey_responses"
    for name, cond in SURVEY_RULES)


def survey_missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count of each combination of missing car-use fields among car owners."""
    df = survey(spark, source).where(F.col("has_car"))
    return (df.groupBy(F.col("annual_km").isNull().alias("km_missing"),
                       F.col("litres_per_100km").isNull().alias("litres_missing"),
                       F.col("city_temperature").isNull().alias("temperature_missing"))
            .agg(F.count(F.lit(1)).alias("rows")))


SURVEY_MISSING_PATTERNS_SQL = """
SELECT annual_km IS NULL AS km_missing, litres_per_100km IS NULL AS litres_missing,
  city_temperature IS NULL AS temperature_missing, count(*) AS rows
FROM survey_responses WHERE has_car GROUP BY 1, 2, 3"""


def column_value_counts(df: DataFrame, columns: Sequence[str], top: int) -> DataFrame:
    """Per column, its top values by count (NULL counts as a value); booleans in full."""
    bools = {f.name for f in df.schema.fields if f.dataType.simpleString() == "boolean"}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                 F.lit(c in bools).alias("is_bool")) for c in columns])))
    counts = long.groupBy("column_name", "value", "is_bool").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    # A boolean column has three values at most. With one limit for all columns, each task
    # passes on its own top values only, and no task sorts all values of a column.
    return (ranked.where((F.col("rank") <= max(top, 3)) & (F.col("is_bool") | (F.col("rank") <= top)))
            .select("column_name", F.col("rank").cast("int").alias("rank"), "value", "rows"))


def survey_column_profile(spark: SparkSession, source: str, top: int = 15) -> DataFrame:
    """Most frequent values of every survey column, missing included."""
    return column_value_counts(survey(spark, source), DATA_COLUMNS, top)


def survey_describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of each numeric column."""
    long = survey(spark, source).unpivot("row_no", list(NUMERIC_COLUMNS), "column_name", "v")
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quarts = exact_quantiles(long, ["column_name"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return (basic.join(quarts, "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max"))


SURVEY_DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM survey_responses" for c in NUMERIC_COLUMNS)

# Salary text patterns sized before cleaning: name and regular expression.
SALARY_PATTERNS = (("letters", "[A-Za-z]"), ("currency", "[€$£]|EUR"), ("dot", r"\."), ("comma", ","))


def salary_pattern_profile(spark: SparkSession, source: str) -> DataFrame:
    """Salary texts containing letters, currency signs, dots or commas."""
    df = survey(spark, source).where(F.col("monthly_salary").isNotNull())
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col("monthly_salary").rlike(p)).alias(f"_p{i}")
                     for i, (_, p) in enumerate(SALARY_PATTERNS)])
    rows = F.array(*[F.struct(F.lit(name).alias("pattern"), F.col(f"_p{i}").alias("matches"))
                     for i, (name, _) in enumerate(SALARY_PATTERNS)])
    return stats.select(F.inline(rows), "_n").select(
        "pattern", "matches", (F.col("_n") - F.col("matches")).alias("non_matches"))


SALARY_PATTERN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS pattern, count(*) FILTER (WHERE regexp_matches(monthly_salary, '{p}')) AS matches, "
    f"count(*) FILTER (WHERE NOT regexp_matches(monthly_salary, '{p}')) AS non_matches "
    f"FROM survey_responses WHERE monthly_salary IS NOT NULL" for name, p in SALARY_PATTERNS)

PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def salary_unparseable_values(spark: SparkSession, source: str) -> DataFrame:
    """Distinct raw salaries that are not plain numbers, with their frequency."""
    df = survey(spark, source)
    bad = F.col("monthly_salary").isNull() | ~F.trim(F.col("monthly_salary")).rlike(PLAIN_NUMBER)
    return (df.where(bad).groupBy(F.col("monthly_salary").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows")))


SALARY_UNPARSEABLE_VALUES_SQL = f"""
SELECT monthly_salary AS value, count(*) AS rows FROM survey_responses
WHERE monthly_salary IS NULL OR NOT regexp_matches(trim(monthly_salary), '{PLAIN_NUMBER}')
GROUP BY 1"""


def city_key_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Cities only in the survey or only in the city cost table."""
    s = (survey(spark, source).select(F.trim("city").alias("city"))
         .where(F.col("city").isNotNull()).distinct())
    c = (read_table(spark, source, "city_costs", ["city"]).select(F.trim("city").alias("city"))
         .where(F.col("city").isNotNull()).distinct())
    return (s.join(c, "city", "left_anti").withColumn("side", F.lit("survey_only"))
            .unionByName(c.join(s, "city", "left_anti").withColumn("side", F.lit("costs_only"))))


CITY_KEY_MISMATCH_SQL = """
WITH s AS (SELECT DISTINCT trim(city) AS city FROM survey_responses WHERE city IS NOT NULL),
c AS (SELECT DISTINCT trim(city) AS city FROM city_costs WHERE city IS NOT NULL)
SELECT city, 'survey_only' AS side FROM s WHERE city NOT IN (SELECT city FROM c)
UNION ALL SELECT city, 'costs_only' FROM c WHERE city NOT IN (SELECT city FROM s)"""


# ---------------------------------------------------------------- salary reports

def employees(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicated rows with cleaned salary and canonical gender."""
    rows = dedup_rows(survey(spark, source))
    mapped = canonical_gender(F.col("gender"))
    return rows.withColumns({"salary": clean_salary(F.col("monthly_salary")),
                             "gender": F.coalesce(mapped, F.col("gender"))})


def _round2(x: Column) -> Column:
    return F.round(x.cast("decimal(38,10)"), 2).cast("double")


def salary_stats_by_grade(spark: SparkSession, source: str) -> DataFrame:
    """Per grade: employees and count, mean, median, minimum and maximum salary."""
    rows = employees(spark, source).where(F.col("grade").isNotNull())
    basic = rows.groupBy("grade").agg(
        F.count("national_id").alias("employees"), F.count("salary").alias("salaries"),
        _round2(F.try_divide(F.sum("salary").cast("decimal(30,0)"), F.count("salary"))).alias("mean_salary"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    med = exact_quantiles(rows, ["grade"], "salary", [0.5], ["_median"])
    return (basic.join(med, "grade", "left")
            .select("grade", "employees", "salaries", "mean_salary",
                    _round2(F.col("_median")).alias("median_salary"), "min_salary", "max_salary"))


def salary_cells(spark: SparkSession, source: str) -> DataFrame:
    """Salary sums and counts by gender and country with 'All' margins (a cube)."""
    rows = employees(spark, source).where(
        F.col("gender").isNotNull() & F.col("origin_country").isNotNull() & F.col("salary").isNotNull())
    cube = rows.cube("gender", "origin_country").agg(
        F.grouping("gender").alias("_gg"), F.grouping("origin_country").alias("_gc"),
        F.count(F.lit(1)).alias("rows"), F.sum("salary").cast("decimal(30,0)").alias("_sum"))
    return cube.select(F.when(F.col("_gg") == 1, F.lit("All")).otherwise(F.col("gender")).alias("gender"),
                       F.when(F.col("_gc") == 1, F.lit("All")).otherwise(F.col("origin_country")).alias("country"),
                       "rows", "_sum", ((F.col("_gg") == 1) & (F.col("_gc") == 1)).alias("_grand"))


def salary_pivot_gender_country(spark: SparkSession, source: str) -> DataFrame:
    """Mean salary by gender and country with row, column and grand margins."""
    cells = salary_cells(spark, source)
    return cells.select("gender", "country", "rows",
                        _round2(F.col("_sum") / F.col("rows")).alias("mean_salary"))


def salary_index_to_mean(spark: SparkSession, source: str) -> DataFrame:
    """The gender-by-country salary pivot as % of the overall mean salary."""
    cells = salary_cells(spark, source)
    grand = cells.where("_grand").select(F.struct("_sum", "rows").alias("g")).scalar()
    index = (F.col("_sum") * grand.getField("rows") * 100) / (F.col("rows") * grand.getField("_sum"))
    return cells.select("gender", "country", _round2(index).alias("index_pct"))


def gender_share_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Gender distribution within each origin country, in percent."""
    rows = employees(spark, source).where(F.col("gender").isNotNull() & F.col("origin_country").isNotNull())
    counts = rows.groupBy(F.col("origin_country").alias("country"), "gender").agg(F.count(F.lit(1)).alias("rows"))
    genders = counts.agg(F.array_sort(F.collect_set("gender"))).scalar()
    grid = counts.select("country").distinct().select("country", F.explode(genders).alias("gender"))
    full = grid.join(counts, ["country", "gender"], "left").withColumn(
        "rows", F.coalesce("rows", F.lit(0).cast("bigint")))
    total = F.sum("rows").over(Window.partitionBy("country"))
    return full.withColumn("share_pct", F.col("rows") * 100.0 / total)


def survey_melt(spark: SparkSession, source: str) -> DataFrame:
    """Survey rows in long form: one row per row number and column, NULLs kept."""
    df = survey(spark, source)
    as_text = df.select("row_no", *[F.col(c).cast("string").alias(c) for c in DATA_COLUMNS])
    return as_text.unpivot("row_no", list(DATA_COLUMNS), "variable", "value")


# ---------------------------------------------------------------- raise policy

def policy_table(lines: DataFrame) -> DataFrame:
    """A JSON object of sections of numbers as a long (section, key, value) table."""
    doc = F.from_json(F.col("line"), "map<string,map<string,string>>")
    sections = lines.select(F.explode(doc).alias("section", "entries"))
    return sections.select("section", F.explode("entries").alias("key", "raw")).select(
        "section", "key", F.col("raw").try_cast("double").alias("value"))


def raise_policy_table(spark: SparkSession, source: str) -> DataFrame:
    """The raise policy document as a (section, key, value) table."""
    return policy_table(feed_lines(spark, source, "raise_policy"))


def _policy_pct(policy: DataFrame, section: str, key: Column, name: str, df: DataFrame) -> DataFrame:
    part = policy.where(F.col("section") == section).select(F.col("key").alias(f"_k_{name}"), F.col("value").alias(name))
    return df.join(part, key == F.col(f"_k_{name}"), "left").drop(f"_k_{name}")


def cost_band(index: Column) -> Column:
    return (F.when((index >= 60) & (index < 70), "60-70").when((index >= 70) & (index < 80), "70-80")
            .when(index >= 80, "80+"))


def age_band(age: Column) -> Column:
    return (F.when(age.between(18, 29), "18-29").when(age.between(30, 44), "30-44")
            .when(age.between(45, 59), "45-59").when(age >= 60, "60+"))


def apply_raise_policy(people: DataFrame, cities: DataFrame, policy: DataFrame) -> DataFrame:
    """Grade, children, age-band and cost-of-living raise percentages, capped total,
    salary floor and new salary. Unknown components count as 0."""
    costs = cities.select(F.trim("city").alias("_city"), F.trim("country").alias("_country"),
                          "cost_index").dropDuplicates(["_city", "_country"])
    df = (people.withColumn("age", F.lit(POLICY_YEAR) - F.col("birth_year"))
          .join(costs, (F.trim(F.col("city")) == F.col("_city"))
                & (F.trim(F.col("origin_country")) == F.col("_country")), "left")
          .drop("_city", "_country"))
    kids_key = F.when(F.col("children") > 0, "with_children").otherwise("without_children")
    df = _policy_pct(policy, "grade", F.col("grade"), "grade_pct", df)
    df = _policy_pct(policy, "children", kids_key, "children_pct", df)
    df = _policy_pct(policy, "age_band", age_band(F.col("age")), "age_pct", df)
    df = _policy_pct(policy, "cost_of_living", cost_band(F.col("cost_index")), "cost_pct", df)
    rules = policy.where(F.col("section") == "rules")
    cap = rules.where(F.col("key") == "cap").select("value").scalar()
    floor = rules.where(F.col("key") == "floor").select("value").scalar()
    parts = ["grade_pct", "children_pct", "age_pct", "cost_pct"]
    raw = reduce(lambda a, b: a + b, [F.coalesce(F.col(p), F.lit(0.0)) for p in parts])
    capped = F.when(raw > cap, cap).otherwise(raw)
    total = F.when((capped > 0) & (F.col("salary") <= floor), F.lit(0.0)).otherwise(capped)
    complete = (F.col("grade_pct").isNotNull() & age_band(F.col("age")).isNotNull()
                & cost_band(F.col("cost_index")).isNotNull() & F.col("salary").isNotNull())
    return (df.withColumn("is_complete", complete)
            .withColumn("total_pct", total)
            .withColumns({p: F.coalesce(F.col(p), F.lit(0.0)) for p in parts})
            .withColumn("new_salary", F.col("salary") * (F.lit(100.0) + F.col("total_pct")) / 100.0))


def employee_raise_rows(spark: SparkSession, source: str) -> DataFrame:
    people = employees(spark, source)
    cities = read_table(spark, source, "city_costs", ["city", "country", "cost_index"])
    return apply_raise_policy(people, cities, raise_policy_table(spark, source))


def employee_raises(spark: SparkSession, source: str) -> DataFrame:
    """Raise percentages, capped total and new salary per employee."""
    return employee_raise_rows(spark, source).select(
        "row_no", "salary", "grade_pct", "children_pct", "age_pct", "cost_pct", "total_pct",
        "new_salary", "is_complete")


def employee_features(spark: SparkSession, source: str) -> DataFrame:
    """Household, cost-of-living and age measures, raise amounts and life stage."""
    df = employee_raise_rows(spark, source)
    salary = F.col("salary").cast("decimal(20,2)")
    children, age = F.col("children"), F.col("age")
    stage = (F.when(children == 0, "no children").when((children > 0) & (age < 45), "parent under 45")
             .when((children > 0) & (age >= 45), "parent 45 or over").otherwise("undefined"))
    return df.select(
        "row_no",
        _round2(F.try_divide(salary, (children + 1).cast("decimal(20,4)"))).alias("salary_per_member"),
        _round2(F.try_divide(salary, F.col("cost_index").cast("decimal(20,4)"))).alias("salary_per_cost"),
        _round2((children * age).cast("decimal(30,4)")).alias("children_x_age"),
        (F.col("new_salary") - F.col("salary")).alias("raise_abs"),
        F.col("total_pct").alias("raise_pct"), stage.alias("life_stage"))


def survey_export_by_grade(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write the raise table as one CSV folder per grade in a single pass.

    The folder is the grade without white space ('unknown' for a missing or
    blank grade); the grade itself stays in the data.
    """
    df = employee_raise_rows(spark, source)
    folder = squeeze_spaces(F.col("grade"))
    rows = df.select("row_no", "grade", "salary", "new_salary",
                     F.when(F.coalesce(folder, F.lit("")) == "", F.lit("unknown")).otherwise(folder).alias("folder"))
    target = output or new_output_dir(spark, "survey_export_by_grade")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("folder").option("header", True).csv(target)
    back = (spark.read.option("header", True)
            .schema("row_no bigint, grade string, salary bigint, new_salary double, folder string").csv(target))
    return back.select("row_no", "grade", "folder", "salary", "new_salary")


# ---------------------------------------------------------------- whole job

def clean_survey(df: DataFrame, blocklist: Sequence[str] = (), checkpoint: bool = True) -> DataFrame:
    """The survey cleaning job, in order: dedup, repair text, normalise gender,
    salary and titles, reconcile children, impute salary, car use, mileage,
    temperature and children, then build birth dates."""
    shared_dir(df.sparkSession)

    def cut(frame: DataFrame) -> DataFrame:
        return frame.checkpoint() if checkpoint else frame

    rows = dedup_rows(df, blocklist)
    rows = rows.withColumns({c: repair_mojibake(F.col(c)) for c in TEXT_COLUMNS})
    mapped = canonical_gender(F.col("gender"))
    rows = rows.withColumns({
        "gender": F.coalesce(mapped, F.col("gender")),
        "salary": clean_salary(F.col("monthly_salary")),
        "job_title": capitalize(strip(F.col("job_title"))),
    })
    rows = cut(reconcile_children(rows))
    rows = rows.withColumn("_title", title_key(F.col("job_title")))
    rows = cut(impute_group_median(rows, "salary", ["_title", "grade"], "salary_filled"))
    rows = infer_car_flag(rows).withColumns({"has_car": F.col("has_car_filled"),
                                             "litres_per_100km": F.col("litres_filled")}) \
        .drop("has_car_filled", "litres_filled")
    rows = cut(impute_km(rows).withColumn("annual_km", F.col("km_filled")).drop("km_filled"))
    rows = impute_group_median(rows, "city_temperature", ["city"])
    rows = cut(impute_group_median(rows, "children", ["_title"]))
    return build_birth_dates(rows).drop("_title")


def survey_cleaning(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Run the whole survey cleaning job and write the cleaned employee table."""
    cleaned = clean_survey(survey(spark, source))
    target = output or new_output_dir(spark, "survey_cleaning")
    cleaned.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- SQL twins

_CONTENT = [c for c in DATA_COLUMNS if c != "source_file"]

# Deduplicated survey rows: repeats once, empty rows dropped, latest per national_id.
DEDUP_CTE = ("WITH once AS (SELECT min(row_no) AS row_no, " + ", ".join(DATA_COLUMNS)
             + " FROM survey_responses GROUP BY " + ", ".join(DATA_COLUMNS) + "),\n"
             "kept AS (SELECT * FROM once WHERE NOT (" + " AND ".join(f"{c} IS NULL" for c in _CONTENT) + ")),\n"
             "dedup AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY national_id ORDER BY row_no DESC) = 1)")

GENDER_SQL = ("CASE WHEN lower(trim(gender)) IN ('f', 'female', 'woman') THEN 'Female' "
              "WHEN lower(trim(gender)) IN ('m', 'male', 'man') THEN 'Male' "
              "WHEN lower(trim(gender)) IN ('non-binary', 'nb') THEN 'Non-binary' ELSE gender END")
SALARY_SQL = ("CASE WHEN lower(trim(monthly_salary)) = 'no data' THEN NULL "
              "WHEN lower(trim(monthly_salary)) = 'one thousand five hundred' THEN 1500 "
              "WHEN lower(trim(monthly_salary)) = 'two thousand' THEN 2000 "
              "WHEN lower(trim(monthly_salary)) = 'three thousand' THEN 3000 "
              "ELSE TRY_CAST(nullif(regexp_replace(monthly_salary, '[^0-9]', '', 'g'), '') AS BIGINT) END")

SURVEY_DEDUP_SQL = DEDUP_CTE + """
SELECT row_no, national_id, name, surname, city, gender, monthly_salary, grade, job_title FROM dedup"""

SURVEY_BACKFILL_LATEST_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY national_id ORDER BY row_no DESC) AS rn FROM survey_responses),
a AS (SELECT * FROM r WHERE rn = 1), b AS (SELECT * FROM r WHERE rn = 2)
SELECT a.row_no, a.national_id, coalesce(a.monthly_salary, b.monthly_salary) AS monthly_salary,
  coalesce(a.gender, b.gender) AS gender, coalesce(a.children, b.children) AS children,
  coalesce(a.has_car, b.has_car) AS has_car, coalesce(a.city, b.city) AS city
FROM a LEFT JOIN b ON a.national_id IS NOT DISTINCT FROM b.national_id"""

SURVEY_GENDER_CANONICAL_SQL = f"""
SELECT row_no, {GENDER_SQL} AS gender,
  coalesce(lower(trim(gender)) IN ('f', 'female', 'woman', 'm', 'male', 'man', 'non-binary', 'nb'), false) AS is_mapped
FROM survey_responses"""

SURVEY_SALARY_IMPUTE_SQL = DEDUP_CTE + f""",
s AS (SELECT row_no, grade, lower(trim(job_title)) AS title, {SALARY_SQL} AS salary FROM dedup),
m AS (SELECT title, grade, median(salary) AS med FROM s WHERE title IS NOT NULL AND grade IS NOT NULL GROUP BY 1, 2)
SELECT s.row_no, s.salary, coalesce(CAST(s.salary AS DOUBLE), m.med) AS salary_filled,
  s.salary IS NULL AND m.med IS NOT NULL AS imputed
FROM s LEFT JOIN m ON m.title = s.title AND m.grade = s.grade"""

_EMPLOYEES = DEDUP_CTE + f""",
e AS (SELECT *, {SALARY_SQL} AS salary, {GENDER_SQL} AS g FROM dedup)"""

SALARY_STATS_BY_GRADE_SQL = _EMPLOYEES + """
SELECT grade, count(national_id) AS employees, count(salary) AS salaries,
  round(CAST(sum(salary) AS DECIMAL(38, 10)) / count(salary), 2)::DOUBLE AS mean_salary,
  round(CAST(median(salary) AS DECIMAL(38, 10)), 2)::DOUBLE AS median_salary,
  min(salary) AS min_salary, max(salary) AS max_salary
FROM e WHERE grade IS NOT NULL GROUP BY grade"""

_CELLS = _EMPLOYEES + """,
k AS (SELECT g, origin_country, salary FROM e WHERE g IS NOT NULL AND origin_country IS NOT NULL AND salary IS NOT NULL),
c AS (SELECT coalesce(g, 'All') AS gender, coalesce(origin_country, 'All') AS country, count(*) AS rows,
             sum(salary) AS s FROM k GROUP BY CUBE (g, origin_country))"""

SALARY_PIVOT_GENDER_COUNTRY_SQL = _CELLS + """
SELECT gender, country, rows, round(CAST(s AS DECIMAL(38, 10)) / rows, 2)::DOUBLE AS mean_salary FROM c"""

SALARY_INDEX_TO_MEAN_SQL = _CELLS + """,
t AS (SELECT rows AS n, s AS total FROM c WHERE gender = 'All' AND country = 'All')
SELECT gender, country,
  round(CAST(s AS DECIMAL(38, 10)) * (SELECT n FROM t) * 100 / (rows * (SELECT total FROM t)), 2)::DOUBLE AS index_pct
FROM c"""

GENDER_SHARE_BY_COUNTRY_SQL = _EMPLOYEES + """,
k AS (SELECT origin_country AS country, g AS gender FROM e WHERE g IS NOT NULL AND origin_country IS NOT NULL),
grid AS (SELECT c.country, g.gender FROM (SELECT DISTINCT country FROM k) c, (SELECT DISTINCT gender FROM k) g),
n AS (SELECT grid.country, grid.gender, count(k.gender) AS rows FROM grid LEFT JOIN k USING (country, gender) GROUP BY 1, 2)
SELECT country, gender, rows, rows * 100.0 / sum(rows) OVER (PARTITION BY country) AS share_pct FROM n"""

RAISE_POLICY_TABLE_SQL = """
WITH j AS (SELECT line::JSON AS doc FROM text_feeds WHERE feed = 'raise_policy'),
s AS (SELECT unnest(json_keys(doc)) AS section, doc FROM j),
k AS (SELECT section, unnest(json_keys(doc, '$.' || section)) AS key, doc FROM s)
SELECT section, key, TRY_CAST(json_extract_string(doc, '$."' || section || '"."' || key || '"') AS DOUBLE) AS value FROM k"""

_RAISES = _EMPLOYEES + """,
p AS (""" + RAISE_POLICY_TABLE_SQL.strip().replace("WITH j AS", "WITH j0 AS").replace("FROM j)", "FROM j0)") + """),
x AS (SELECT e.*, 2025 - e.birth_year AS age, cc.cost_index FROM e
      LEFT JOIN (SELECT DISTINCT trim(city) AS city, trim(country) AS country, cost_index FROM city_costs) cc
      ON cc.city = trim(e.city) AND cc.country = trim(e.origin_country)),
y AS (SELECT x.*,
  CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
       WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age >= 60 THEN '60+' END AS age_band,
  CASE WHEN cost_index >= 60 AND cost_index < 70 THEN '60-70' WHEN cost_index >= 70 AND cost_index < 80 THEN '70-80'
       WHEN cost_index >= 80 THEN '80+' END AS cost_band FROM x),
z AS (SELECT y.*,
  (SELECT value FROM p WHERE section = 'grade' AND key = y.grade) AS gp,
  (SELECT value FROM p WHERE section = 'children' AND key = CASE WHEN y.children > 0 THEN 'with_children' ELSE 'without_children' END) AS cp,
  (SELECT value FROM p WHERE section = 'age_band' AND key = y.age_band) AS ap,
  (SELECT value FROM p WHERE section = 'cost_of_living' AND key = y.cost_band) AS lp FROM y),
w AS (SELECT z.*, coalesce(gp, 0) + coalesce(cp, 0) + coalesce(ap, 0) + coalesce(lp, 0) AS raw_pct FROM z),
v AS (SELECT w.*, CASE WHEN raw_pct > (SELECT value FROM p WHERE section = 'rules' AND key = 'cap')
                       THEN (SELECT value FROM p WHERE section = 'rules' AND key = 'cap') ELSE raw_pct END AS capped FROM w),
r AS (SELECT v.*, CASE WHEN capped > 0 AND salary <= (SELECT value FROM p WHERE section = 'rules' AND key = 'floor')
                       THEN 0.0 ELSE capped END AS total_pct FROM v)"""

EMPLOYEE_RAISES_SQL = _RAISES + """
SELECT row_no, salary, coalesce(gp, 0.0) AS grade_pct, coalesce(cp, 0.0) AS children_pct, coalesce(ap, 0.0) AS age_pct,
  coalesce(lp, 0.0) AS cost_pct, total_pct, salary * (100.0 + total_pct) / 100.0 AS new_salary,
  gp IS NOT NULL AND age_band IS NOT NULL AND cost_band IS NOT NULL AND salary IS NOT NULL AS is_complete
FROM r"""

EMPLOYEE_FEATURES_SQL = _RAISES + """
SELECT row_no,
  round(CAST(salary AS DECIMAL(38, 10)) / CAST(children + 1 AS DECIMAL(20, 4)), 2)::DOUBLE AS salary_per_member,
  round(CAST(salary AS DECIMAL(38, 10)) / CAST(cost_index AS DECIMAL(20, 4)), 2)::DOUBLE AS salary_per_cost,
  round(CAST(children * age AS DECIMAL(30, 4)), 2)::DOUBLE AS children_x_age,
  salary * (100.0 + total_pct) / 100.0 - salary AS raise_abs, total_pct AS raise_pct,
  CASE WHEN children = 0 THEN 'no children' WHEN children > 0 AND age < 45 THEN 'parent under 45'
       WHEN children > 0 AND age >= 45 THEN 'parent 45 or over' ELSE 'undefined' END AS life_stage
FROM r"""

_BOOLEAN_COLUMNS = ("has_children", "no_children", "has_car")

SURVEY_COLUMN_PROFILE_SQL = "WITH long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {str(c in _BOOLEAN_COLUMNS).lower()} AS is_bool "
    f"FROM survey_responses" for c in DATA_COLUMNS) + """),
c AS (SELECT column_name, value, is_bool, count(*) AS rows FROM long GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value ASC NULLS LAST) AS INTEGER) AS rank
      FROM c)
SELECT column_name, rank, value, rows FROM r WHERE is_bool OR rank <= 15"""

SURVEY_MELT_SQL = "\nUNION ALL\n".join(
    f"SELECT row_no, '{c}' AS variable, CAST({c} AS VARCHAR) AS value FROM survey_responses" for c in DATA_COLUMNS)

SURVEY_EXPORT_BY_GRADE_SQL = _RAISES + """
SELECT row_no, grade,
  CASE WHEN coalesce(regexp_replace(grade, '\\s+', '', 'g'), '') = '' THEN 'unknown'
       ELSE regexp_replace(grade, '\\s+', '', 'g') END AS folder,
  salary, salary * (100.0 + total_pct) / 100.0 AS new_salary
FROM r"""
