"""The sales dashboard job: five datasets for one year range from one scan.

Current sales in the range are computed once and persisted; the KPI row, the
monthly trend, the seller-country Pareto table and the top products all read
that persisted table. Recency follows the dashboard's own rule and looks at
every current payment, whatever its year or declined value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import current_sales
from ..session import new_output_dir
from .customers import customer_recency
from .geography import pareto_of, seller_countries
from .products import catalogue, explode_basket, top_turnover_of
from .sales import kpis_of


def dashboard_sales(spark: SparkSession, source: str, year_min: int, year_max: int) -> DataFrame:
    """Current sales in the year range, the table the dashboard datasets share."""
    return (current_sales(spark, source, ["business_id", "user_id", "timestamp", "amount", "product_ids"])
            .where(F.year("timestamp").between(year_min, year_max)))


def dashboard_tables(spark: SparkSession, source: str, year_min: int = 2015, year_max: int = 2024,
                     sales: DataFrame | None = None) -> dict[str, DataFrame]:
    """The dashboard's datasets: kpis, monthly, pareto, top_products, recency."""
    sales = sales if sales is not None else dashboard_sales(spark, source, year_min, year_max)
    lines = (explode_basket(sales.where(F.col("product_ids").isNotNull()))
             .where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    return {
        "kpis": kpis_of(sales),
        "monthly": sales.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"))
                        .agg(F.count(F.lit(1)).alias("transactions")),
        "pareto": pareto_of(sales.select("business_id", "amount"), seller_countries(spark, source)),
        "top_products": top_turnover_of(lines, catalogue(spark, source, "product_name", "category", "price")),
        "recency": customer_recency(spark, source, accepted_only=False),
    }


def sales_dashboard(spark: SparkSession, source: str, year_min: int = 2015, year_max: int = 2024,
                    output: str | None = None) -> DataFrame:
    """Write the dashboard datasets for a year range; one row per dataset."""
    root = output or new_output_dir(spark, "sales_dashboard")
    parts = []
    sales = dashboard_sales(spark, source, year_min, year_max).persist()
    for name, df in dashboard_tables(spark, source, year_min, year_max, sales).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        parts.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(f"{root}/{name}").alias("path"), "rows"))
    sales.unpersist()
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
