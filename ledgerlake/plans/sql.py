"""Shared fragments of the SQL twins kept beside the queries.

Each query module carries a SQL twin of some of its queries, written for an
embedded analytical database over the same tables registered as views under
their table names. The twins state what a query returns in plain SQL and are
used by the test suite to check the Spark jobs. These fragments are the parts
many twins share.
"""

# Current payments: per id the row with the latest ingested_at.
CURRENT = """WITH cur AS (
  SELECT * FROM payments
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at DESC) = 1)"""

# Sales: current payments with declined = 0, with the UTC calendar day.
SALES = CURRENT + """,
sales AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS day
  FROM cur WHERE declined = 0)"""


def half_up_mean(col: str) -> str:
    """Mean of a 2-decimal money column rounded half up, via integer cents."""
    return (f"((2 * CAST(round(sum({col}) * 100) AS HUGEINT) + count({col}))"
            f" // (2 * count({col}))) / 100.0")


def half_up(expr: str, digits: int = 2) -> str:
    """Half-up rounding of an exact (decimal) non-negative expression."""
    scale = 10 ** digits
    return f"floor(({expr}) * {scale} + 0.5) / {float(scale)}"


# Basket lines of current payments: one row per token position.
BASKET_LINES = CURRENT + """,
lines AS (
  SELECT c.id AS transaction_id, c.declined, c.user_id, c.amount, c."timestamp",
         t.pos AS position, TRY_CAST(t.tok AS BIGINT) AS product_id
  FROM cur c,
       LATERAL (SELECT unnest(regexp_split_to_array(c.product_ids, '\\s*,\\s*')) AS tok,
                       generate_subscripts(regexp_split_to_array(c.product_ids, '\\s*,\\s*'), 1) AS pos) t
  WHERE c.product_ids IS NOT NULL)"""
