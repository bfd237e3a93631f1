"""ledgerlake: commerce and workforce analytics on Spark DataFrames.

Layered loading of a card-payments star schema, sales and customer analytics,
nested-document and stored-API-response queries, survey cleaning and
imputation, and rule-based scoring, all written as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
