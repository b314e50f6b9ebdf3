"""The service's formulas as SQL functions, for any query of a session.

Their bodies are SQL, which Spark puts in place of each call, so calling them costs no more than
writing the formulas out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from capsheet.functions.money import money_value_sql
from capsheet.functions.seasons import season_to_year_sql
from capsheet.plans.contracts import adjusted_salary_sql, contract_rating_sql, overpay_index_sql, salary_per_win_share_sql

# By name: parameters, result and body.
FUNCTIONS = {
    "money_value": ("amount STRING", "DOUBLE", money_value_sql("amount")),
    "season_year": ("label STRING", "INT", season_to_year_sql("label")),
    "salary_per_win_share": ("salary DOUBLE, win_shares DOUBLE", "DOUBLE", salary_per_win_share_sql("salary", "win_shares")),
    "overpay_index": ("cost DOUBLE, price DOUBLE", "DOUBLE", overpay_index_sql("cost", "price")),
    "contract_rating": ("overpay DOUBLE", "DOUBLE", contract_rating_sql("overpay")),
    "adjusted_salary": ("salary DOUBLE, overpay DOUBLE", "DOUBLE", adjusted_salary_sql("salary", "overpay")),
}


def register_functions(spark: SparkSession) -> None:
    """Make the formulas callable from every SQL text and expression of the session."""
    for name, (parameters, result, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {result} RETURN {body}")
