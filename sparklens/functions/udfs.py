"""The one scalar function that is offered to SQL text by name.

It is a SQL function, so the planner puts its body in place of each call.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# The year is four ASCII digits in the parenthesised group that ends the title.
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def register_title_year(spark: SparkSession, name: str = "title_year") -> str:
    """Register the title-year function for SQL under ``name`` and return the name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(title STRING) RETURNS INT "
        f"RETURN CAST(nullif(regexp_extract(trim(title), r'{TITLE_YEAR_PATTERN}', 1), '') AS INT)"
    )
    return name
