"""Add grand and group totals as columns, without shuffling the detail rows into a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def with_grand_total(df: DataFrame, amount_col: str, output_col: str) -> DataFrame:
    """Add a column that holds the sum of `amount_col` over all rows."""
    return df.withColumn(output_col, df.agg(F.sum(amount_col)).scalar())


def with_group_total(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add a column that holds the sum of `amount_col` per group, including groups with null keys.

    A window would shuffle each entire group to one task. Instead, groups are aggregated in parallel
    and their totals are joined back.
    """
    aliases = {column: f"_total_of_{column}" for column in group_cols}
    totals = (
        df.groupBy(*group_cols)
        .agg(F.sum(amount_col).alias(output_col))
        .withColumnsRenamed(aliases)
    )
    join_conditions = [
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    ]
    return df.join(totals, join_conditions).drop(*aliases.values())
