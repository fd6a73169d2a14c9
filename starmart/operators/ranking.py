"""Ranking operators that avoid sorting an entire table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, max_by, rank, struct

RANK_COL = "rank_no"


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top n rows, ranked from 1 in `rank_no`. Each task emits only its local top n."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn(RANK_COL, F.row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top n rows of each group, ranked from 1 in `rank_no`.

    Spark also applies the `row_number` limit before the shuffle, so a skewed group shuffles at
    most n rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(RANK_COL, row_number).filter(col(RANK_COL) <= n)


def top_and_bottom_n(
    df: DataFrame,
    score_col: str,
    key: str,
    n: int,
    top_rank_col: str,
    bottom_rank_col: str,
) -> DataFrame:
    """Return the top n and bottom n rows, each once, with their ranks in both directions.

    Scores must not be null. Ties are broken by ascending `key` in both directions. The reverse rank
    is derived from the total row count and the number of rows with the same score, so the
    remaining rows are counted but never sorted.
    """
    tie_counts = df.groupBy(score_col).agg(count("*").alias("_ties"))
    total_rows = tie_counts.agg(F.sum("_ties")).scalar()

    def rank_first_n(
        sort_order: Column, rank_col: str, reverse_rank_col: str
    ) -> DataFrame:
        rows_before = rank().over(Window.orderBy(sort_order)) - 1
        ranked_df = top_n(df, [sort_order, key], n).withColumn("_ahead", rows_before)
        rows_after = total_rows - col("_ahead") - col("_ties")
        rank_within_ties = col(RANK_COL) - col("_ahead")
        return ranked_df.join(tie_counts, score_col).select(
            *df.columns,
            col(RANK_COL).cast("long").alias(rank_col),
            (rows_after + rank_within_ties).alias(reverse_rank_col)
        )

    top_df = rank_first_n(desc(score_col), top_rank_col, bottom_rank_col)
    bottom_df = rank_first_n(asc(score_col), bottom_rank_col, top_rank_col)
    return top_df.unionByName(bottom_df.filter(col(top_rank_col) > n))


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Keep the row with the highest `order_col` for each key, then drop that column.

    Using an aggregation reduces hot keys before the shuffle and also works on streaming DataFrames.
    """
    value_cols = [column for column in df.columns if column not in (*keys, order_col)]
    if not value_cols:
        return df.select(*keys).distinct()
    last_row = max_by(struct(*value_cols), order_col)
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")
