"""Performance tuning helpers. None of them changes query results or triggers a Spark job.

They rely on Spark's optimizer and codegen internals. After a Spark upgrade, run
`tests/test_query_plans.py` to check that they are still effective.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import least, spark_partition_id


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`, used to choose a join strategy."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def isolate_codegen(expr: Column) -> Column:
    """Return an equivalent expression that Spark compiles into a separate generated method.

    Whole-stage codegen emits one method per stage, but subexpression elimination extracts any long
    expression that occurs twice. The JIT compiler optimises small methods sooner and better than
    large ones, and skips methods over 8,000 bytes entirely.
    """
    return least(expr, expr)


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive derived columns.

    Spark pushes a filter below the expressions it references, then evaluates them once per
    reference. A column that depends on the partition id blocks this pushdown.
    """
    non_pushable_condition = condition & (spark_partition_id() >= 0)
    return (
        rows.withColumn("_kept", non_pushable_condition).filter("_kept").drop("_kept")
    )
