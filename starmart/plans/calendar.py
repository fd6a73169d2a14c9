"""The daily calendar dimension."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    dayofmonth,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.functions.dates import is_weekend, month_name, semester, weekday_name
from starmart.operators.reshape import union_by_name
from starmart.schema import CALENDAR


def build_calendar(
    spark: SparkSession,
    date_range: DateRange = DEFAULT_CALENDAR,
    facts: Iterable[DataFrame] = (),
) -> DataFrame:
    """Build one row per date in `date_range`, plus any other dates referenced by `facts`."""
    date_key = col("sk_data")
    spine = spark.range(date_range.days, numPartitions=1)
    dates = spine.select(
        date_add(lit(date_range.start), col("id").cast("int")).alias("sk_data")
    )
    # Partition pruning and Parquet statistics let this filter skip almost all fact data.
    out_of_range_dfs = [
        fact.select(date_key).filter(
            ~date_key.between(date_range.start, date_range.end)
        )
        for fact in facts
    ]
    if out_of_range_dfs:
        dates = dates.union(union_by_name(out_of_range_dfs).distinct())
    attributes = {
        "sk_data": date_key,
        "ano": year(date_key),
        "semestre": semester(date_key),
        "trimestre": quarter(date_key),
        "mes": month(date_key),
        "nome_mes": month_name(month(date_key)),
        "semana_ano": weekofyear(date_key),
        "dia": dayofmonth(date_key),
        "dia_semana": weekday_name(date_key),
        "is_fim_semana": is_weekend(date_key),
    }
    return dates.select(
        [attributes[f.name].cast(f.type).alias(f.name) for f in CALENDAR.fields]
    )
