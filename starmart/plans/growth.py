"""Membership growth reports: monthly changes, largest losses and linear trends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    collect_set,
    count,
    get,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from starmart.functions.dates import month_index
from starmart.operators.ranking import RANK_COL, top_n_per_group
from starmart.plans.market import aggregate_members_by_insurer
from starmart.session import materialize
from starmart.star import Star

MIN_TREND_MONTHS = 3

_EPSILON = 1e-9


def member_change(star: Star) -> DataFrame:
    """Compare each insurer's members in every loaded month with the previous loaded month.

    A month in which an insurer has no rows counts as 0, so market entries and exits are captured.
    """
    columns = [
        "registro_ans",
        "sk_data",
        "total_vidas",
        "previous_vidas",
        "change_vidas",
    ]
    return _compute_monthly_changes(star).select(columns)


def largest_member_losses(star: Star, n: int = 10) -> DataFrame:
    """Return the n insurers that lost the most members in each month."""
    losses_df = _compute_monthly_changes(star).filter(col("change_vidas") < 0)
    ranked_df = top_n_per_group(
        losses_df, ["sk_data"], ["change_vidas", "registro_ans"], n
    )
    insurer_names_df = star.insurers_with("nome_operadora").drop("sk_operadora")
    return ranked_df.join(insurer_names_df, "registro_ans").select(
        "sk_data",
        RANK_COL,
        "registro_ans",
        "nome_operadora",
        "total_vidas",
        "change_vidas",
    )


def member_trend_forecast(star: Star, min_months: int = MIN_TREND_MONTHS) -> DataFrame:
    """Fit a least-squares trend per insurer and state, and forecast the next month's members.

    Months without rows are treated as missing, not zero. The normal equations are solved on exact
    sums, so a constant series has a slope of exactly 0 regardless of summation order.
    """
    month = trunc("sk_data", "month").alias("month")
    monthly_df = aggregate_members_by_insurer(
        star.members, star.insurers_with(), "uf", month
    )
    regression_sums_df = materialize(
        _compute_regression_sums(monthly_df), "trend-moments"
    )
    next_month = regression_sums_df.agg(add_months(F.max("last_month"), 1)).scalar()

    n = col("months")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    slope_denom = n * col("sum_xx") - sum_x * sum_x
    slope_numer = n * col("sum_xy") - sum_x * sum_y
    # The line passes through the mean point; this is the forecast's offset from mean x, times n.
    scaled_offset = n * month_index(col("forecast_month")) - sum_x
    return (
        regression_sums_df.filter(n >= min_months)
        .withColumn("forecast_month", next_month)
        .select(
            "registro_ans",
            "uf",
            n.cast("int").alias("months"),
            _divide_with_tolerance(slope_numer, slope_denom).alias("slope"),
            "forecast_month",
            _divide_with_tolerance(
                sum_y * slope_denom + slope_numer * scaled_offset, n * slope_denom
            ).alias("forecast"),
        )
    )


def _compute_regression_sums(monthly_df: DataFrame) -> DataFrame:
    """Compute the regression sums per insurer and state, with month index as x and members as y."""
    x = month_index(col("month")).cast("long")
    y = col("total_vidas")
    wide_decimal = DecimalType(38, 0)
    return monthly_df.groupBy("registro_ans", "uf").agg(
        count("*").alias("months"),
        F.max("month").alias("last_month"),
        F.sum(x).alias("sum_x"),
        F.sum(x * x).alias("sum_xx"),
        F.sum(y).cast(wide_decimal).alias("sum_y"),
        F.sum(x * y).cast(wide_decimal).alias("sum_xy"),
    )


def _compute_monthly_changes(star: Star) -> DataFrame:
    """Zero-fill each insurer's series over the loaded months and compute the monthly changes.

    Both collected arrays are bounded in size by the number of loaded months.
    """
    monthly_df = aggregate_members_by_insurer(
        star.members, star.insurers_with(), "sk_data"
    )
    totals_df = materialize(monthly_df.drop("sk_operadora"), "monthly-totals")
    loaded_months = totals_df.agg(sort_array(collect_set("sk_data"))).scalar()
    counts_by_month = map_from_entries(collect_list(struct("sk_data", "total_vidas")))
    index, counts = col("index"), col("counts")
    return (
        totals_df.groupBy("registro_ans")
        .agg(counts_by_month.alias("series"))
        .withColumn("months", loaded_months)
        .withColumn(
            "counts", transform("months", lambda m: zeroifnull(col("series")[m]))
        )
        .select(
            "registro_ans", "counts", posexplode("months").alias("index", "sk_data")
        )
        .withColumns(
            {"total_vidas": counts[index], "previous_vidas": get(counts, index - 1)}
        )
        .withColumn("change_vidas", col("total_vidas") - col("previous_vidas"))
    )


def _divide_with_tolerance(dividend: Column, divisor: Column) -> Column:
    quotient = try_divide(dividend.cast("double"), divisor.cast("double"))
    return when(F.abs(quotient) < _EPSILON, 0.0).otherwise(quotient)
