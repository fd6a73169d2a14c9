"""Jobs that build the datasets for the market and finance dashboard pages."""

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.inputs import read_snapshot
from starmart.plans import dashboards
from starmart.star import Filters

# Default slicer selections for each page.
MARKET_PAGE = Filters(
    year=2024, insurer_state="CE", contract_type="Coletivo Empresarial"
)
FINANCE_PAGE = Filters(year=2024, quarter=3, insurer_type="Cooperativa Médica")


def market_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market KPIs: total members, focus insurer members and share, and active insurers."""
    return dashboards.market_kpis(read_snapshot(spark, data_dir))


def market_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market KPIs for every combination of the year, state and contract type slicers."""
    return dashboards.market_slicer_totals(read_snapshot(spark, data_dir))


def finance_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finance KPIs: the focus insurer's revenue, claims, profit, loss ratio and status."""
    return dashboards.finance_kpis(read_snapshot(spark, data_dir))


def loss_ratio_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-wide loss ratio with the gauge's scale and target."""
    return dashboards.loss_ratio_gauge(read_snapshot(spark, data_dir))


def finance_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute finance KPIs for every combination of the year, quarter and insurer type slicers."""
    return dashboards.finance_slicer_totals(read_snapshot(spark, data_dir))


def market_page_sliced(
    spark: SparkSession, data_dir: str, filters: Filters = MARKET_PAGE
) -> DataFrame:
    """Return data for all market visuals, filtered by year, insurer state and contract type."""
    return dashboards.market_page(read_snapshot(spark, data_dir).sliced(filters))


def finance_page_sliced(
    spark: SparkSession, data_dir: str, filters: Filters = FINANCE_PAGE
) -> DataFrame:
    """Return data for all finance visuals, filtered by year, quarter and insurer type."""
    return dashboards.finance_page(read_snapshot(spark, data_dir).sliced(filters))
