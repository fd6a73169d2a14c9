"""The star schema's tables as DataFrames, and filters that propagate from dimensions to facts."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starmart.operators.joins import join_dimension
from starmart.schema import CALENDAR, INSURERS, LEDGER, MEMBERS, PLANS, TableSpec
from starmart.session import materialize
from starmart.tuning import is_broadcastable


@dataclass(frozen=True)
class Filters:
    """Dimension filters. Each accepts a single value or a collection, and None disables it.

    State and type refer to the insurer dimension and contract type to the plan dimension, not to
    the fact table's own columns.
    """

    year: int | Collection[int] | None = None
    quarter: int | Collection[int] | None = None
    insurer_state: str | Collection[str] | None = None
    insurer_type: str | Collection[str] | None = None
    contract_type: str | Collection[str] | None = None

    def on(self, dimension: TableSpec) -> Column | None:
        """Return the predicate for a dimension, or None if none of its filters is set."""
        filters_by_dimension = {
            CALENDAR: [
                (self.year, _build_year_filter),
                (self.quarter, F.quarter("sk_data").isin),
            ],
            INSURERS: [
                (self.insurer_state, col("uf").isin),
                (self.insurer_type, col("modalidade").isin),
            ],
            PLANS: [(self.contract_type, col("tipo_contratacao").isin)],
        }
        conditions = [
            build_predicate([value] if isinstance(value, str | int) else list(value))
            for value, build_predicate in filters_by_dimension[dimension]
            if value is not None
        ]
        return reduce(and_, conditions) if conditions else None


class Star:
    """Provides star schema tables to reports. Each table is opened lazily, and only once."""

    def __init__(self, read_table: Callable[[TableSpec], DataFrame]) -> None:
        self.table = cache(read_table)

    @property
    def insurers(self) -> DataFrame:
        return self.table(INSURERS)

    @property
    def plans(self) -> DataFrame:
        return self.table(PLANS)

    @property
    def members(self) -> DataFrame:
        return self.table(MEMBERS)

    @property
    def ledger(self) -> DataFrame:
        return self.table(LEDGER)

    def insurers_with(self, *columns: str) -> DataFrame:
        """Select the insurer keys and the given attributes for joining to a fact table.

        Two derived columns are available only here: `uf_operadora`, the insurer's state aliased to
        avoid a collision with the members' state, and `nome_operadora`, the trade name with the
        legal name as a fallback.
        """
        derived = {
            "uf_operadora": col("uf"),
            "nome_operadora": coalesce("nome_fantasia", "razao_social"),
        }
        return self.insurers.withColumns(derived).select(
            "sk_operadora", "registro_ans", *columns
        )

    def rows_of_insurer(self, fact: TableSpec, natural_key: str) -> DataFrame:
        """Return one insurer's fact rows, resolving its surrogate key first for data skipping."""
        insurer = self.insurers.filter(col("registro_ans") == natural_key).select(
            "sk_operadora"
        )
        return self.rows_where(fact, col("sk_operadora") == insurer.scalar())

    def rows_where(self, fact: TableSpec, condition: Column) -> DataFrame:
        """Return the fact rows that match a condition, which is applied at the scan."""
        return self.table(fact).filter(condition)

    def sums(self, fact: TableSpec, *group_by: Column | str) -> DataFrame:
        """Sum member counts or closing balances by insurer and group, keeping the column name."""
        return _sum_by_insurer(self.table(fact), fact, group_by)

    def sliced(self, filters: Filters) -> "Star":
        """Return a filtered view of the star schema that any report can run on.

        A filter applies only to facts related to its dimension, so plans never filter the ledger.
        """
        return _FilteredStar(self, filters)


class _FilteredStar(Star):
    """Semi-joins facts to dimension keys: before aggregation if broadcastable, otherwise after."""

    def __init__(self, unfiltered: Star, filters: Filters) -> None:
        super().__init__(self._read)
        self._whole, self._filters = unfiltered, filters
        self._keys_of = cache(self._choose_keys)

    def rows_where(self, fact: TableSpec, condition: Column) -> DataFrame:
        df = self._whole.rows_where(fact, condition & self._on(CALENDAR))
        for key, keys_df in self._chosen_keys(fact).items():
            df = join_dimension(df, keys_df, [key], "left_semi")
        return df

    def sums(self, fact: TableSpec, *group_by: Column | str) -> DataFrame:
        df = self._whole.rows_where(fact, self._on(CALENDAR))
        deferred_joins = {}
        for key, keys_df in self._chosen_keys(fact).items():
            if is_broadcastable(keys_df):
                df = df.join(keys_df, key, "left_semi")
            else:
                deferred_joins[key] = keys_df
        group_cols = df.select(*group_by).columns
        extra_keys = [
            key for key in deferred_joins if key not in ("sk_operadora", *group_cols)
        ]
        totals_df = _sum_by_insurer(df, fact, [*group_by, *extra_keys])
        for key, keys_df in deferred_joins.items():
            totals_df = totals_df.join(keys_df, key, "left_semi")
        return _sum_by_insurer(totals_df, fact, group_cols) if extra_keys else totals_df

    def _read(self, spec: TableSpec) -> DataFrame:
        if spec.parents:
            return self.rows_where(spec, lit(True))
        return self._whole.table(spec).filter(self._on(spec))

    def _on(self, dimension: TableSpec) -> Column:
        condition = self._filters.on(dimension)
        return lit(True) if condition is None else condition

    def _chosen_keys(self, fact: TableSpec) -> dict[str, DataFrame]:
        """Return each filtered dimension's keys. Plans come first because they are less skewed."""
        return {
            key: self._keys_of(dimension)
            for key, dimension in reversed(fact.parents.items())
            if dimension is not CALENDAR and self._filters.on(dimension) is not None
        }

    def _choose_keys(self, dimension: TableSpec) -> DataFrame:
        """Select the surrogate keys of a filtered dimension.

        Spark's size estimate ignores filters, so keys that appear too large to broadcast are
        materialized to get their actual size.
        """
        keys_df = self.table(dimension).select(dimension.surrogate_key)
        return (
            keys_df
            if is_broadcastable(keys_df)
            else materialize(keys_df, "slicer-keys")
        )


def _sum_by_insurer(
    df: DataFrame, fact: TableSpec, group_by: Collection[Column | str]
) -> DataFrame:
    return df.groupBy("sk_operadora", *group_by).agg(
        F.sum(fact.control).alias(fact.control)
    )


def _build_year_filter(years: list[int]) -> Column:
    """Match years using date ranges, which unlike `year(...)` allow Parquet predicate pushdown."""
    ranges = (
        col("sk_data").between(date(year, 1, 1), date(year, 12, 31)) for year in years
    )
    return reduce(or_, ranges, lit(False))
