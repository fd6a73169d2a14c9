"""Look up fact rows for a few insurers without a full table scan."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from starmart.operators.reshape import union_by_name
from starmart.schema import LEDGER, MEMBERS
from starmart.star import Star

_OUTPUT_COLUMNS = {
    MEMBERS: ("sk_produto", "uf", "qtd_beneficiarios"),
    LEDGER: ("cd_conta_contabil", "grupo_conta", "vl_saldo_final"),
}


def get_insurer_facts(star: Star, registry_numbers: Collection[str]) -> DataFrame:
    """Return the given insurers' rows from both fact tables, ignoring unknown or duplicate keys.

    Surrogate keys are collected first and pushed down to the scan as literals. Files are sorted by
    insurer, so Parquet statistics allow nearly every page to be skipped.
    """
    requested_df = star.insurers_with().filter(
        col("registro_ans").isin(list(registry_numbers))
    )
    registry_by_key = dict(requested_df.collect())
    registry_map = create_map(
        [lit(value) for pair in registry_by_key.items() for value in pair]
    )
    return union_by_name(
        star.rows_where(fact, col("sk_operadora").isin(list(registry_by_key))).select(
            lit(fact.name).alias("table_name"),
            col(fact.surrogate_key).alias("row_key"),
            registry_map.cast("map<long,string>")[col("sk_operadora")].alias(
                "registro_ans"
            ),
            "sk_data",
            *columns,
        )
        for fact, columns in _OUTPUT_COLUMNS.items()
    )
