"""Keyword rules for classifying ledger accounts by description."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, upper, when

REVENUE = "RECEITA_EVENTOS"
CLAIMS = "DESPESA_ASSISTENCIAL"
FINANCIAL_INCOME = "RECEITA_FINANCEIRA"
ADMINISTRATION = "DESPESA_ADM"
OTHER = "OUTROS"

Rules = Mapping[str, Sequence[str]]

# Keywords for each account group. Groups are evaluated in this order.
ACCOUNT_RULES: Rules = {
    REVENUE: (
        "CONTRAPRESTACAO",
        "CONTRAPRESTAÇÃO",
        "MENSALIDADE",
        "RECEITA DE PLANO",
        "RECEITAS DE PLANO",
        "RECEITAS ASSISTENCIAIS",
        "PREMIO",
        "PRÊMIO",
    ),
    CLAIMS: (
        "EVENTOS INDENIZADOS",
        "SINISTROS",
        "ASSISTENCIA A SAUDE",
        "ASSISTÊNCIA À SAÚDE",
        "DESPESAS ASSISTENCIAIS",
        "INTERNACAO",
        "INTERNAÇÃO",
        "CONSULTA",
        "EXAME",
        "PROCEDIMENTO",
    ),
    FINANCIAL_INCOME: ("RECEITAS FINANCEIRAS", "APLICACOES FINANCEIRAS", "RENDA FIXA"),
    ADMINISTRATION: ("DESPESAS ADMINISTRATIVAS", "ADMINISTRATIVAS", "PESSOAL"),
}

# Accented plurals that substring matching on the keywords above does not cover.
PLURAL_KEYWORDS: Rules = {
    REVENUE: ("CONTRAPRESTAÇÕES",),
    CLAIMS: ("INTERNAÇÕES",),
    FINANCIAL_INCOME: ("APLICAÇÕES FINANCEIRAS",),
}


def extend_rules(rules: Rules, extra_rules: Rules) -> Rules:
    """Merge two rule sets. Existing groups keep their order and new groups are evaluated last."""
    return {
        group: (*rules.get(group, ()), *extra_rules.get(group, ()))
        for group in {**rules, **extra_rules}
    }


def account_group(description: Column, rules: Rules = ACCOUNT_RULES) -> Column:
    """Return the first group with a keyword in the description, or `OTHER` if none matches.

    Matching is case-insensitive but accent-sensitive.
    """
    upper_description = upper(description)
    matches = [
        when(
            reduce(
                or_,
                (upper_description.contains(keyword.upper()) for keyword in keywords),
            ),
            group,
        )
        for group, keywords in rules.items()
        if keywords
    ]
    return coalesce(*matches, lit(OTHER))
