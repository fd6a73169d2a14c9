"""Pre-load audits that report what a batch would have dropped, defaulted or rejected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    max_by,
    stack,
    struct,
    when,
    zeroifnull,
)

from starmart.config import DEFAULT_CALENDAR, DateRange
from starmart.functions.dates import quarter_tag
from starmart.functions.parsing import parse_count, parse_date, parse_money, parse_month
from starmart.functions.ratios import percent, percent_above
from starmart.functions.text import non_blank
from starmart.operators import constraints
from starmart.operators.reshape import add_label_columns, union_by_name
from starmart.operators.screening import (
    REASON_COL,
    RECORD_COL,
    RejectReason,
    flag_invalid_rows,
    filter_valid_rows,
)
from starmart.plans.cleaning import (
    POSITION_COL,
    clean,
    build_dimension_rows,
    validate_dimension,
    screen_ledger,
    screen_members,
)
from starmart.plans.quality import MAX_NULL_KEY_PERCENT
from starmart.schema import CALENDAR, INSURERS, PLANS
from starmart.session import materialize
from starmart.sources.layouts import (
    BALANCES,
    CATALOGUE,
    MEMBER_COUNTS,
    REGISTRY,
    SOURCES,
    Batch,
    Source,
)
from starmart.star import Star

_PARSER_TYPE_NAMES = {
    parse_date: "date",
    parse_month: "month",
    parse_count: "count",
    parse_money: "money",
}


def repeated_source_keys(batch: Batch) -> DataFrame:
    """Find duplicate insurer and plan keys, with the number of distinct `versions` of each."""

    def find_duplicates(source: Source) -> DataFrame:
        keys = source.target.natural_key
        key_columns = [source.feeding(key).name for key in keys]
        version = array(col(RECORD_COL).dropFields(*key_columns))
        duplicates = constraints.repeated_keys(
            filter_valid_rows(
                validate_dimension(batch[source], source).withColumn("version", version)
            ),
            keys,
            count_distinct("version").alias("versions"),
            F.min(POSITION_COL).alias("first_row_no"),
            F.max(POSITION_COL).alias("last_row_no"),
        )
        return add_label_columns(duplicates, source_name=source.name)

    return union_by_name([find_duplicates(CATALOGUE), find_duplicates(REGISTRY)])


def missing_parents(
    batch: Batch, star: Star, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Find insurers, plans and dates referenced by the batch's facts but missing from the warehouse.

    Each source is scanned once, and its counts per key and per date are materialized for all checks.
    """
    keys = {
        MEMBER_COUNTS: list(PLANS.natural_key),
        BALANCES: list(INSURERS.natural_key),
    }
    source_counts = (
        clean(batch[source], source)
        .groupingSets([key, ["sk_data"]], *key, "sk_data")
        .agg(lit(source.name).alias("source_name"), count("*").alias("row_count"))
        for source, key in keys.items()
    )
    counts = materialize(union_by_name(source_counts), "key-counts")
    orphans = {
        parent: constraints.find_orphan_keys(
            counts,
            star.table(parent),
            parent.natural_key,
            by=["source_name"],
            weight="row_count",
        )
        for parent in (INSURERS, PLANS)
    }
    orphans[CALENDAR] = counts.filter(
        ~col("sk_data").between(calendar.start, calendar.end)
    )
    violations = union_by_name(
        add_label_columns(df, parent_table=parent.name)
        for parent, df in orphans.items()
    )
    columns = [
        "source_name",
        "parent_table",
        *PLANS.natural_key,
        "sk_data",
        "row_count",
    ]
    return violations.select(columns)


def null_keys(batch: Batch, star: Star) -> DataFrame:
    """Count the source rows that would leave each required warehouse column null."""
    validated_dfs = _validate_sources(batch, star)
    return union_by_name(
        constraints.null_counts(validated_dfs[source], source.target)
        for source in SOURCES
    )


def oversized_values(batch: Batch, star: Star) -> DataFrame:
    """Report the largest cleaned value and the oversized count for each text and money column."""
    validated_dfs = _validate_sources(batch, star)
    cleaned_dfs = {
        source: build_dimension_rows(batch[source], source)
        for source in (REGISTRY, CATALOGUE)
    }
    cleaned_dfs |= {
        source: filter_valid_rows(validated_dfs[source])
        for source in (MEMBER_COUNTS, BALANCES)
    }
    return union_by_name(
        constraints.size_violations(cleaned_dfs[source], source.target)
        for source in SOURCES
    )


def rejection_reasons(
    batch: Batch, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Count each source's rows by the first reason a refresh would quarantine them.

    The remaining rows are `loadable`, or `superseded` by a later row with the same key. As in a
    refresh, facts must reference an insurer that is loadable from this batch's own registry.
    """
    key_summaries = {
        s: _summarize_dimension_keys(batch[s], s, calendar)
        for s in (REGISTRY, CATALOGUE)
    }
    valid_insurers = (
        key_summaries[REGISTRY]
        .filter(isnull(REASON_COL))
        .withColumn("sk_operadora", lit(0))
    )
    outcomes = {
        source: _classify_key_outcomes(summary)
        for source, summary in key_summaries.items()
    }
    for source, validate in {
        MEMBER_COUNTS: screen_members,
        BALANCES: screen_ledger,
    }.items():
        df = flag_invalid_rows(
            validate(batch[source], valid_insurers), source.target, calendar
        )
        outcomes[source] = df.withColumn("rows", lit(1))
    reason = coalesce(REASON_COL, lit("loadable")).alias(REASON_COL)
    row_count = F.sum("rows").alias("row_count")
    return union_by_name(
        add_label_columns(df.groupBy(reason).agg(row_count), source_name=source.name)
        for source, df in outcomes.items()
    )


def unmatched_rates(batch: Batch, limit: int = MAX_NULL_KEY_PERCENT) -> DataFrame:
    """Compute the percentage of fact rows per period whose insurer is not in the batch's registry.

    Loads drop these rows, so the same check on the stored facts cannot detect them.
    """
    registered_insurers = (
        clean(batch[REGISTRY], REGISTRY).select("registro_ans").distinct()
    )
    date_key = col("sk_data")
    period_labels = {
        MEMBER_COUNTS: date_key.cast("string").substr(1, 7),
        BALANCES: quarter_tag(date_key),
    }
    counts = union_by_name(
        clean(batch[source], source)
        .groupBy("registro_ans", date_key)
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "source_name": lit(source.name),
                "period": coalesce(label, lit("unreadable")),
            }
        )
        for source, label in period_labels.items()
    )
    row_count = F.sum("rows")
    unmatched_count = zeroifnull(F.sum(when(isnull("known"), col("rows"))))
    return (
        counts.join(
            add_label_columns(registered_insurers, known=True), "registro_ans", "left"
        )
        .withColumn("period_label", explode(array("period", lit("all"))))
        .groupBy("source_name", "period_label")
        .agg(
            row_count.alias("row_count"),
            unmatched_count.alias("unmatched"),
            percent(unmatched_count, row_count).alias("unmatched_pct"),
            constraints.to_check_status(
                ~percent_above(unmatched_count, row_count, limit)
            ),
        )
    )


def coercion_losses(batch: Batch) -> DataFrame:
    """Count the blank, parseable and unparseable values in each date, count and amount column."""

    def audit_source(source: Source) -> DataFrame:
        raw = batch[source]
        typed_columns = [
            c
            for c in source.columns
            if c.clean in _PARSER_TYPE_NAMES and c.name in raw.columns
        ]
        metrics = [
            _count_coercions(c.name, _PARSER_TYPE_NAMES[c.clean], c.clean(col(c.name)))
            for c in typed_columns
        ]
        return constraints.evaluate(raw, source.raw_table, metrics)

    return union_by_name(audit_source(source) for source in SOURCES)


def require_clean_batch(batch: Batch, calendar: DateRange = DEFAULT_CALENDAR) -> None:
    """Raise if loading the batch would drop, supersede or orphan any row.

    As in a refresh, foreign keys are checked against the batch's own insurers and plans.
    """
    dimensions = {
        s.target: build_dimension_rows(batch[s], s).withColumn(
            s.target.surrogate_key, lit(0)
        )
        for s in (REGISTRY, CATALOGUE)
    }
    star = Star(dimensions.__getitem__)
    constraints.require_no_violations(
        repeated_source_keys(batch), "the check for unique keys"
    )
    constraints.require_checks_pass(
        null_keys(batch, star), "the check for required values"
    )
    constraints.require_checks_pass(
        oversized_values(batch, star), "the check of value sizes"
    )
    constraints.require_no_violations(
        missing_parents(batch, star, calendar), "the check of foreign keys"
    )


def _validate_sources(batch: Batch, star: Star) -> dict[Source, DataFrame]:
    return {
        REGISTRY: validate_dimension(batch[REGISTRY], REGISTRY),
        CATALOGUE: validate_dimension(batch[CATALOGUE], CATALOGUE),
        MEMBER_COUNTS: screen_members(batch[MEMBER_COUNTS], star.insurers),
        BALANCES: screen_ledger(batch[BALANCES], star.insurers),
    }


def _summarize_dimension_keys(
    raw: DataFrame, source: Source, calendar: DateRange
) -> DataFrame:
    """Return each natural key with its row count in `rows` and its last row's `reason`."""
    validated_df = flag_invalid_rows(
        validate_dimension(raw, source), source.target, calendar
    )
    return validated_df.groupBy(*source.target.natural_key).agg(
        max_by(REASON_COL, POSITION_COL).alias(REASON_COL), count("*").alias("rows")
    )


def _classify_key_outcomes(key_summary: DataFrame) -> DataFrame:
    """Count all but each key's last row as superseded. Blank-key rows all count as rejected."""
    evaluated_count = when(
        col(REASON_COL).startswith(RejectReason.BLANK_KEY.value), col("rows")
    ).otherwise(1)
    outcomes = stack(
        lit(2),
        REASON_COL,
        evaluated_count,
        lit("superseded"),
        col("rows") - evaluated_count,
    )
    return key_summary.select(outcomes.alias(REASON_COL, "rows")).filter(
        col("rows") > 0
    )


def _count_coercions(column_name: str, type_name: str, parsed: Column) -> Column:
    non_blank_count = count(non_blank(col(column_name)))
    parsed_count = count(parsed)
    return struct(
        lit(column_name).alias("column_name"),
        lit(type_name).alias("read_as"),
        (count("*") - non_blank_count).alias("blank_rows"),
        parsed_count.alias("readable_rows"),
        (non_blank_count - parsed_count).alias("unreadable_rows"),
    )
