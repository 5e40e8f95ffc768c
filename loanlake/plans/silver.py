"""Silver layer: typed, cleaned and deduplicated to one row per key and month."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanlake.functions.cleaning import (
    blank_to_unknown,
    null_if_out_of_range,
    clean_text,
    trim_or_unknown,
)
from loanlake.functions.delinquency import (
    days_past_due,
    first_missed_date,
    installments_missed,
)
from loanlake.functions.parsing import (
    extract_digits,
    extract_digits_and_dots,
    to_float,
    to_int,
)
from loanlake.functions.quoting import quote_identifier
from loanlake.months import Calendar
from loanlake.operators.columns import conform_to_schema, columns_with_prefix
from loanlake.operators.dedup import keep_smallest, deduplicate_sparse
from loanlake.plans.counts import WriteCounter
from loanlake.plans.datamart import Datamart
from loanlake.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FEATURE_PREFIX,
    FINANCIALS,
    LOANS,
    Source,
)


@dataclass(frozen=True)
class NumberRule:
    """Optional text parsing and an inclusive valid range for a numeric column. Out-of-range values become null."""

    parse: Callable[[Column], Column] | None = None
    strip: Callable[[Column], Column] | None = None
    low: float | None = None
    high: float | None = None

    def read(self, value: Column) -> Column:
        stripped = self.strip(value) if self.strip else value
        return self.parse(stripped) if self.parse else stripped

    def check(self, value: Column) -> Column:
        return (
            value
            if self.low is None
            else null_if_out_of_range(value, self.low, self.high)
        )


# Valid ranges and parsing rules per column, including which columns have invalid characters stripped first.
ATTRIBUTE_RULES = {"age": NumberRule(to_int, low=0, high=120)}
FINANCIAL_RULES = {
    "annual_income": NumberRule(
        to_float, extract_digits_and_dots, low=0, high=10_000_000
    ),
    "num_bank_accounts": NumberRule(low=0, high=100),
    "interest_rate": NumberRule(low=0, high=100),
    "num_of_loan": NumberRule(to_int, extract_digits),
    "delay_from_due_date": NumberRule(low=0),
    "monthly_balance": NumberRule(to_float, low=0),
}


def silver_types(source: Source) -> dict[str, str]:
    """Return the source's silver column types, with doubles narrowed to 32-bit floats."""
    return {
        name: "float" if dtype == "double" else dtype
        for name, dtype in source.columns.items()
    }


def cast_loans(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast loan rows to the silver schema and fill null or NaN numeric values with 0."""
    return conform_to_schema(raw, silver_types(LOANS), carry).fillna(
        0, subset=list(LOANS.columns)
    )


def with_delinquency(loans: DataFrame) -> DataFrame:
    """Add months on book, instalments missed, the first missed date and days past due."""
    snapshot_date = col("snapshot_date")
    overdue = col("overdue_amt")
    missed_count = installments_missed(overdue, col("due_amt"))
    return (
        loans.withColumns(
            {"mob": col("installment_num"), "installments_missed": missed_count}
        )
        .withColumn(
            "first_missed_date",
            first_missed_date(snapshot_date, col("installments_missed")),
        )
        .withColumn(
            "dpd", days_past_due(snapshot_date, col("first_missed_date"), overdue)
        )
    )


def clean_loans(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and zero-fill loan rows, then add the delinquency columns."""
    return with_delinquency(cast_loans(raw, carry))


def clean_clickstream(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the key and cast every ``fe_`` column to float. Nulls and NaNs are filled later, in the gold layer."""
    raw_types = dict(raw.dtypes)
    feature_types = {
        name: "string" if raw_types[name] == "string" else "float"
        for name in columns_with_prefix(raw, FEATURE_PREFIX)
    }
    parsed_columns = {
        name: to_float(col(quote_identifier(name)))
        for name, dtype in feature_types.items()
        if dtype == "string"
    }
    return conform_to_schema(
        raw, {**CLICKSTREAM.columns, **feature_types}, carry
    ).withColumns(parsed_columns)


def clean_attributes(
    raw: DataFrame,
    carry: Sequence[str] = (),
    rules: Mapping[str, NumberRule] = ATTRIBUTE_RULES,
) -> DataFrame:
    """Parse age as an integer (null if invalid or out of range) and clean non-letters from occupation."""
    df = _with_clean_numbers(
        conform_to_schema(raw, silver_types(ATTRIBUTES), carry), rules
    )
    return _with_clean_category(df, "occupation")


def clean_financials(
    raw: DataFrame,
    carry: Sequence[str] = (),
    rules: Mapping[str, NumberRule] = FINANCIAL_RULES,
) -> DataFrame:
    """Clean the ten financial columns: parse and range-check numeric values and normalize categorical ones."""
    df = _with_clean_numbers(
        conform_to_schema(raw, silver_types(FINANCIALS), carry), rules
    )
    df = df.withColumn("type_of_loan", trim_or_unknown(col("type_of_loan")))
    return _with_clean_category(df, "payment_behaviour")


def _with_clean_numbers(df: DataFrame, rules: Mapping[str, NumberRule]) -> DataFrame:
    # Use two projections: the range check references its input several times and would otherwise repeat the parsing.
    parsed_df = df.withColumns(
        {name: rule.read(col(name)) for name, rule in rules.items() if rule.parse}
    )
    return parsed_df.withColumns(
        {name: rule.check(col(name)) for name, rule in rules.items()}
    )


def _with_clean_category(df: DataFrame, column_name: str) -> DataFrame:
    category = col(column_name)
    return df.withColumn(column_name, clean_text(category)).withColumn(
        column_name, blank_to_unknown(category)
    )


# Each cleaner preserves all rows and passes through the extra columns listed in ``carry``.
CLEANERS: dict[Source, Callable[..., DataFrame]] = {
    LOANS: clean_loans,
    CLICKSTREAM: clean_clickstream,
    ATTRIBUTES: clean_attributes,
    FINANCIALS: clean_financials,
}


def to_silver(
    source: Source,
    raw: DataFrame,
    count_as: str | None = None,
    reduce: Callable[..., DataFrame] = keep_smallest,
) -> DataFrame:
    """Clean and deduplicate a source, keeping the smallest row per key so the result is deterministic."""
    if source is LOANS:
        # Delinquency columns are derived and cannot break ties, so add them after deduplication to shuffle less data.
        return with_delinquency(reduce(cast_loans(raw), source.key, count_as))
    return reduce(CLEANERS[source](raw), source.key, count_as)


def write_silver(
    mart: Datamart, source: Source, raw: DataFrame, calendar: Calendar
) -> dict[date, int]:
    """Overwrite the calendar's silver partitions and return monthly input row counts, including duplicates."""
    counter = WriteCounter(calendar, weight="input_rows")
    silver_df = to_silver(
        source,
        raw.filter(calendar.contains()),
        count_as="input_rows",
        reduce=deduplicate_sparse,
    )
    mart.silver(source).overwrite(silver_df, calendar, finish=counter.watch)
    return counter.report(f"input of silver_{source.name}")


def publish_silver(
    mart: Datamart, source: Source, calendar: Calendar
) -> dict[date, int]:
    """Rebuild the calendar's silver partitions from the corresponding bronze partitions."""
    return write_silver(mart, source, mart.bronze(source).read(calendar), calendar)
