"""Lazy views of the silver and gold layers, for analyses that do not need persisted tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanlake.functions.labels import DEFAULT_LABEL, LabelDefinition
from loanlake.months import DEFAULT_CALENDAR, Calendar, shift_months
from loanlake.operators.asof import History
from loanlake.operators.columns import select_columns
from loanlake.operators.skew import HotKeys
from loanlake.operators.timeline import prepare_loan_months, timeline_window
from loanlake.plans import gold
from loanlake.plans.silver import to_silver
from loanlake.plans.training import select_origination_columns
from loanlake.sources.catalog import (
    ATTRIBUTES,
    CLICKSTREAM,
    FINANCIALS,
    LOANS,
    Source,
    read_table,
)

_HAS_IDS = "loan_id IS NOT NULL AND customer_id IS NOT NULL"


class LoanBook:
    """Silver and gold views over a directory of raw Parquet tables, using the same logic as the persisted layers.

    Deduplicating loans to one row per month is the most expensive step, so each view does it only once:
    labels are derived directly from the loan rows that receive the features, whereas the persisted tables need a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        calendar: Calendar = DEFAULT_CALENDAR,
        definition: LabelDefinition = DEFAULT_LABEL,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.calendar = calendar
        self.definition = definition
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named raw table from the data directory."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    def raw(self, source: Source) -> DataFrame:
        """Return all rows of a source, without date filtering."""
        return self.table(source.table)

    def landed(self, source: Source) -> DataFrame:
        """Return the source rows whose snapshot date is in the calendar."""
        return self.raw(source).filter(self.calendar.contains())

    def silver(self, source: Source) -> DataFrame:
        """Return a source's cleaned rows, deduplicated to one per key and month."""
        return to_silver(source, self.landed(source))

    @cached_property
    def loans(self) -> DataFrame:
        return self.silver(LOANS)

    @cached_property
    def clickstream(self) -> DataFrame:
        return self.silver(CLICKSTREAM)

    @cached_property
    def attributes(self) -> DataFrame:
        return self.silver(ATTRIBUTES)

    @cached_property
    def financials(self) -> DataFrame:
        return self.silver(FINANCIALS)

    @cached_property
    def _busy_customers(self) -> HotKeys:
        return gold.find_hot_customers(self.landed(LOANS))

    def look_up(self, *histories: History) -> DataFrame:
        """As-of join the ID columns of each silver loan row to the given customer histories."""
        return gold.look_up(
            select_columns(self.loans, gold.ROW_IDS),
            *histories,
            hot=self._busy_customers,
        )

    def with_customer_data(self, loans: DataFrame | None = None) -> DataFrame:
        """Join clickstream, attributes and financials to a subset of this book's loans (all by default)."""
        loans = (
            select_columns(self.loans, gold.LOAN_COLUMNS) if loans is None else loans
        )
        return gold.join_customer_data(
            loans,
            self.clickstream,
            self.attributes,
            self.financials,
            self._busy_customers,
        )

    def features(self) -> DataFrame:
        """Return the feature store view, with one row per loan and month."""
        return gold.derive_features(self.with_customer_data())

    def labels(self) -> DataFrame:
        """Return the label store view for this book's label definition."""
        return gold.build_labels(self.loans, self.definition)

    def _observed(self) -> DataFrame:
        return select_columns(
            self.loans.filter(self.definition.observed()).filter(_HAS_IDS),
            gold.LOAN_COLUMNS,
        )

    def training_set(self) -> DataFrame:
        """Return labels with features from the same snapshot date, matching ``training.join_labels``."""
        return gold.derive_features(
            self.with_customer_data(self._observed())
        ).withColumns(self.definition.columns())

    def labelled_with(self, source: Source, *columns: str) -> DataFrame:
        """Return the training set's loan columns and labels with ``columns`` from ``source``, reading no other history."""
        history = History(
            select_columns(self.silver(source), [*source.key, *columns]),
            f"{source.name}_date",
        )
        return gold.look_up(
            self._observed(), history, hot=self._busy_customers
        ).withColumns(self.definition.columns())

    def origination_set(self) -> DataFrame:
        """Return labels with features as of loan origination, matching ``training.join_origination_labels``."""
        mob = self.definition.mob
        label_cols = self.definition.columns()
        label_window = timeline_window("loan_id", "customer_id").rangeBetween(mob, mob)
        label_cols["label"] = F.max(
            when(self.definition.observed(), label_cols["label"])
        ).over(label_window)
        origination_and_label_rows = prepare_loan_months(
            self.loans.filter(f"mob IN (0, {mob}) AND {_HAS_IDS}")
        )
        originations = origination_and_label_rows.withColumns(label_cols).filter(
            "mob = 0 AND label IS NOT NULL"
        )
        features = self.with_customer_data(
            select_columns(
                originations, [*gold.ROW_IDS, "tenure", "loan_amt", *label_cols]
            )
        )
        return select_origination_columns(
            gold.with_encodings(features), self.definition
        )

    def unlabelled_openings(self) -> DataFrame:
        """Return origination rows with customer data for loans whose labels have not matured yet."""
        is_immature = col("snapshot_date") > shift_months(
            self.calendar.last, -self.definition.mob
        )
        originations = self.loans.filter(is_immature).filter(
            "mob = 0 AND loan_id IS NOT NULL"
        )
        return self.with_customer_data(select_columns(originations, gold.LOAN_COLUMNS))
