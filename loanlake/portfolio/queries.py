"""Portfolio reports built from a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.plans.book import LoanBook
from loanlake.plans.datamart import Datamart
from loanlake.portfolio import cohorts, default_rates, exposure, losses, migration
from loanlake.sources.catalog import ATTRIBUTES, FINANCIALS, LOAN_LOSSES, LOANS
from loanlake.workspace import materialize


def portfolio_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly loan counts and balances by days-past-due bucket."""
    return exposure.delinquency_buckets(LoanBook(spark, data_dir).loans)


def top_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's 20 largest borrowers and their portfolio share, to monitor concentration risk."""
    return exposure.largest_borrowers(LoanBook(spark, data_dir).loans, top=20)


def connected_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers linked by shared loans, so each group can be treated as a single borrower."""
    return exposure.borrower_groups(LoanBook(spark, data_dir).raw(LOANS))


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new loans as they age, with current and cumulative default rates."""
    return cohorts.vintage_curves(LoanBook(spark, data_dir).loans)


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delinquency spell with its duration, severity and outcome."""
    book = LoanBook(spark, data_dir)
    return cohorts.delinquency_spells(book.loans, book.calendar.last)


def time_to_default_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of staying under 90 days past due, by loan term and month on book."""
    return cohorts.survival_curves(LoanBook(spark, data_dir).loans)


def loan_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts and outstanding balances of loans that mature, prepay or exit in arrears."""
    book = LoanBook(spark, data_dir)
    return cohorts.summarize_loan_exits(book.loans, book.calendar.last)


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between delinquency states."""
    book = LoanBook(spark, data_dir)
    return migration.roll_rates(book.loans, book.calendar.last)


def arrears_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the latest portfolio 12 months ahead using historical transition rates."""
    book = LoanBook(spark, data_dir)
    model = migration.MigrationModel.fit(book.loans, book.calendar.last)
    return model.project(book.loans, book.calendar.last, months=12)


def lifetime_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each active loan's probability of falling four instalments behind before maturity."""
    book = LoanBook(spark, data_dir)
    model = migration.MigrationModel.fit(book.loans, book.calendar.last)
    return model.lifetime_defaults(book.loans, book.calendar.last)


def loss_given_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return write-offs, recoveries and the share of the balance lost for each defaulted loan."""
    book = LoanBook(spark, data_dir)
    return losses.compute_default_losses(
        book.loans, book.table(LOAN_LOSSES), book.calendar.last
    )


def expected_credit_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each active loan's loss provision, with its stage, PD, LGD and EAD."""
    book = LoanBook(spark, data_dir)
    mart = Datamart.scratch(spark)
    loans = materialize(book.loans.select(*losses.LOAN_COLUMNS), "loans")
    return losses.write_provisions(
        mart, loans, book.table(LOAN_LOSSES), book.calendar.last
    ).drop("reporting_date")


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by label month, age band and occupation, with all subtotals."""
    return default_rates.default_rates_by_segment(
        LoanBook(spark, data_dir).labelled_with(ATTRIBUTES, "age", "occupation")
    )


def default_rate_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by the borrower's other loan types, including types with no flag column."""
    return default_rates.default_rates_by_loan_type(
        LoanBook(spark, data_dir).labelled_with(FINANCIALS, "type_of_loan")
    )


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label counts and default rates across a grid of candidate label definitions."""
    return default_rates.default_rates_by_definition(
        LoanBook(spark, data_dir).loans, thresholds=(1, 30, 60, 90), mobs=range(1, 13)
    )
