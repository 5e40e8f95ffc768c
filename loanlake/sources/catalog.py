"""Catalog of the four sources and their required columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Clickstream feature columns are identified by this prefix rather than listed explicitly.
FEATURE_PREFIX = "fe_"


@dataclass(frozen=True, eq=False)
class Source:
    """A feed of dated snapshots. Often-malformed numeric columns are declared as strings and parsed in silver."""

    name: str
    table: str
    id_column: str
    columns: Mapping[str, str]

    @property
    def key(self) -> tuple[str, str]:
        return self.id_column, "snapshot_date"

    @property
    def schema(self) -> str:
        """The required columns as a Spark DDL schema string."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def check_columns(self, columns: Iterable[str]) -> None:
        """Raise ``ValueError`` if any required column is missing. Matching is case-insensitive."""
        present = {name.lower() for name in columns}
        missing = [name for name in self.columns if name not in present]
        if missing:
            raise ValueError(
                f"source {self.table} lacks the columns {', '.join(missing)}"
            )


LOANS = Source(
    name="loans",
    table="loan_daily",
    id_column="loan_id",
    columns={
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "date",
        "tenure": "int",
        "installment_num": "int",
        "loan_amt": "double",
        "due_amt": "double",
        "paid_amt": "double",
        "overdue_amt": "double",
        "balance": "double",
        "snapshot_date": "date",
    },
)

CLICKSTREAM = Source(
    name="clickstream",
    table="customer_clickstream",
    id_column="customer_id",
    columns={"customer_id": "string", "snapshot_date": "date"},
)

ATTRIBUTES = Source(
    name="attributes",
    table="customer_attributes",
    id_column="customer_id",
    columns={
        "customer_id": "string",
        "age": "string",
        "occupation": "string",
        "snapshot_date": "date",
    },
)

FINANCIALS = Source(
    name="financials",
    table="customer_financials",
    id_column="customer_id",
    columns={
        "customer_id": "string",
        "type_of_loan": "string",
        "annual_income": "string",
        "monthly_inhand_salary": "double",
        "num_bank_accounts": "int",
        "num_credit_card": "int",
        "interest_rate": "double",
        "num_of_loan": "string",
        "delay_from_due_date": "double",
        "payment_behaviour": "string",
        "monthly_balance": "string",
        "snapshot_date": "date",
    },
)

SOURCES = (LOANS, CLICKSTREAM, ATTRIBUTES, FINANCIALS)

LOAN_CORRECTIONS = "loan_corrections"
FINANCIALS_CORRECTIONS = "financials_corrections"
LOAN_LOSSES = "loan_losses"
BRANCH_UPLOADS = "branch_uploads"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")
