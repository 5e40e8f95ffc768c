"""Edge-case rows for every raw table. All IDs, names and malformed text are synthetic test data."""

from __future__ import annotations

from datetime import date, datetime, timezone
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanlake.months import shift_months

NAN, INF = float("nan"), float("inf")
START = date(2023, 1, 1)


def month(number: int) -> date:
    return shift_months(START, number)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2023, 9, day, hour, tzinfo=timezone.utc)


def make_loan_row(
    loan_id: str | None,
    mob: int,
    customer_id: str | None = "ODD",
    start: int = 0,
    **overrides: object,
) -> dict:
    """Build a row for a loan paid on time, then apply ``overrides``."""
    due = 100.0 if mob else 0.0
    row = {
        "loan_id": loan_id,
        "customer_id": customer_id,
        "loan_start_date": month(start),
        "tenure": 12,
    }
    amounts = {
        "loan_amt": 1200.0,
        "due_amt": due,
        "paid_amt": due,
        "overdue_amt": 0.0,
        "balance": 1200.0 - 100 * mob,
    }
    return {
        **row,
        "installment_num": mob,
        **amounts,
        "snapshot_date": month(start + mob),
        **overrides,
    }


def _loans() -> list[dict]:
    arrears = [
        {"overdue_amt": 0.3, "due_amt": 0.1},
        {"overdue_amt": 500.0, "due_amt": 0.0},
        {"overdue_amt": 500.0, "due_amt": None},
        {"overdue_amt": 500.0, "due_amt": NAN},
        {"overdue_amt": NAN},
        {"overdue_amt": -150.0},
        {"overdue_amt": -150.0, "due_amt": -100.0},
        {"overdue_amt": 1e12, "due_amt": 0.01},
        {"overdue_amt": 2e9, "due_amt": 1.0},
        {"overdue_amt": 24_270.0, "due_amt": 1.0},
        {"overdue_amt": 24_271.0, "due_amt": 1.0},
        {"overdue_amt": INF},
        {"due_amt": INF, "overdue_amt": 5.0},
        {"balance": INF},
        {"balance": -0.0, "paid_amt": -INF},
    ]
    rows = [
        make_loan_row(f"arrears {n}", 6, **amounts) for n, amounts in enumerate(arrears)
    ]
    rows += [
        make_loan_row(f"arrears {n}", mob)
        for n in range(len(arrears))
        for mob in (0, 5, 7)
    ]
    rows += [
        make_loan_row(loan_id, 6, customer_id)
        for loan_id in (None, "", " ", "ünï", 'a,"b"\nc')
        for customer_id in (None, "", "ODD")
    ]
    rows += [
        make_loan_row("twins", 6, customer_id)
        for customer_id in ("b", "B", "\uffff", "🍳", "B")
    ]
    rows += [
        make_loan_row("two labels", 6, start=start, overdue_amt=100.0)
        for start in (0, 8)
    ]
    rows += [
        make_loan_row("loses its label", 6),
        make_loan_row("loses its label", 6, installment_num=5),
    ]
    rows += [
        make_loan_row("gappy", mob, "odd ", overdue_amt=100.0 * mob)
        for mob in (0, 1, 2, 4, 8, 9, 23)
    ]
    rows += [
        make_loan_row("refunded", mob, paid_amt=paid)
        for mob, paid in enumerate([0.0, 100.0, 100.0, -150.0, 400.0, 0.0])
    ]
    rows += [
        make_loan_row(
            "extremes",
            23,
            tenure=2**31 - 1,
            installment_num=-(2**31),
            loan_start_date=date(1, 1, 1),
        )
    ]
    rows += [
        make_loan_row(
            "no numbers",
            23,
            tenure=None,
            installment_num=None,
            loan_amt=None,
            loan_start_date=None,
        )
    ]
    off_calendar_dates = date(2023, 3, 31), month(-9), None
    rows += [
        make_loan_row("off calendar", 3, overdue_amt=100.0, snapshot_date=day)
        for day in off_calendar_dates
    ]
    rows += [
        make_loan_row(f"chain {n}", 1, f"link {(n + step) * 37 % 101}")
        for n in range(60)
        for step in (0, 1)
    ]
    return [*rows, {}]


def _clickstream() -> list[dict]:
    texts = [
        "5.",
        ".5",
        " 7\t",
        "+1e2",
        "1e99",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "7,5",
        "",
        "７",
    ]
    texts += ["5\n", "5\u2028", None]
    features = {f"fe_{n}": n for n in range(1, 18)}
    rows = [
        {
            "customer_id": "ODD",
            "snapshot_date": month(n),
            **features,
            "fe_18": value,
            "fe_19": 1.0,
            "fe_20": text,
        }
        for n, (text, value) in enumerate(zip(texts, [NAN, INF, None, -0.0, 0.5] * 3))
    ]
    duplicate_key_rows = [
        {"customer_id": customer_id, "snapshot_date": month(6), "fe_18": value}
        for customer_id in ("B", "", None)
        for value in (NAN, 2.0)
    ]
    return [*rows, *duplicate_key_rows, {}]


def _attributes() -> list[dict]:
    ages = [
        "0",
        "120",
        "121",
        "-1",
        "-0.9",
        "+24",
        "25.",
        "34.99",
        " 35\t",
        ".5",
        "23_",
        "1e2",
        "0049",
        "9" * 12,
    ]
    ages += ["", None]
    occupations = [
        "a__b",
        "___",
        "Café",
        "\t",
        " ",
        "",
        None,
        "🍳x",
        "x\x0by",
        "Clerk\xa0II",
        "A",
        "A",
        None,
        None,
        "a",
        "A",
    ]
    remarks = [
        'say "hi", \\',
        "line\r\nbreak\r",
        "\\",
        " padded ",
        "#",
        '"',
        "x" * 70_000,
        "",
    ] * 2
    rows = [
        {
            "customer_id": "ODD",
            "age": age,
            "occupation": occupation,
            "remarks": remark,
            "snapshot_date": month(n),
        }
        for n, (age, occupation, remark) in enumerate(zip(ages, occupations, remarks))
    ]
    rows += [
        {"customer_id": customer_id, "age": "50", "snapshot_date": month(0)}
        for customer_id in ("B", "", None)
    ]
    rows += [
        {"customer_id": "B", "occupation": "wins", "snapshot_date": day}
        for day in (month(0), date(2023, 3, 15))
    ]
    return [*rows, {}]


def _financials() -> list[dict]:
    columns = {
        "type_of_loan": [
            "Auto Loan, Payday Loan, and Student Loan",
            " ",
            "",
            "\tAuto Loan",
            "Unknown,Unknown",
        ]
        + [None, ",", "x and  and y"],
        "annual_income": [
            "52000.5_",
            "-3000",
            "10000000",
            "10000001",
            "1.2.3",
            "_",
            "4.2E4",
            "9" * 50,
        ],
        "monthly_inhand_salary": [NAN, 0.0, -5.0, None, INF, 1.0, 2.0, 3.0],
        "num_bank_accounts": [0, 100, 101, -1, None, 1, 1, 1],
        "interest_rate": [0.0, 100.0, 100.000001, NAN, -0.0, -1.0, INF, None],
        "num_of_loan": ["3_", "-100", "4.0", "_", "9" * 12, "0" * 20 + "4", "", None],
        "delay_from_due_date": [0, -1, 2**31 - 1, None, 1, 1, 1, 1],
        "payment_behaviour": ["#7%!", "Low_spend", "", None, "\t", "é", " a ", "A"],
        "monthly_balance": ["0", "-1", " 1e3 ", "NaN", "1e99", "1,204.50", ".5", "-0"],
    }
    rows = [
        {"customer_id": "ODD", "snapshot_date": month(n), **dict(zip(columns, values))}
        for n, values in enumerate(zip(*columns.values()))
    ]
    duplicate_key_rows = [
        {
            "customer_id": customer_id,
            "snapshot_date": month(0),
            "monthly_inhand_salary": salary,
        }
        for customer_id in ("B", "", None)
        for salary in (NAN, 9.0)
    ]
    return [*rows, *duplicate_key_rows, {}]


def _loan_corrections() -> list[dict]:
    void_fields = {
        "is_void": True,
        "loan_amt": None,
        "due_amt": None,
        "paid_amt": None,
        "overdue_amt": None,
        "balance": None,
    }
    corrections = [
        (at(2), make_loan_row("arrears 0", 6, **void_fields)),
        (at(1), make_loan_row("arrears 0", 6)),
        (at(1), make_loan_row("arrears 1", 6, **void_fields)),
        (at(1), make_loan_row("arrears 1", 6, overdue_amt=100.0)),
        (at(1, 23), make_loan_row("never seen", 6, **void_fields)),
        (at(3), make_loan_row("missed the export", 6, overdue_amt=300.0)),
        (at(4), make_loan_row("missed the export", 6, None, tenure=None)),
        (at(5), make_loan_row("", 6)),
        (at(5), make_loan_row(None, 6)),
        (at(5), make_loan_row("arrears 2", 6, snapshot_date=None)),
        (at(5), make_loan_row("early", 22)),
    ]
    rows = [
        {"correction_id": -100 + n, "received_at": received_at, "is_void": False, **row}
        for n, (received_at, row) in enumerate(corrections)
    ]
    return [*rows, *rows[:6]]


def _financials_corrections() -> list[dict]:
    corrections = [
        ("ODD", 5, "1"),
        ("ODD", 5, "2"),
        ("B", 2, None),
        ("", 1, "3"),
        ("ODD", None, "4"),
    ]
    rows = [
        {
            "customer_id": customer_id,
            "snapshot_date": n and month(n),
            "annual_income": income,
        }
        for customer_id, n, income in corrections
    ]
    return 2 * [
        {"correction_id": -100 + n, "received_at": at(1), **row}
        for n, row in enumerate(rows)
    ]


def _uploads() -> list[dict]:
    loans_csv = (
        "\r\n\n"
        'LOAN_ID,loan_id,"Customer_ID",tenure,installment_num,due_amt,overdue_amt,snapshot_date,,loan_start_date\r\n'
        'U1,second,"C,""1""", 6. ,6,1e2,NaN,2023-07-01,,0000-01-01\n'
        "\n"
        'U2,,"",9999999999,+6.9,1e99,"1,200.00", 2023-07-01 ,x,2023-02-30\n'
        "U3,,C1,ten,6,.5,5.,2023-07-01,,2023-1-01\n"
        "U3,,C1,ten,6,.5,5.,2023-07-01,,2023-1-01\n"
        'U4,,"C1,1,6,1,1,2023-07-01,,\n'
        'U5,,C"1,1,6,1,1,2023-07-01,,\n'
        'U6,,"C1" ,1,6,1,1,2023-07-01,,\n'
        "U7,cut\n"
        " \n"
        f'U8,"{"long, " * 5_000}",C1,1,6,1,1,2023-07-01,,\r'
    )
    clickstream_csv = (
        "FE_1,fe_1,fe_1,fe_,fe_99,CUSTOMER_ID,snapshot_date\n1,2,3,NaN,,C1,2023-07-01\n"
    )
    mixed_types_csv = (
        "a,b,c,d,e,f\n2147483648,1,2023-01-01, 6,,99999999999999999999\n1,NaN,1,6,,1\n"
    )
    files = [
        ("loans", "odd.csv", at(1), loans_csv),
        ("loans", "empty.csv", at(1), ""),
        ("loans", "blank.csv", at(1), "\n\r\n"),
        ("loans", "header only.csv", at(1), "loan_id,tenure"),
        ("loans", "broken header.csv", at(1), 'loan_id,"tenure\nU9,1\n'),
        ("loans", "resent.csv", at(2), "loan_id\nkept\n"),
        ("loans", "resent.csv", at(1), 'loan_id\nreplaced\n"\n'),
        (
            "attributes",
            "resent.csv",
            at(1),
            "Customer_ID,Age,snapshot_date\nC1,30,2023-01-01\n",
        ),
        (
            "attributes",
            "resent.csv",
            at(1),
            "Customer_ID,Age,snapshot_date\nC1, 31.5,2023-01-01\n",
        ),
        ("clickstream", "odd.csv", at(1), clickstream_csv),
        ("other feed/..", "types.csv", at(1), mixed_types_csv),
    ]
    return [
        {
            "file_id": -100 + n,
            "feed": feed,
            "file_name": name,
            "received_at": received_at,
            "csv_text": text,
        }
        for n, (feed, name, received_at, text) in enumerate(files)
    ]


def _losses() -> list[dict]:
    entries = [
        ("write_off", 7, 400.0),
        ("write_off", 5, 50.0),
        ("recovery", 8, -0.25),
        ("recovery", 24, 9.0),
    ]
    entries += [("recovery", 9, amount) for amount in (100.0, NAN, INF, None)] + [
        ("RECOVERY", 9, 1.0),
        (None, 9, 1.0),
    ]
    rows = [
        {
            "entry_id": -n,
            "loan_id": loan_id,
            "entry_type": entry_type,
            "entry_date": month(month_offset),
            "amount": amount,
        }
        for n, (loan_id, (entry_type, month_offset, amount)) in enumerate(
            product(("arrears 9", "gappy", None), entries), start=1
        )
    ]
    return [*rows, rows[0], {**rows[0], "entry_id": -999, "entry_date": None}]


EDGE_CASE_BUILDERS = {
    "loan_daily": _loans,
    "customer_clickstream": _clickstream,
    "customer_attributes": _attributes,
    "customer_financials": _financials,
    "loan_corrections": _loan_corrections,
    "financials_corrections": _financials_corrections,
    "branch_uploads": _uploads,
    "loan_losses": _losses,
}


def write_with_edge_cases(samples_dir: Path, output_dir: Path) -> None:
    """Copy the raw tables from ``samples_dir`` to ``output_dir``, appending the edge-case rows."""
    for name, build_rows in EDGE_CASE_BUILDERS.items():
        table = pq.read_table(samples_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(build_rows(), schema=table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
