"""A synthetic three-client bank dataset with hand-computed expected marts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from martflow.sources import tables
from tests import odd_tables
from tests.support import assert_same_rows, write_lines


def november_date(day: int) -> date:
    return date(2020, 11, day)


def make_posting(
    payer, payee, day, amount, currency="RUB", comment=None, loaded_day=None
) -> tuple:
    loaded_at = loaded_day and datetime(2020, 11, loaded_day)
    return (
        payer,
        payee,
        november_date(day),
        Decimal(amount),
        currency,
        comment,
        loaded_at,
    )


ACCOUNT_OPEN_DATE = date(2020, 2, 1)

CLIENTS = [
    (1, "Альфа", "Ю", "ООО", date(2020, 1, 1)),
    (2, "Бета", "Ю", "ИП", date(2020, 1, 2)),
    (3, "Иванова", "Ф", None, None),
]
ACCOUNTS = [
    (10, "40702810000000000010", 1, ACCOUNT_OPEN_DATE),
    (11, "40702810000000000011", 1, ACCOUNT_OPEN_DATE),
    (20, "40802810000000000020", 2, ACCOUNT_OPEN_DATE),
    (30, "40817810000000000030", 3, ACCOUNT_OPEN_DATE),
    (40, "40702810000000000040", 404, ACCOUNT_OPEN_DATE),
]
RATES = [
    ("RUB", Decimal(1), date(2020, 10, 1)),
    ("USD", Decimal(70), date(2020, 10, 31)),
    ("USD", Decimal(75), november_date(2)),
    ("USD", Decimal(80), november_date(2)),
    ("USD", Decimal(90), november_date(10)),
    ("HLF", Decimal("0.5"), date(2020, 10, 1)),
]
PARAMS = [
    ("list1", "%а\\м%"),
    ("list1", "%трансп%средс%"),
    ("list2", "%молок%"),
    ("list2", "%сельск%прод%"),
    ("list2", "%сыр%"),
]
POSTINGS = [
    make_posting(10, 20, 1, 100, "RUB", "молоко и сыр"),
    make_posting(20, 10, 1, 2, "USD", "за а\\м"),
    make_posting(10, 30, 1, 50),
    make_posting(30, 11, 2, 1, "USD", "сельская продукция"),
    make_posting(11, 20, 1, 3, "USD", "аренда"),
    make_posting(11, 20, 3, 3, "USD", "аренда"),
    make_posting(10, 40, 2, 7, "RUB", "транспортное средство"),
    make_posting(10, 20, 2, 5, "CNY", "аренда"),
    make_posting(20, 30, 4, 10, "RUB", "заем"),
    make_posting(20, 30, 4, 10, "RUB", "заем"),
    make_posting(10, 10, 5, 4, "RUB", "перевод"),
    make_posting(10, 20, 6, 9, "RUB", "аренда"),
]

# Columns: account ID, client ID, the seven measures, date.
EXPECTED_PAYMENTS = [
    (10, 1, 150, 140, 0, 140, 150, 0, 50, november_date(1)),
    (11, 1, 210, 0, 0, 0, 210, 0, 0, november_date(1)),
    (20, 2, 140, 310, 140, 0, 0, 100, 0, november_date(1)),
    (30, 3, 0, 50, 0, 0, 0, 0, 0, november_date(1)),
    (10, 1, 7, 0, 0, 0, 0, 0, 0, november_date(2)),
    (11, 1, 0, 80, 0, 0, 0, 80, 0, november_date(2)),
    (30, 3, 80, 0, 80, 0, 80, 0, 0, november_date(2)),
    (11, 1, 240, 0, 0, 0, 240, 0, 0, november_date(3)),
    (20, 2, 0, 240, 0, 0, 0, 0, 0, november_date(3)),
    (20, 2, 20, 0, 0, 0, 20, 0, 20, november_date(4)),
    (30, 3, 0, 20, 0, 20, 0, 0, 0, november_date(4)),
    (10, 1, 4, 4, 4, 0, 4, 0, 0, november_date(5)),
]

_EXPECTED_CLIENT_TOTALS = {
    1: {1: 500, 2: 87, 3: 240, 5: 8},
    2: {1: 450, 3: 240, 4: 20},
    3: {1: 50, 2: 80, 4: 20},
}

EXPECTED_MARTS = {
    tables.PAYMENTS_MART.name: EXPECTED_PAYMENTS,
    tables.ACCOUNT_MART.name: [
        (
            account_id,
            account_num,
            open_date,
            client_id,
            CLIENTS[client_id - 1][1],
            row[2] + row[3],
            row[-1],
        )
        for row in EXPECTED_PAYMENTS
        for account_id, account_num, client_id, open_date in ACCOUNTS
        if account_id == row[0]
    ],
    tables.CLIENT_MART.name: [
        (*client, total, november_date(day))
        for client in CLIENTS
        for day, total in _EXPECTED_CLIENT_TOTALS[client[0]].items()
    ],
}


def write(data_dir: Path, postings=POSTINGS, params=PARAMS) -> str:
    """Write the bank tables to ``data_dir``, optionally overriding the postings or masks."""
    rows_by_table = {
        tables.CLIENTS.name: CLIENTS,
        tables.ACCOUNTS.name: ACCOUNTS,
        tables.RATES.name: RATES,
        tables.PARAMS.name: params,
        tables.POSTINGS.name: postings,
    }
    return odd_tables.write(data_dir, rows_by_table)


def write_source_csvs(source_dir: Path) -> str:
    """Write the bank data as CSV files, one directory per dataset."""
    datasets = {
        "client": ("ClientId;ClientName;Type;Form;RegisterDate", CLIENTS),
        "account": ("AccountId;AccountNum;ClientId;DateOpen", ACCOUNTS),
        "operation": ("AccountDB;AccountCR;DateOp;Amount;Currency;Comment", POSTINGS),
        "rate": ("Currency;Rate;RateDate", RATES),
        "params": ("ParamName;Value", PARAMS),
    }
    for dataset, (header, rows) in datasets.items():
        lines = (";".join(str(value or "") for value in row[:6]) for row in rows)
        write_lines(source_dir / dataset / "part.csv", header, *lines)
    return str(source_dir)


def assert_expected_marts(spark, root) -> None:
    """Assert that the three marts under ``root`` match the hand-computed rows."""
    for mart in tables.MARTS:
        assert_same_rows(mart.read(spark, root), EXPECTED_MARTS[mart.name])
