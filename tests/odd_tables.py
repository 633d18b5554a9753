"""Small input tables of edge-case rows. All data is synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martflow.sources import tables
from martflow.sources.tables import Table

INPUT_TABLES = (
    tables.CLIENTS,
    tables.ACCOUNTS,
    tables.POSTINGS,
    tables.RATES,
    tables.PARAMS,
    tables.MASK_ARCHIVE,
    tables.TRIPS,
    tables.ZONES,
    tables.BANK_LINES,
    tables.TRIP_LINES,
    tables.LOOKUP_LINES,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,6)": pa.decimal128(12, 6),
}

NAMES = ['ООО "Ромашка; и Ко"', " Иванов ", "Иванов", "щ" * 900, "a\\", None]
CLIENT_TYPES = ["Ф", "ФЛ", "Ю", "ЮЛ", "ф", "Ф ", None]
ACCOUNT_NUMBERS = [
    "40702810000000000001",
    "40802810000000000002",
    "40817810000000000003",
    "00040702000000000004",
    " 40702810000000000005",
    "40702",
    "4080",
    None,
]
AMOUNTS = [
    "0.01",
    "0.03",
    "-0.01",
    "0.00",
    "100.00",
    "12345.67",
    "9999999.99",
    "-1000000000.00",
]
CURRENCIES = ["RUB"] * 6 + ["USD", "USD", "HLF", "CHF", "rub", "USD ", "XXX", None]
COMMENTS = [
    "молоко и сыр",
    "МОЛОКО",
    "мoлoкo",
    "за а\\м",
    "за а/м",
    "сельская\nпродукция",
    "сельскпрод",
    "транспортное средство",
    "обеды",
    "обеды\n",
    "за м🐝д весной",
    "за м_д весной",
    "за мёёд весной",
    'скидка 5%; "акция" (4x4+)',
    "сыр " + "и так далее " * 400 + "а\\м",
    "",
    None,
]
MASKS = [
    ("list1", "%а\\м%"),
    ("list1", "%трансп%средс%"),
    ("list1", "%(4x4+)"),
    ("list1", "%а\\м%"),
    ("list1", None),
    ("list2", "%молок%"),
    ("list2", "%сельск%прод%"),
    ("list2", "%сыр%"),
    ("list2", "% м_д %"),
    ("list2", "обеды"),
    ("list2", ""),
    ("list2 ", "%скидка%"),
    ("everything", "%"),
    ("nothing", None),
    (None, "%за%"),
]


def write(data_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir``. Tables missing from ``rows_by_table`` are empty."""
    for table in INPUT_TABLES:
        write_parquet_file(
            Path(table.path(data_dir)), table, rows_by_table.get(table.name, [])
        )
    return str(data_dir)


def write_parquet_file(path: Path, table: Table, rows: Sequence[tuple]) -> None:
    """Write one Parquet file, padding rows shorter than the schema with nulls."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def generate_table_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with nulls, duplicates, orphaned keys, skew and malformed lines."""
    rng = random.Random(seed)
    zones = [
        (1, "Северный", "Café, du port", "A"),
        (2, "Южный", None, "B"),
        (3, None, "x", None),
    ]
    return {
        tables.CLIENTS.name: _generate_clients(rng, range(1, 13)),
        tables.ACCOUNTS.name: _generate_accounts(rng, range(101, 131)),
        tables.POSTINGS.name: _generate_postings(rng),
        tables.RATES.name: _generate_rates(),
        tables.PARAMS.name: MASKS,
        tables.MASK_ARCHIVE.name: [
            (
                "a b+c%.txt",
                "list1",
                "utf-8",
                " %а/м% ,\r\n, %а\\м%,%(4x4+)%,%,".encode(),
            ),
            (
                "_x/001",
                "list2",
                "windows-1251",
                "%мёёд%,\t%сыр%, %сыр%,% м_д %".encode("cp1251"),
            ),
            ("empty", "list2", "koi8-r", b""),
        ],
        tables.TRIPS.name: _generate_trips(rng),
        tables.ZONES.name: zones,
        tables.BANK_LINES.name: _generate_raw_bank_rows(rng),
        tables.TRIP_LINES.name: _generate_raw_trip_rows(rng),
        tables.LOOKUP_LINES.name: [
            *_build_raw_file_rows(
                "r.csv",
                "rate",
                "Currency;Rate;RateDate",
                _format_csv_lines(rng, _generate_rates(), ";"),
            ),
            *_build_raw_file_rows(
                "p.csv",
                "params",
                "ParamName;Value",
                [*_format_csv_lines(rng, MASKS, ";"), "x", 'y;""'],
            ),
            *_build_raw_file_rows(
                "z.csv",
                "zone",
                "LocationID,Borough,Zone,ServiceZone",
                _generate_zone_lines(rng, zones),
            ),
        ],
    }


def _random_date(rng: random.Random) -> date | None:
    return rng.choice([None, *(date(2020, 10, 30) + timedelta(n) for n in range(8))])


def _generate_clients(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    legal_forms = ["ООО", "ИП", None]
    dates = [date(2020, 3, 2), date(2020, 8, 1), None]
    return [
        (n, *map(rng.choice, (NAMES, CLIENT_TYPES, legal_forms, dates))) for n in ids
    ]


def _generate_accounts(rng: random.Random, ids: Sequence[int]) -> list[tuple]:
    client_ids = [*range(1, 12), *[1] * 5, 99, None]
    return [
        (
            n,
            rng.choice(ACCOUNT_NUMBERS),
            2 if n == 101 else rng.choice(client_ids),
            _random_date(rng),
        )
        for n in ids
    ]


def _generate_postings(rng: random.Random) -> list[tuple]:
    account_ids = [*range(101, 128), 999, None]
    load_times = [None, datetime(2020, 11, 4, 23, 59, 59), datetime(2020, 11, 5)]
    rows = [
        (
            rng.choice(account_ids),
            rng.choice([101, rng.choice(account_ids), rng.choice(account_ids)]),
            _random_date(rng),
            rng.choice([*map(Decimal, AMOUNTS), None]),
            rng.choice(CURRENCIES),
            rng.choice(COMMENTS),
            rng.choice(load_times),
        )
        for _ in range(400)
    ]
    late_arrival = (
        102,
        103,
        date(2020, 11, 2),
        Decimal("0.01"),
        "HLF",
        "сыр",
        datetime(2020, 11, 10),
    )
    prior_period_posting = (128, 129, date(2020, 10, 30), Decimal(5), "RUB", None, None)
    return [*rows, *rng.sample(rows, 30), *[late_arrival] * 101, prior_period_posting]


def _generate_rates() -> list[tuple]:
    quotes = [
        ("RUB", "1", 1),
        ("USD", "70.123456", 31),
        ("USD", "80", 33),
        ("USD", "81.5", 33),
        ("USD", "81.5", 33),
        ("USD", None, 35),
        ("USD", "90", 45),
        ("USD", "99", None),
        ("HLF", "0.5", 2),
        ("CHF", "85", 34),
        (None, "2", 3),
    ]
    return [
        (
            currency,
            rate and Decimal(rate),
            day_offset and date(2020, 9, 30) + timedelta(day_offset),
        )
        for currency, rate, day_offset in quotes
    ]


def _generate_trips(rng: random.Random) -> list[tuple]:
    boundary_times = [
        datetime(2020, 12, 31, 23, 59, 59),
        datetime(2021, 1, 1),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 7, 1),
        datetime(2021, 7, 31, 23, 59, 59),
        datetime(2021, 8, 1),
        None,
    ]
    rows = []
    for _ in range(400):
        random_time = datetime(2021, 1, 1) + timedelta(
            seconds=rng.randrange(212 * 86_400)
        )
        pickup = rng.choice([random_time, random_time, rng.choice(boundary_times)])
        dropoff = pickup and pickup + timedelta(seconds=rng.randrange(-100, 4_000))
        miles = rng.choice(
            [*[rng.randrange(1, 900) / 100] * 20, 0.0, -1.5, 1e5, None, math.nan]
        )
        total = rng.choice(
            [*[rng.randrange(-300, 9_000) / 100] * 20, 0.0, None, math.inf]
        )
        if rng.random() < 0.2:
            miles, total = 1.0, 3.3
        location_ids = [
            rng.choice([1, 1, 1, 2, 3, None, *range(4, 15)]) for _ in range(2)
        ]
        charges = (total, 0.5, 0.5, 0.0, 0.0, 0.3, total, None)
        rows.append(
            (
                1,
                pickup,
                dropoff,
                None,
                miles,
                rng.choice([1, 1, 2]),
                "N",
                *location_ids,
                1,
                *charges,
            )
        )
    return rows + rows[:10]


def _format_csv_lines(
    rng: random.Random, rows: Sequence[tuple], separator: str
) -> list[str]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        if isinstance(value, Decimal) and rng.random() < 0.5:
            text = text.replace(".", ",")
        needs_quotes = separator in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return [separator.join(map(format_field, row)) for row in rows]


def _build_raw_file_rows(
    file_name: str, dataset: str, header: str, lines: Sequence[str]
) -> list[tuple]:
    return [
        (file_name, line_no, dataset, text)
        for line_no, text in enumerate([header, *lines], start=1)
    ]


def _generate_zone_lines(rng: random.Random, zones: Sequence[tuple]) -> list[str]:
    return [
        *_format_csv_lines(rng, [*zones, zones[0]], ","),
        "Z9,a,b,c,surplus",
        "",
        "7,short",
    ]


def _generate_raw_bank_rows(rng: random.Random) -> list[tuple]:
    edge_case_lines = [
        "",
        "  ",
        "101;102",
        "101;102;2020-11-02;5;RUB;a;surplus",
        "#ССЫЛКА;102;2020-11-02;5;RUB;",
        "101;9223372036854775808;2020-11-02;5;RUB;",
        "101; 102;2020-11-02;5;RUB;",
        "101;102;2020-02-30;5;RUB;",
        "101;102;02.11.2020;5;RUB;",
        "101;102;2020-11-02;12р50;RUB;",
        "101;102;2020-11-02;1,005;RUB;",
        '"101";"102";"2020-11-02";"5,5";"RUB";"в кавычках; ""всё"""',
    ]
    postings = (
        _format_csv_lines(rng, [row[:6] for row in _generate_postings(rng)], ";")
        + edge_case_lines
    )
    header = "AccountDB;AccountCR;DateOp;Amount;Currency;Comment"
    rows = _build_raw_file_rows("op.csv", "operation", header, postings)
    # The file name that sorts last takes precedence, even though its directory path sorts first.
    for name in ("a.csv.1", "a.csv"):
        clients = _format_csv_lines(
            rng, _generate_clients(rng, [*range(1, 9), 20, 3, None]), ";"
        )
        accounts = _format_csv_lines(
            rng, _generate_accounts(rng, [*range(101, 125), 105]), ";"
        ) + ["?;1;2.5", "126"]
        rows += _build_raw_file_rows(
            f"c/{name}", "client", "ClientId;ClientName;Type;Form;RegisterDate", clients
        )
        rows += _build_raw_file_rows(
            f"a/{name}", "account", "AccountId;AccountNum;ClientId;DateOpen", accounts
        )
    rng.shuffle(rows)
    return rows


def _generate_raw_trip_rows(rng: random.Random) -> list[tuple]:
    lines = _format_csv_lines(rng, _generate_trips(rng), ",")
    unparseable_line = "1,2021-03-05 10:00:00,unknown,two,3.1 mi,1,N,1,Z17"
    malformed_lines = ["", unparseable_line, f"{lines[0]},9", "1,2021-3-5"]
    header = ",".join(tables.TRIPS.columns)
    parts = [lines[:150], lines[150:300], lines[300:] + malformed_lines]
    return [
        row
        for n, part in enumerate(parts)
        for row in _build_raw_file_rows(f"t{n}.csv", "trip", header, part)
    ]
