"""DuckDB SQL fragments and common table expressions (CTEs) shared by several queries."""

from __future__ import annotations

from martflow.sources.delimited import CsvLayout

POSTING_FIELDS = "account_db, account_cr, date_op, amount, currency, op_comment"
IN_MART_PERIOD = "date_op BETWEEN DATE '2020-11-01' AND DATE '2020-11-05'"
HAS_POSTING_DATE = "date_op IS NOT NULL"
PICKUP_MONTH = "date_trunc('month', tpep_pickup_datetime)::DATE"
IN_TRIP_MONTHS = (
    "tpep_pickup_datetime >= '2021-01-01' AND tpep_pickup_datetime < '2021-08-01'"
)

QUOTES = """
quotes AS (
    SELECT currency, rate_date, max(rate) AS rate, min(rate) AS lowest_rate, count(*) AS quote_count
    FROM fx_rate
    WHERE currency IS NOT NULL AND rate IS NOT NULL AND rate_date IS NOT NULL
    GROUP BY ALL
)"""

OWNERS = "owners AS (SELECT * FROM bank_account JOIN bank_client USING (client_id))"

_CYRILLIC_UPPER_HALF = bytes(range(128, 256)).decode("windows-1251", errors="replace")

FILE_MASKS = rf"""
file_texts AS (
    SELECT file_name, param_name,
           CASE WHEN file_charset = 'windows-1251' THEN array_to_string([
               if(code < 128, chr(code), '{_CYRILLIC_UPPER_HALF}'[code - 127])
               FOR code IN [('0x' || xx)::INT FOR xx IN regexp_extract_all(hex(file_bytes), '..')]
           ], '') ELSE decode(file_bytes) END AS content
    FROM mask_files
),
file_masks AS (
    SELECT file_name, generate_subscripts(entries, 1)::INT AS entry_no, param_name,
           unnest(entries) AS param_value
    FROM (
        SELECT *, regexp_extract_all(content, '[^, \t\r\n]([^,]*[^, \t\r\n])?') AS entries
        FROM file_texts
    )
)"""


def round_money(amount: str, precision: int = 18) -> str:
    """Return SQL that rounds an amount to two decimal places, treating null as 0."""
    return f"round(coalesce({amount}, 0), 2)::DECIMAL({precision}, 2)"


def matches_mask(
    list_name: str, masks: str = "calc_params", text: str = "op_comment"
) -> str:
    """Return SQL testing ``text`` against the mask list named by the ``list_name`` expression."""
    return f"EXISTS (FROM {masks} m WHERE m.param_name = {list_name} AND {text} LIKE m.param_value)"


def contains_fragment(list_name: str, masks: str = "calc_params") -> str:
    """Return SQL testing whether the comment contains any mask in the list, with ``%`` removed."""
    fragment = "replace(m.param_value, '%', '')"
    predicate = f"{fragment} <> '' AND contains(op_comment, {fragment})"
    return f"EXISTS (FROM {masks} m WHERE m.param_name = {list_name} AND {predicate})"


def ledger_ctes(condition: str) -> str:
    """Build the ``legs``, ``account_days`` and ``client_days`` CTEs from the filtered postings."""
    return f"""{QUOTES}, {OWNERS},
priced AS (
    SELECT o.*, q.rate, q.rate_date, coalesce(amount, 0)::DECIMAL(25, 2) * q.rate AS roubles
    FROM (FROM bank_operation WHERE {condition}) o
    ASOF JOIN quotes q ON o.currency = q.currency AND o.date_op >= q.rate_date
),
legs AS (
    SELECT s.*, own.client_id, own.account_num, own.client_type,
           other.client_id AS other_client_id, other.account_num AS other_account_num,
           other.client_type AS other_client_type
    FROM (
        SELECT 'debit' AS side, account_db AS account_id, account_cr AS other_id, * FROM priced
        UNION ALL
        SELECT 'credit', account_cr, account_db, * FROM priced
    ) s
    JOIN owners own ON own.account_id = s.account_id
    LEFT JOIN owners other ON other.account_id = s.other_id
),
account_days AS (
    SELECT account_id, client_id, date_op AS cutoff_dt,
           {round_money("sum(roubles) FILTER (side = 'debit')")} AS payment_amt,
           {round_money("sum(roubles) FILTER (side = 'credit')")} AS enrollement_amt,
           (payment_amt + enrollement_amt)::DECIMAL(18, 2) AS total_amt
    FROM legs
    GROUP BY account_id, client_id, date_op
),
client_days AS (
    SELECT client_id, cutoff_dt, {round_money("sum(total_amt)")} AS total_amt
    FROM account_days
    GROUP BY ALL
)"""


def split_lines(lines_table: str, separator: str) -> str:
    """Return a query that splits each raw line into a list of unquoted ``fields``."""
    field_pattern = f"""{separator}("([^"]|"")*"|[^{separator}]*)"""
    return f"""
    SELECT *, [
        if(part LIKE '"%"', replace(part[2:-2], '""', '"'), part)
        FOR part IN regexp_extract_all('{separator}' || line_text, '{field_pattern}', 1)
    ] AS fields
    FROM {lines_table}"""


def parse_records(layout: CsvLayout, lines_table: str) -> str:
    """Return a query that parses one dataset's data lines into typed columns."""
    columns = ", ".join(
        f"{_cast_field(f'fields[{position}]', sql_type)} AS {name}"
        for position, (name, sql_type) in enumerate(layout.columns.items(), start=1)
    )
    return f"""
    SELECT {columns}, file_name, line_no, line_text, fields
    FROM ({split_lines(lines_table, layout.separator)})
    WHERE dataset = '{layout.dataset}' AND line_no <> 1 AND line_text <> ''"""


def latest_records(layout: CsvLayout, lines_table: str, key: str) -> str:
    """Like ``parse_records``, but deduplicate to the latest record for each non-null key."""
    return f"""
    SELECT {", ".join(layout.columns)} FROM ({parse_records(layout, lines_table)})
    WHERE {key} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY file_name DESC, line_no DESC) = 1"""


def price_ctes(trips_table: str = "trips", group: str = "NULL") -> str:
    """Build the ``all_prices``, ``bounded`` (per-group deciles) and ``kept`` (trimmed) CTEs."""
    return f"""
all_prices AS (
    SELECT *, CASE WHEN trip_distance <> 0 AND isfinite(total_amount / (trip_distance * 1.6093))
                   THEN total_amount / (trip_distance * 1.6093) END AS amount_per_km
    FROM {trips_table}
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY amount_per_km) AS place_no,
           count(*) OVER (PARTITION BY {group}) AS price_count
    FROM all_prices
    WHERE amount_per_km IS NOT NULL
),
bounded AS (
    SELECT *,
           max(if(place_no = (price_count + 9) // 10, amount_per_km, NULL)) OVER peers AS low_bound,
           max(if(place_no = (9 * price_count + 9) // 10, amount_per_km, NULL)) OVER peers
               AS high_bound
    FROM placed
    WINDOW peers AS (PARTITION BY {group})
),
kept AS (FROM bounded WHERE amount_per_km > low_bound AND amount_per_km < high_bound)"""


def _cast_field(field: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({field}, '')"
    if sql_type == "date":
        return (
            f"if(length({field}) = 10, try_strptime({field}, '%Y-%m-%d')::DATE, NULL)"
        )
    if sql_type == "timestamp_ntz":
        return f"if(length({field}) = 19, try_strptime({field}, '%Y-%m-%d %H:%M:%S'), NULL)"
    pattern = (
        r"[+-]?\d+"
        if sql_type.endswith("int")
        else r"[+-]?\d+([.,]\d+)?([eE][+-]?\d+)?"
    )
    cast_expr = f"TRY_CAST(replace({field}, ',', '.') AS {sql_type})"
    return f"if(regexp_full_match({field}, '{pattern}'), {cast_expr}, NULL)"
