"""The ledger and helpers for splitting postings into debit and credit sides.

A posting debits ``account_db`` and credits ``account_cr``. A side is *valid* if both its account
and that account's client exist. Sides are validated independently, so a payment to an unknown
account is still included for the payer. Postings are not deduplicated.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from martflow.operators.lookup import HotKeys, lookup, lookup_roles, prefilter_dimension
from martflow.periods import Period
from martflow.plans.conversion import priced_postings
from martflow.runtime.sizing import fits_broadcast
from martflow.runtime.workspace import materialize
from martflow.sources.tables import ACCOUNTS, CLIENTS, POSTINGS, RATES

SIDE_NAME = "if(is_debit, 'debit', 'credit') AS side"
_ACCOUNT_COLUMNS = ("account_db", "account_cr")


@dataclass(frozen=True)
class Ledger:
    """Postings and the dimension tables used for currency conversion and owner lookups.

    Attributes:
        owners: The result of ``account_owners``.
        latest_rate: Convert at each currency's latest rate instead of the posting date's rate.
        busy_accounts: Hot account keys to salt in joins, if precomputed from all postings.
    """

    postings: DataFrame
    rates: DataFrame
    owners: DataFrame
    clients: DataFrame
    latest_rate: bool = False
    busy_accounts: HotKeys | None = None

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        rates: DataFrame,
        accounts: DataFrame,
        clients: DataFrame,
    ) -> Ledger:
        """Create a ledger from the four bank tables."""
        return cls(postings, rates, account_owners(accounts, clients), clients)

    @classmethod
    def read(
        cls, spark: SparkSession, root: str, postings: DataFrame | None = None
    ) -> Ledger:
        """Read a ledger from the tables under ``root``, optionally overriding the postings."""
        if postings is None:
            postings = POSTINGS.read(spark, root)
        return cls.of(
            postings, *(table.read(spark, root) for table in (RATES, ACCOUNTS, CLIENTS))
        )

    def with_postings(self, postings: DataFrame) -> Ledger:
        """Return a copy with the given postings and the same dimension tables."""
        return replace(self, postings=postings)

    def where(self, condition: Column | str) -> Ledger:
        """Return a copy with the postings filtered by ``condition``."""
        return self.with_postings(self.postings.where(condition))

    def within(self, period: Period | None) -> Ledger:
        """Filter postings to ``period``, or return the ledger unchanged if it is ``None``."""
        return self if period is None else self.where(period.holds("date_op"))

    def prepared(self) -> Ledger:
        """Materialize rates and owners and sample hot keys once, for reuse across batches."""
        rates = materialize(self.rates, "rates")
        owners = materialize(self.owners, "owners")
        hot_keys = (
            None
            if self.postings.isStreaming
            else HotKeys.among(self.postings, _ACCOUNT_COLUMNS)
        )
        return replace(self, rates=rates, owners=owners, busy_accounts=hot_keys)

    def with_owners_joined(self) -> Ledger:
        """Materialize the owners join for reuse, unless it is small enough to broadcast."""
        if fits_broadcast(self.owners):
            return self
        return replace(self, owners=materialize(self.owners, "owners"))

    def narrowed(self) -> Ledger:
        """Prefilter owners when it is cheap, so a small batch does not shuffle the whole table."""
        account_ids = explode_sides(self.postings).select("account_id")
        return replace(self, owners=prefilter_dimension(self.owners, account_ids))

    def priced(self) -> DataFrame:
        """Return the postings that can be converted to roubles, with ``amount_rub`` added."""
        return priced_postings(self.postings, self.rates, self.latest_rate)


def account_owners(accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Join accounts to their client details, dropping accounts with no matching client."""
    account_details = accounts.select(
        "account_id", "account_num", "date_open", "client_id"
    )
    return lookup(
        account_details, clients.select(*CLIENTS.columns), "client_id", "inner"
    )


def with_parties(
    postings: DataFrame,
    accounts: DataFrame,
    how: str = "left",
    busy: HotKeys | None = None,
) -> DataFrame:
    """Add ``payer`` and ``payee`` structs with the debit and credit rows from ``accounts``."""
    roles = dict(zip(["payer", "payee"], _ACCOUNT_COLUMNS))
    return lookup_roles(postings, accounts, "account_id", roles, how, hot_keys=busy)


def explode_sides(postings: DataFrame) -> DataFrame:
    """Explode each posting into two rows in one scan, adding ``is_debit`` and ``account_id``."""
    sides = postings.selectExpr("*", "explode(array(true, false)) AS is_debit")
    return sides.selectExpr("*", "if(is_debit, account_db, account_cr) AS account_id")


def build_legs(
    postings: DataFrame, owners: DataFrame, busy: HotKeys | None = None
) -> DataFrame:
    """Return one row per valid side, enriched with account and counterparty details.

    Extends the output of ``explode_sides`` with ``other_account_id`` and the ``own`` and ``other``
    structs, which hold the columns of ``owners``. ``other`` is null unless the opposite side is
    also valid. Accounts are joined before the explode, so the join processes half as many rows.
    """
    legs = explode_sides(with_parties(postings, owners, busy=busy)).selectExpr(
        "* EXCEPT (payer, payee)",
        "if(is_debit, account_cr, account_db) AS other_account_id",
        "if(is_debit, payer, payee) AS own",
        "if(is_debit, payee, payer) AS other",
    )
    return legs.where("own IS NOT NULL")


def build_statement_lines(ledger: Ledger) -> DataFrame:
    """Build one statement line per valid side, with its rouble amount, owner and counterparty."""
    owners = ledger.owners.select(
        "account_id", "account_num", "client_id", "client_type"
    )
    return build_legs(ledger.priced(), owners).selectExpr(
        SIDE_NAME,
        "account_id",
        "own.client_id",
        "date_op",
        "amount_rub",
        "op_comment",
        "other_account_id",
        "other.account_num AS other_account_num",
        "other.client_type AS other_client_type",
    )
