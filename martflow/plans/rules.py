"""Business rules for the payments mart and the three predefined rule sets."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

# The names of the two mask lists in the parameter table.
VEHICLE_LIST = "list1"
FOOD_LIST = "list2"

# Short and long client type codes for individuals and legal entities.
INDIVIDUAL_TYPES = ("Ф", "ФЛ")
BUSINESS_TYPES = ("Ю", "ЮЛ")

Party = Literal["own", "other"]


@dataclass(frozen=True)
class MartRules:
    """Rules that select the posting sides included in the five conditional measures.

    Attributes:
        tax_section: Account number prefix that selects debits for ``tax_amt``.
        clearing_section: Account number prefix that selects credits for ``clear_amt``.
        section_party: Whether the prefixes apply to the row's own account or its counterparty's.
        individual_types: Client types that select sides for ``fl_amt``.
        individual_party: Whether to check the owner's client type or the counterparty's.
        individual_side: Whether ``fl_amt`` sums debits or credits.
        vehicle_list: ``cars_amt`` sums the debits that match *no* entry in this list.
        food_list: ``food_amt`` sums the credits that match any entry in this list, once each.
        as_fragments: Match entries as literal substrings of the comment instead of as masks.
        cars_need_comment: Exclude debits with a null comment from ``cars_amt``.
    """

    tax_section: str = "40702"
    clearing_section: str = "40802"
    section_party: Party = "other"
    individual_types: tuple[str, ...] = INDIVIDUAL_TYPES
    individual_party: Party = "other"
    individual_side: Literal["debit", "credit"] = "debit"
    vehicle_list: str = VEHICLE_LIST
    food_list: str = FOOD_LIST
    as_fragments: bool = False
    cars_need_comment: bool = False


# Measures use the counterparty's attributes.
COUNTERPARTY_RULES = MartRules()

# Measures use the account's own attributes; ``fl_amt`` sums an individual's credits.
OWN_ACCOUNT_RULES = MartRules(
    section_party="own", individual_party="own", individual_side="credit"
)

# Comments are matched by literal substring; ``fl_amt`` sums an individual's debits.
FRAGMENT_RULES = MartRules(
    individual_party="own", as_fragments=True, cars_need_comment=True
)

RULE_SETS = {
    "counterparty": COUNTERPARTY_RULES,
    "own-account": OWN_ACCOUNT_RULES,
    "fragment": FRAGMENT_RULES,
}
