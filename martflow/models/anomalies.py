"""Anomaly scoring for postings, based on the paying account's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from martflow.functions.expressions import named_columns
from martflow.functions.masks import QUOTED_NAME, normalize_spelling
from martflow.operators.lookup import HotKeys, lookup
from martflow.plans.conversion import convert_asof
from martflow.plans.ledger import Ledger
from martflow.plans.rules import INDIVIDUAL_TYPES
from martflow.runtime.sizing import ensure_parallelism
from martflow.runtime.workspace import materialize, materialize_aggregate
from martflow.sources.tables import POSTING_COLUMNS

# Weight of the peer-group prior in an account's profile, as a pseudo-count of postings.
_PRIOR_POSTINGS = 3
# Variance floor for log amounts. Without it, any change to a standing order would be an outlier.
_MIN_VARIANCE = 0.01
_DEGREES_OF_FREEDOM = 8

_PURPOSE = (
    rf"regexp_replace({normalize_spelling('op_comment')}, r'{QUOTED_NAME}|\PL', '')"
)

_MISSING_FIELDS = """concat_ws(',',
    if(client_id IS NULL, 'payer', NULL), if(date_op IS NULL, 'date', NULL),
    if(amount IS NULL, 'amount', NULL), if(rate IS NULL, 'rate', NULL)
)"""

# Expressions may reference earlier aliases. Account amount statistics are leave-one-out.
_SURPRISES = {
    "weight": f"amounts - 1 + {_PRIOR_POSTINGS}",
    "mean": f"(sizes - size + {_PRIOR_POSTINGS} * peer_size) / weight",
    "mean_square": f"(squares - size * size + {_PRIOR_POSTINGS} * peer_square) / weight",
    "deviation": f"pow(size - mean, 2) / greatest(mean_square - mean * mean, {_MIN_VARIANCE})",
    "tail": f"coalesce(log1p(deviation / {_DEGREES_OF_FREEDOM}), 0)",
    "usual_amount_rub": "round(expm1(mean), 2)",
    "amount_surprise": f"round(tail * {_DEGREES_OF_FREEDOM + 1} / 2, 4)",
    "payee_surprise": "round(greatest(ln(postings / payees / same_payee), 0), 4)",
    "purpose_surprise": "round(greatest(ln(postings / purposes / same_purpose), 0), 4)",
    "record_surprise": "round(if(gaps = '', 0, ln(all_postings / same_gaps)), 4)",
    "score": "round(amount_surprise + payee_surprise + purpose_surprise + record_surprise, 4)",
    "reason": """CASE greatest(amount_surprise, payee_surprise, purpose_surprise, record_surprise)
        WHEN amount_surprise THEN 'amount' WHEN payee_surprise THEN 'payee'
        WHEN purpose_surprise THEN 'purpose' ELSE 'record'
    END""",
}
_OUTPUT_COLUMNS = (
    "usual_amount_rub",
    "amount_surprise",
    "payee_surprise",
    "purpose_surprise",
    "record_surprise",
    "gaps",
    "score",
    "reason",
)


def anomaly_scores(ledger: Ledger) -> DataFrame:
    """Score every posting against its paying account's history, using the available fields.

    Each of the four components is a log-likelihood ratio, where 0 means fully expected:

    * ``amount_surprise``: scores the log amount under a Student's t-distribution fitted to the
      account's other postings. With little history, the fit shrinks toward the peer group
      (individuals, or all other clients). It is 0 for postings without a rouble amount.
    * ``payee_surprise``: how much rarer this payee is than the account's average payee. A new
      payee is therefore not anomalous for an account that pays someone new every time.
    * ``purpose_surprise``: the same for the comment, ignoring numbers, quoted names and spelling.
    * ``record_surprise``: the rarity of postings with the same ``gaps``, the list of missing fields
      among payer, date, amount and rate.

    ``score`` is their sum, and ``reason`` names the largest component. ``usual_amount_rub`` is the
    account's typical posting amount.
    """
    is_individual = col("client_type").isin(*INDIVIDUAL_TYPES).eqNullSafe(True)
    payers = ledger.owners.select(
        col("account_id").alias("account_db"),
        "client_id",
        is_individual.alias("peer_group"),
    )
    hot_payers = HotKeys(ledger.postings, ["account_db"])
    converted = convert_asof(ensure_parallelism(ledger.postings), ledger.rates, "left")
    features = lookup(converted, payers, "account_db", hot_keys=hot_payers).select(
        *POSTING_COLUMNS,
        "client_id",
        "amount_rub",
        expr("coalesce(peer_group, false) AS peer_group"),
        expr(f"{_MISSING_FIELDS} AS gaps"),
        expr("log1p(abs(double(amount) * double(rate))) AS size"),
        expr(f"xxhash64({_PURPOSE}) AS purpose"),
    )
    scored = _with_profiles(materialize(features, "postings")).select(
        "*", *named_columns(**_SURPRISES)
    )
    return scored.select(*POSTING_COLUMNS, "client_id", "amount_rub", *_OUTPUT_COLUMNS)


def _with_profiles(postings: DataFrame) -> DataFrame:
    """Join peer-group, account, payee, purpose and missing-field statistics to each posting."""
    peer_stats = postings.groupBy("peer_group").agg(
        *named_columns(peer_size="avg(size)", peer_square="avg(size * size)")
    )
    amount_aggs = named_columns(
        size_count="count(size)", size_sum="sum(size)", square_sum="sum(size * size)"
    )
    payee_stats = postings.groupBy("account_db", "account_cr").agg(
        *named_columns(same_payee="count(*)"), *amount_aggs
    )
    purpose_stats = postings.groupBy("account_db", "purpose").agg(
        *named_columns(same_purpose="count(*)")
    )
    account_aggs = named_columns(
        postings="sum(same_payee)",
        payees="count(same_payee)",
        purposes="count(same_purpose)",
        amounts="sum(size_count)",
        sizes="sum(size_sum)",
        squares="sum(square_sum)",
    )
    combined_stats = payee_stats.unionByName(purpose_stats, allowMissingColumns=True)
    profiles = {
        ("account_db", "account_cr"): payee_stats,
        ("account_db", "purpose"): purpose_stats,
        ("account_db",): combined_stats.groupBy("account_db").agg(*account_aggs),
    }
    enriched = postings
    for join_keys, profile in profiles.items():
        enriched = lookup(
            enriched,
            profile,
            join_keys,
            null_is_key=True,
            hot_keys=HotKeys(postings, join_keys),
        )
    missing_field_stats = postings.groupBy("gaps").agg(
        *named_columns(same_gaps="count(*)")
    )
    missing_field_stats = materialize_aggregate(
        missing_field_stats.withColumn("all_postings", lit(postings.count())), "gaps"
    )
    enriched = lookup(enriched, missing_field_stats, "gaps", side_table=True)
    return lookup(
        enriched,
        materialize_aggregate(peer_stats, "peers"),
        "peer_group",
        side_table=True,
    )
