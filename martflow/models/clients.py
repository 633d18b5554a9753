"""Client segmentation and classification based on payment behaviour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, lit, when

from martflow.functions.expressions import named_columns
from martflow.operators.lookup import join_unskewed
from martflow.plans.conversion import convert_asof
from martflow.plans.ledger import Ledger, explode_sides
from martflow.plans.rules import BUSINESS_TYPES, INDIVIDUAL_TYPES
from martflow.runtime.workspace import materialize

ACTIVITY_COLUMNS = (
    "log_debit_count",
    "log_credit_count",
    "log_debit_amt",
    "log_credit_amt",
)


def segment_clients(ledger: Ledger, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Cluster clients with k-means on their log-scaled debit and credit counts and amounts."""
    totals = _client_totals(
        ledger.priced(), ledger.owners, count="1", amt="abs(amount_rub)"
    )
    log_exprs = (
        f"log1p({name.removeprefix('log_')}) AS {name}" for name in ACTIVITY_COLUMNS
    )
    activity = materialize(totals.selectExpr("client_id", *log_exprs), "activity")
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    features = activity.withColumn(
        "features", array_to_vector(array(*ACTIVITY_COLUMNS))
    )
    estimator = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    )
    return estimator.fit(features).transform(features).drop("features")


def individual_scores(ledger: Ledger, train_filter: Column) -> DataFrame:
    """Predict the probability that each active client is an individual, using only postings.

    Trains a logistic regression on the active clients of known type that match ``train_filter`` on
    the client table. Returns all other active clients, with ``is_individual`` where it is known.
    """
    client_type = col("client_type")
    is_individual = when(client_type.isin(*INDIVIDUAL_TYPES), True).when(
        client_type.isin(*BUSINESS_TYPES), False
    )
    labels = ledger.clients.select(
        "client_id",
        is_individual.alias("is_individual"),
        when(train_filter, is_individual.cast("double")).alias("label"),
    )
    clients = materialize(
        join_unskewed(_behaviour_features(ledger), labels, "client_id"), "behaviour"
    )
    clients = clients.withColumn("features", array_to_vector(col("behaviour")))
    train_df = clients.where("label IS NOT NULL")
    unlabelled_df = clients.where("label IS NULL")

    positive_rate = train_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        scored = unlabelled_df.withColumn(
            "score", lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        model = LogisticRegression(maxIter=20, regParam=0.01, tol=1e-4).fit(train_df)
        scored = model.transform(unlabelled_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    return scored.select("client_id", "is_individual", "score")


def _behaviour_features(ledger: Ledger) -> DataFrame:
    """Compute debit and credit posting counts and amount statistics for each active client."""
    converted = convert_asof(ledger.postings, ledger.rates, "left")
    totals = _client_totals(
        converted.selectExpr("*", "log1p(abs(double(amount) * double(rate))) AS size"),
        ledger.owners,
        count="1",
        priced="int(size IS NOT NULL)",
        size="size",
        square="size * size",
        even="int(double(amount) % 100 = 0)",
    )
    feature_exprs = []
    for side in ("debit", "credit"):
        mean = f"try_divide({side}_size, {side}_priced)"
        feature_exprs += [
            f"log1p({side}_count)",
            f"double({side}_priced = 0)",
            mean,
            f"sqrt(abs(try_divide({side}_square, {side}_priced) - {mean} * {mean}))",
            f"try_divide({side}_even, {side}_count)",
        ]
    features_sql = ", ".join(f"coalesce({expr}, 0)" for expr in feature_exprs)
    return totals.selectExpr("client_id", f"array({features_sql}) AS behaviour")


def _client_totals(
    postings: DataFrame, owners: DataFrame, **measures: str
) -> DataFrame:
    """Sum measures per client as ``debit_<name>`` and ``credit_<name>``, pre-aggregating by account."""
    sum_exprs = {
        f"{side}_{name}": f"coalesce(sum({expr}) FILTER (WHERE {side_filter}), 0)"
        for side, side_filter in (("debit", "is_debit"), ("credit", "NOT is_debit"))
        for name, expr in measures.items()
    }
    account_totals = (
        explode_sides(postings).groupBy("account_id").agg(*named_columns(**sum_exprs))
    )
    with_owners = join_unskewed(account_totals, owners, "account_id")
    return with_owners.groupBy("client_id").agg(
        *named_columns(**{name: f"sum({name})" for name in sum_exprs})
    )
