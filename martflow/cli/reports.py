"""Read-only subcommands."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from martflow.cli.bank import DELIVERY, PERIOD
from martflow.cli.commands import (
    INPUT_ROOT,
    Commands,
    argument,
    period_of,
    present,
    result_arguments,
)
from martflow.plans import audits, marts_sql
from martflow.plans.ledger import Ledger
from martflow.queries.catalog import all_queries
from martflow.sources import inference
from martflow.sources.delimited import read_line_table
from martflow.sources.tables import ACCOUNT_MART, CLIENT_MART

commands = Commands()

_QUERIES = all_queries()


@commands.taking(
    argument("name", "one of: %(choices)s", choices=_QUERIES, metavar="name"),
    INPUT_ROOT,
    result_arguments,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query."""
    present(_QUERIES[options.name](spark, options.input_root), options)


@commands.taking(
    INPUT_ROOT, argument("statement", "a Spark SQL query"), result_arguments
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run an ad hoc SQL query against the bank table views."""
    marts_sql.create_views(spark, options.input_root)
    present(spark.sql(options.statement), options)


@commands.taking(
    INPUT_ROOT,
    argument("mart_root", "the folder that holds the marts"),
    PERIOD,
    result_arguments,
)
def reconcile_marts(spark: SparkSession, options: Namespace) -> None:
    """Reconcile stored marts against the ledger for each day."""
    period = period_of(options)
    marts = (
        mart.read(spark, options.mart_root) for mart in (ACCOUNT_MART, CLIENT_MART)
    )
    filtered_marts = (mart.where(period.holds("cutoff_dt")) for mart in marts)
    ledger = Ledger.read(spark, options.input_root).within(period)
    present(audits.reconcile(ledger, *filtered_marts).orderBy("cutoff_dt"), options)


@commands.taking(
    DELIVERY,
    argument("datasets", "the subfolders to look at", nargs="+"),
    argument("--separator", "the character between fields", default=";"),
    result_arguments,
)
def infer_schemas(spark: SparkSession, options: Namespace) -> None:
    """Infer the column names and types of a delivery's CSV files."""
    lines = read_line_table(spark, options.delivery, options.datasets)
    schemas = inference.infer_schemas(lines, options.separator, {})
    present(schemas.orderBy("dataset", "column_no"), options)
