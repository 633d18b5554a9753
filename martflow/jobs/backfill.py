"""Resumable backfill that builds the marts one day at a time.

Progress is tracked with empty marker files at ``_backfill/run=<number>/<date>``. A day is marked
only after it is written to all three marts. Unmarked days are rebuilt from scratch, overwriting any
partial output. Markers are stored inside the payments mart, so a full build also resets them.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import SparkSession

from martflow.jobs.build import rebuild_days
from martflow.periods import Period, date_in
from martflow.plans.ledger import Ledger
from martflow.plans.rules import COUNTERPARTY_RULES, MartRules
from martflow.runtime import files
from martflow.sources.tables import PARAMS, PAYMENTS_MART

log = logging.getLogger(__name__)


def backfill_marts(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    period: Period,
    rules: MartRules = COUNTERPARTY_RULES,
) -> list[date]:
    """Build the days in ``period`` not completed by an earlier run, in order, and return them."""
    completed_days = get_completed_days(spark, output_root)
    pending_days = [day for day in period.days() if day not in completed_days]
    if not pending_days:
        return []

    progress_dir = _progress_dir(output_root)
    run_dir = files.join(
        progress_dir, f"run={len(files.find(spark, progress_dir, 'run=*')) + 1}"
    )
    files.make_folder(spark, run_dir)
    ledger = (
        Ledger.read(spark, input_root)
        .where(date_in("date_op", pending_days))
        .prepared()
    )
    params = PARAMS.read(spark, input_root)
    for day in pending_days:
        rebuild_days(ledger, params, output_root, [day], rules)
        files.touch(spark, files.join(run_dir, day.isoformat()))
        log.info("finished %s in %s", day, output_root)
    return pending_days


def get_completed_days(spark: SparkSession, output_root: str) -> dict[date, int]:
    """Map each completed day to the number of the run that completed it."""
    markers = files.find(spark, _progress_dir(output_root), "run=*/????-??-??")
    parts = (marker.removeprefix("run=").split("/") for marker in markers)
    return {date.fromisoformat(day): int(run) for run, day in parts}


def _progress_dir(output_root: str) -> str:
    return files.join(PAYMENTS_MART.path(output_root), "_backfill")
