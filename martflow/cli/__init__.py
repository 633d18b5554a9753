"""CLI with one subcommand per job. Paths may be local or any URI that Spark can access."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martflow.cli import reports
