"""PySpark jobs that build daily payment ledger marts and taxi trip price reports."""

__version__ = "0.1.0"
