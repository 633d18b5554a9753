"""Batch jobs that read and write stored data. All are safe to retry after a failure."""
