"""Column expression builders. All expressions run in the JVM, without Python UDFs.

Builders take and return SQL strings for ``selectExpr``, ``where`` or ``expressions.named_columns``.
Spark parses a SQL string in one Py4J call, whereas each ``Column`` operator takes about a dozen.
This adds up because a mart's plan is rebuilt for every backfill day and streaming micro-batch.
"""
