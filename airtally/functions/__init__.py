"""Column-level transformations as Spark SQL expressions.

Each function takes a SQL string, usually a column name, and returns a SQL string, so calls compose
and work in ``selectExpr``, ``where``, ``F.expr`` and ``spark.sql``. A string also reaches the JVM
in one call, whereas a ``Column`` needs a dozen per operator, which adds up to seconds for the
report. The expressions use only built-in functions and never raise on dirty input, regardless of
ANSI mode.
"""
