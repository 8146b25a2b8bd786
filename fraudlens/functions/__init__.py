"""Row-level rules, written as Spark SQL expressions.

Each function takes and returns SQL strings, for use in ``selectExpr``, ``where`` or ``F.expr``. An expression of any
size is therefore sent to the JVM in a single call, which keeps planning time low for each micro-batch. The expressions
are independent of the session time zone, locale and ANSI mode.
"""
