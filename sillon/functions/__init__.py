"""Row-level expression builders.

Each function takes and returns Spark SQL strings, so expressions can be nested and passed directly
to ``selectExpr``, ``where`` or ``expr``. All expressions are evaluated in the JVM.
"""
