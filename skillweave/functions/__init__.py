"""Expressions built from native Spark functions, so that all row processing stays in the JVM.

The most widely used ones are SQL strings for ``selectExpr`` and ``where``: Spark parses a whole SQL expression in
one JVM call, whereas building a ``Column`` takes several calls per expression node.
"""
