"""Scalar and aggregate expressions, built as Spark SQL strings.

SQL strings compose like ``Column`` objects, but need a single JVM call instead of one per operator.
This matters for model formulas with hundreds of terms. Arguments are column names or SQL
expressions.
"""
