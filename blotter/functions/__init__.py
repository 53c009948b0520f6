"""Column expressions: pure functions from Columns to Columns.

They only build Spark expressions, so every one of them runs inside
whole-stage code generation and can be constant-folded by Catalyst.
"""
