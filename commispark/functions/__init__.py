"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""
