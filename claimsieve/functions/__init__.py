"""Column expressions shared by the operators.

Arguments given as ``str`` are column names or Spark SQL expressions.
"""
