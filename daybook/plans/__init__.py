"""End-to-end jobs over the loan-book tables.

Each job comes in two forms: a function over DataFrames that holds the logic,
and a ``*_job(spark, tables_dir, ...)`` function that reads the tables from a
folder with their declared schemas and runs it with default parameters.
"""
