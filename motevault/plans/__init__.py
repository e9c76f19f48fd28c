"""Predefined queries over a folder of input tables.

Every plan is a function ``(spark, tables) -> DataFrame``. Plans that run a job write to a new
scratch folder unless ``output`` is given. Each module has a companion ``<module>_sql`` with
equivalent DuckDB queries, which the tests use as a reference for the plans' results.
"""
