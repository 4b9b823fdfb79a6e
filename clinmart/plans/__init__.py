"""Models, quality suites, investigations, reports and build entry points.

Each plan is a function from DataFrames to a DataFrame.  Where a plan's result
can be stated in SQL, the module also holds that statement as a constant
(``*_SQL``), written against the raw tables, which the test suite runs in
DuckDB and compares with the Spark result.
"""
