"""End-to-end jobs over a folder of tables, each a function of (spark, folder).

Each job reads its input tables, runs the operators and returns the result
as a DataFrame.  Where a result can be stated in SQL, the module keeps a
reference query beside the job (``*_SQL``) for checking it with DuckDB over
the same tables.
"""
