"""End-to-end jobs over a folder of tables: each takes (spark, root) and returns a DataFrame.

Jobs that write (snapshots, bronze tables, alert tables, exports) write
under the session's shared work folder and return what they read back.
Modules also hold reference SQL (DuckDB dialect, tables as views under
their names) stating what a job returns, used by the test suite.
"""
