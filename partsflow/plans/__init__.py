"""The named jobs.

Each job is a function ``(spark, root, **parameters) -> DataFrame`` that
reads the store's tables under ``root`` and returns its result.  Jobs that
also publish files have a ``write_*`` twin taking an output folder.  Some
jobs carry a DuckDB statement of the same result, used by the tests.
"""
