"""partsflow: Spark jobs for a spare-parts store.

The store keeps a product catalog, request lines that move from a cart
through approval to usage and return, an append-only stock ledger,
discussion threads, maintenance jobs, attendance and position pings, and
a log of every submitted form.  Each report and each state change of the
store is written here as a DataFrame job, so it runs for all keys at once
over the whole tables.

Layout:

* ``sources``   typed reads of the raw tables and the file sinks.
* ``functions`` column expressions shared by the jobs (time text, money,
  patterns, form numbers, position payloads).
* ``operators`` DataFrame-in, DataFrame-out building blocks.
* ``plans``     the named jobs: read the tables under a root folder, call
  the operators, return a DataFrame; some also write their outputs.
* ``streaming`` Structured Streaming versions of the live feeds.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
