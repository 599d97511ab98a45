"""daybook: Spark jobs for daily-snapshot loan books.

The package turns raw warehouse snapshots, schedule captures, customer master
captures, a posting feed and collateral documents into clean, deduplicated and
aggregated tables. Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark's native expressions, so Catalyst can push filters into the
scan, prune columns and plan the shuffles.

Layout:

- ``daybook.functions``: column expressions (money text, dates, flags, hashing).
- ``daybook.operators``: table operators (columns, filters, versions, sampling,
  sets, statistics, multi-value fields, calendar spines).
- ``daybook.sources``: declared table schemas, readers, partitioned stores and
  database connectors.
- ``daybook.plans``: end-to-end jobs over the loan-book tables.
- ``daybook.streaming``: Structured Streaming jobs for feeds and landing folders.
"""

__version__ = "0.1.0"
