"""Preparing text corpora for language-model training.

One module per operator: exact, line and near-duplicate removal, quality rules
and a quality classifier, toxicity scores, subword encoding, sequence packing,
web archives and licence scans. Each operator takes DataFrames and column
names; the ``*_job(spark, tables_dir)`` functions run it over a whole table.
"""
