"""Batch reports.

Each report is a DataFrame transformation plus an entry point that takes ``(spark, data_dir)``
and runs it on the stored tables. ``sql/`` contains reference SQL implementations of the exact
(non-approximate) reports, which the tests compare against.
"""
