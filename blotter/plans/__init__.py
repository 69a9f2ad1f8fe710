"""Batch jobs: download, clean, load, refresh and backfill.

Each job has an entry point that takes its inputs and a store. A companion function with the signature
``(spark, data_dir)`` runs the job on the tables in ``data_dir`` against a temporary store and returns
the result as a DataFrame, without modifying ``data_dir``.
"""
