"""Batch jobs that populate a warehouse: extract, clean, load, publish, and the daily pipeline.

Functions that take a ``Warehouse`` are the jobs themselves. Those that take ``(spark, folder)``
run a job from raw Parquet tables into a scratch warehouse and return its output.
"""
