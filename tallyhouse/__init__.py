"""Tallyhouse: a marketplace order data warehouse built with PySpark.

CSV exports are staged, cleaned, loaded into a star schema, validated and reported on. Start with
``tallyhouse.plans.daily.run_daily`` and the reports in ``tallyhouse.analytics``.
"""
