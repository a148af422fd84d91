"""Warehouse models: dimensions, bridge tables, facts and the daily customer scorecard.

Each table has a model, which is a DataFrame transformation, and a job named after the table, which
takes ``(spark, source_dir)`` and the options of :class:`routemart.plans.Warehouse`.
"""
