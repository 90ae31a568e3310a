"""Batch reports and loads over a site's raw tables.

Each report is a function of ``(spark, data_dir)`` that composes operators. The ``*_sql`` modules
define equivalent queries in plain SQL.
"""
