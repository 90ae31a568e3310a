"""Streaming jobs.

Each module defines job classes, which run on any feed, and functions taking ``(spark, data_dir)``
that replay a site's recorded feeds through them and return the final result. The ``*_sql`` modules
contain equivalent reference queries in plain SQL.
"""
