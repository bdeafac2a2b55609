"""Dashboard metrics, trends and tables.

If a `warehouse` directory is given, a report reads the stored tables and does not need `source`.
Otherwise it derives the same rows from the landing zone.
"""
