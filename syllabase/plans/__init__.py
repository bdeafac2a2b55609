"""Warehouse jobs and reports.

Every job has an entry point `job(spark, source, ...)`, where `source` is the landing directory.
Jobs that write tables also take a `warehouse` directory; if it is omitted, they use an empty
temporary warehouse that lasts until the application exits. Jobs that take `day` load only that
date.
"""
