"""End-to-end jobs.

Each job takes a ``SparkSession`` and the root folder holding the input
tables (``<root>/<table>.parquet``) and returns the DataFrame of one business
question. Jobs with side effects (loads, write-backs, exports) write to the
history tables under :func:`commispark.session.warehouse_dir` and return the
rows they wrote.
"""
