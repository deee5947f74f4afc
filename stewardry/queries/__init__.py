"""Read-only queries over a data estate. Each takes ``(spark, data_dir, settings)`` and returns a DataFrame.

List values are returned as comma-separated strings; the underlying operators return them as arrays.
"""
