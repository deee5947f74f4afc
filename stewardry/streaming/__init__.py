"""Streaming queries over the input folders. Each takes ``(spark, data_dir, settings)`` and returns its output table.

A stream processes the files added since its last run with the same output folder, then stops; with
``settings.trigger_interval`` it keeps running. The logs contain duplicates and very late data, so no
stream uses a watermark: results are independent of arrival order, batching and restarts.
"""
