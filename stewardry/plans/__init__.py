"""Jobs that persist tables, reports or models under ``settings.output_dir``.

Each job takes ``(spark, data_dir, settings)``, runs eagerly, and returns a DataFrame describing the work done.
"""
