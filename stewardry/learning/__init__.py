"""Spark ML models trained on the data estate's own labels and lineage."""
