"""Data sources and sinks: input tables, bucket directories, persisted tables and the LLM endpoint."""
