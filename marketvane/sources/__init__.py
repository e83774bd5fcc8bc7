"""Data sources and sinks: input tables, configuration, topics and the store."""
