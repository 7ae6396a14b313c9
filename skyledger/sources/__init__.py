"""Data sources and sinks: captured datasets, the JSON lake and the warehouse."""
