"""Data sources and sinks: tables, topics, the raw zone, the serving store and the catalog."""
