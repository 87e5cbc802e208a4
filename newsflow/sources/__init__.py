"""Data sources and sinks: datasets, versioned tables, topics, databases and the web."""
