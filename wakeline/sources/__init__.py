"""Data sources and sinks: stored tables, topics, lookup files and exports."""
