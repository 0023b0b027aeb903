"""Data sources and sinks: snapshots, feeds, CSV directories, JDBC and published tables."""
