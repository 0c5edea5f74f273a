"""Data sources and sinks: message logs, bronze stores and partitioned tables."""
