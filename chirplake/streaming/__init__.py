"""Structured Streaming jobs that incrementally update the bronze, silver and gold layers."""
