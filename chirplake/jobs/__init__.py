"""Batch jobs that compose operators and write to the lake layers."""
