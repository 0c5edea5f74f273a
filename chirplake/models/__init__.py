"""Spark ML models trained on the silver layer."""
