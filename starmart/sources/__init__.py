"""Ingestion of the shop's operational tables into Spark."""
