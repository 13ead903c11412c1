"""Spark MLlib models trained on price history and product descriptions."""
