"""Retail price analytics on Spark: from scraped CSV snapshots to a validated star schema."""

__version__ = "0.1.0"
