"""Structured Streaming jobs that update tables incrementally as deliveries and uploads arrive.

A price row may arrive months late and must still be selected if it is the cheapest, and a single
future-dated outlier would advance a scrape-time watermark past all valid data. Jobs that use scrape
time as event time therefore store their state in tables partitioned by month, and each micro-batch
reads only the affected months. ``weekly`` uses the delivery date as event time, with a watermark.
"""
