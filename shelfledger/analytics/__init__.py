"""Price analytics built on the star schema.

``valid_prices`` parameters take the valid price observations, and ``daily_prices`` parameters take
the daily snapshot, whether computed on the fly or read from a target.
"""
