"""Cross-batch deduplication without a watermark, for jobs that accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.functions.times import date_key, month_key
from shelfledger.models.staging import observation
from shelfledger.operators.partitioning import list_partitions
from shelfledger.sources.target import Draft


def append_new_observations(
    draft: Draft, table: str, observations_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Append and return the observations that are not already in ``table``.

    ``source_df`` holds the timestamped rows that ``observations_df`` was derived from. Only its
    months are scanned, and only stored observations on its dates are shuffled.
    """
    observed_date_key = date_key("observed_at")
    date_keys = list_partitions(source_df, observed_date_key)
    existing_df = (
        draft.read(table, {key // 100 for key in date_keys}, like=observations_df)
        .filter(observed_date_key.isin(date_keys))
        .select(observation().alias("seen"))
    )
    new_df = observations_df.join(
        existing_df, observation() == col("seen"), "left_anti"
    )
    return draft.append(table, new_df, month_key("observed_at"))
