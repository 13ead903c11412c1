"""Write the fact table on its own, and read prices from a built target for analysis."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from shelfledger.functions.times import month_key
from shelfledger.models.facts import (
    select_fact_columns,
    filter_valid_prices,
    verify_fact_rows,
)
from shelfledger.models.staging import (
    clean_prices_by_listing,
    find_hot_daily_ids,
    get_observation_keys,
)
from shelfledger.models.star import StarSchema
from shelfledger.operators.lookup import join_lookup
from shelfledger.sources.target import Target, Version

HISTORY = "stg_prices"
FACT = "fct_prices"
DIMENSION = "dim_products"
MART = "mart_price_trends"


def history_to_store(raw_price: DataFrame) -> DataFrame:
    """Clean the price history and cluster it by listing, keeping history and fact files small."""
    hot_ids = find_hot_daily_ids(raw_price)
    return hot_ids.unsalted(clean_prices_by_listing(raw_price, hot_ids)).drop(
        "price_date"
    )


def write_fact(target: Target, star: StarSchema) -> DataFrame:
    """Overwrite the fact table, partitioned by month, if it has exactly one row per observation.

    The join input is counted with an observed metric to avoid a second scan.
    """
    input_metrics = Observation()
    history = star.history.observe(input_metrics, count("*").alias("rows"))
    with target.change() as draft:
        fact_df = select_fact_columns(star.with_keys(history))
        written_df = draft.replace(
            FACT, fact_df, month_key("observed_at"), clustered=True
        )
        written_count = written_df.count()
        # Spark emits no metrics for an empty stage and double-counts a rerun one, so recount.
        if written_count == 0 or written_count != input_metrics.get["rows"]:
            verify_fact_rows(written_df, get_observation_keys(star.raw.prices))
    return written_df


def read_valid_prices(
    version: Version, months: Collection[int] | None = None
) -> DataFrame:
    """Read valid prices from a built target, pruning partitions to ``months`` (yyyyMM) if given."""
    products = version.read(DIMENSION).select("product_key", "vendor", "upc_normalized")
    spread_by = ["observed_at", "current_price"]
    return filter_valid_prices(
        join_lookup(
            version.read(FACT, months), products, "product_key", spread_by=spread_by
        )
    )
