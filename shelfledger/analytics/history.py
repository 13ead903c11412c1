"""Per-product price history.

The daily snapshot has one row per product and day, so window partitions are bounded by the number
of calendar days. All windows in a query share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    nvl,
    sequence,
    when,
)

from shelfledger.operators.ranking import number_runs
from shelfledger.sources.scratch import materialize

PRICE_RANGE_LOOKBACK_DAYS = 90
MAX_FORWARD_FILL_DAYS = 7


def product_days() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product_key").orderBy("price_date")


def with_previous_observation(daily_prices: DataFrame) -> DataFrame:
    """Add the date, price and sale flag of the product's previous row, regardless of its age."""
    lag_columns = {
        "previous_date": "price_date",
        "previous_price": "price",
        "was_on_sale": "is_on_sale",
    }
    return daily_prices.withColumns(
        {name: lag(source).over(product_days()) for name, source in lag_columns.items()}
    )


def get_price_changes(daily_prices: DataFrame) -> DataFrame:
    """Return the rows where a product's price differs from its previous observation."""
    return (
        with_previous_observation(daily_prices)
        .filter(col("price") != col("previous_price"))
        .select(
            "product_key",
            "price_date",
            "vendor",
            "upc_normalized",
            "previous_date",
            "previous_price",
            "price",
            (col("price") - col("previous_price"))
            .cast("decimal(10,2)")
            .alias("price_change"),
            (col("is_on_sale") | col("was_on_sale")).alias("sale_related"),
        )
    )


def build_price_intervals(daily_prices: DataFrame) -> DataFrame:
    """Collapse daily prices into SCD Type 2 intervals of constant price and sale flag.

    ``valid_to`` is exclusive, and null for each product's latest interval.
    """
    is_unchanged = (col("price") == col("previous_price")) & (
        col("is_on_sale") == col("was_on_sale")
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("product_key").orderBy("spell")
    )
    return (
        number_runs(
            with_previous_observation(daily_prices),
            product_days(),
            is_unchanged,
            "spell",
        )
        .groupBy("product_key", "spell", "price", "is_on_sale")
        .agg(
            F.min("price_date").alias("valid_from"),
            F.max("price_date").alias("last_seen"),
            count("*").alias("days_observed"),
        )
        .select(
            "product_key",
            "valid_from",
            next_start.alias("valid_to"),
            "last_seen",
            "price",
            "is_on_sale",
            "days_observed",
        )
    )


def get_latest_prices(daily_prices: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Return each product's latest price, its age, and the range over the preceding 90 days."""
    latest_date = F.max("price_date").over(Window.partitionBy("product_key"))
    prior_price = when(col("days_back") > 0, col("price"))
    latest = materialize(
        daily_prices.withColumn("days_back", datediff(latest_date, "price_date"))
        .filter(col("days_back") <= PRICE_RANGE_LOOKBACK_DAYS)
        .groupBy("product_key", "vendor")
        .agg(
            F.max("price_date").alias("price_date"),
            max_by("price", "price_date").alias("price"),
            max_by("is_on_sale", "price_date").alias("is_on_sale"),
            F.min(prior_price).alias("low_90"),
            F.max(prior_price).alias("high_90"),
        )
    )
    return latest.join(
        product_dim.select("product_key", "product_name"), "product_key"
    ).select(
        "product_key",
        "vendor",
        "product_name",
        "price_date",
        "price",
        "is_on_sale",
        datediff(_max_price_date(latest), "price_date").alias("age_days"),
        "low_90",
        "high_90",
        nvl(col("price") < col("low_90"), lit(False)).alias("is_new_low"),
    )


def forward_fill_prices(
    daily_prices: DataFrame, max_days: int = MAX_FORWARD_FILL_DAYS
) -> DataFrame:
    """Forward-fill each price for up to ``max_days``, but never past the dataset's latest date.

    Gaps are computed while the rows are still partitioned by product. Computing them after
    materialization would require another shuffle.
    """
    next_date = lead("price_date").over(product_days())
    gap_days = (datediff(next_date, "price_date") - 1).alias("gap")
    observed_prices = materialize(
        daily_prices.select(
            "product_key", "price_date", "vendor", "price", "is_on_sale", gap_days
        )
    )
    missing_days = coalesce(
        "gap", datediff(_max_price_date(observed_prices), "price_date")
    )
    return (
        observed_prices.withColumn("lasts", least(missing_days, lit(max_days)))
        .withColumn("age_days", explode(sequence(lit(0), "lasts")))
        .withColumn("price_date", date_add("price_date", "age_days"))
        .drop("gap", "lasts")
    )


def _max_price_date(df: DataFrame) -> Column:
    return df.agg(F.max("price_date")).scalar()
