"""Test sketches against exact counts and fitted indices against dense least squares."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from shelfledger.analytics import queries
from tests.builders import listing, price, write_tables
from tests.support import assert_same_rows, run_named_sql


def _compute_level_effects(observations: list[tuple]) -> dict:
    """Fit each level's fixed effect on log price from (group, level, price) rows, centered on zero."""
    group_indices = {
        group: index for index, group in enumerate({obs[0] for obs in observations})
    }
    levels = sorted({obs[1] for obs in observations})
    design_matrix = np.zeros((len(observations), len(levels) + len(group_indices)))
    for row, (group, level, _) in enumerate(observations):
        design_matrix[
            row, [levels.index(level), len(levels) + group_indices[group]]
        ] = 1
    effects = np.linalg.lstsq(
        design_matrix, [math.log(obs[2]) for obs in observations]
    )[0][: len(levels)]
    return dict(zip(levels, effects - effects.mean(), strict=True))


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, medium_dir):
    prices = defaultdict(list)
    columns = "vendor, price_month, current_price"
    for *key, amount in sorted(
        run_named_sql(medium_dir, "current_facts", columns, "is_usable")
    ):
        prices[tuple(key)].append(amount)

    rows = queries.approx_price_quantiles(spark, medium_dir).collect()
    assert {row[:2]: row.observations for row in rows} == {
        k: len(v) for k, v in prices.items()
    }
    for row in rows:
        sorted_prices = prices[row[:2]]
        count = row.observations
        for percentile in (10, 25, 50, 75, 90):
            estimate = row[f"p{percentile}"]
            assert estimate in sorted_prices
            assert (
                bisect_left(sorted_prices, estimate)
                <= (percentile + 1) / 100 * count + 1
            )
            assert (
                bisect_right(sorted_prices, estimate)
                >= (percentile - 1) / 100 * count - 1
            )


def test_approx_distinct_counts_are_within_tolerance_for_every_period(
    spark, medium_dir
):
    keys_by_group = defaultdict(list)
    predicate = "vendor <> 'unknown' AND price_date >= DATE '2024-02-01'"
    facts = run_named_sql(
        medium_dir, "current_facts", "vendor, price_date, product_key", predicate
    )
    for vendor, day, key in facts:
        for period in (
            f"{day:%Y-%m}",
            f"{day:%Y}-Q{(day.month + 2) // 3}",
            f"{day:%Y}",
            "all",
        ):
            keys_by_group[vendor, period].append(key)

    rows = queries.approx_distinct_products(spark, medium_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        group: (len(keys), pytest.approx(len(set(keys)), rel=0.05, abs=2))
        for group, keys in keys_by_group.items()
    }


def test_fixed_effects_index_matches_least_squares_fit(spark, small_dir):
    observations = run_named_sql(
        small_dir, "monthly_prices", "vendor, product_key, price_month, price"
    )
    rows = queries.fixed_effects_price_index(spark, small_dir).collect()
    assert sum(row.products for row in rows) == len(observations)
    for vendor in {obs[0] for obs in observations}:
        effects = _compute_level_effects(
            [obs[1:] for obs in observations if obs[0] == vendor]
        )
        index = {
            r.price_month: r.price_index
            for r in rows
            if r.vendor == vendor and r.price_index
        }
        assert min(effects) in index
        base_effect = effects[min(effects)]
        assert index == pytest.approx(
            {m: 100 * math.exp(effects[m] - base_effect) for m in index}
        )


def test_price_levels_match_least_squares_fit(spark, small_dir):
    columns = "upc_normalized || price_month, vendor, price"
    effects = _compute_level_effects(
        run_named_sql(small_dir, "barcode_month_prices", columns)
    )
    levels_df = queries.vendor_price_levels(spark, small_dir).select(
        "vendor", "price_level"
    )
    assert len(effects) > 2
    assert_same_rows(
        levels_df, [(vendor, 100 * math.exp(e)) for vendor, e in effects.items()]
    )


def test_disconnected_months_and_retailers_are_not_compared(spark, tmp_path):
    barcodes = {"a": "1", "b": "1", "c": "2", "d": "2"}
    data_dir = write_tables(
        tmp_path,
        raw_product=[
            *(listing(v, v, upc=upc) for v, upc in barcodes.items()),
            listing("new", "a"),
        ],
        raw_price=[
            *(
                price(vendor, "2024-03-01", "4" if vendor == "b" else "1")
                for vendor in barcodes
            ),
            price("a", "2024-04-01", "1.10"),
            price("new", "2024-05-01", "7.00"),
        ],
    )
    assert_same_rows(
        queries.vendor_price_levels(spark, data_dir),
        [
            ("a", 1, 50.0, "a"),
            ("b", 1, 200.0, "a"),
            ("c", 1, 100.0, "c"),
            ("d", 1, 100.0, "c"),
        ],
    )
    index_df = queries.fixed_effects_price_index(spark, data_dir).filter("vendor = 'a'")
    assert [row.price_index for row in sorted(index_df.collect())] == pytest.approx(
        [100, 110, None]
    )
