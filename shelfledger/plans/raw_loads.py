"""Load a snapshot into the raw tables by full refresh or high-water-mark append.

Prefer the full refresh. The publisher reissues its ids with every snapshot, so appended price
history is orphaned as soon as the product table is overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from shelfledger.models.staging import get_latest_scrape_time, filter_scraped_after
from shelfledger.models.star import StarSchema
from shelfledger.quality.integrity import compute_match_rates
from shelfledger.sources.inputs import RawSnapshot
from shelfledger.sources.target import Target, Version

log = logging.getLogger(__name__)

RAW_PRODUCT = "raw_product"
RAW_PRICE = "raw_price"
# This table exists only in targets that track raw rows by source.
FETCH_LOG = "fetch_log"
MIN_MATCH_RATE = 0.5


class MixedLoadError(RuntimeError):
    """Raised when a load would mix raw rows with and without source tracking in one target."""


class RawCounts(NamedTuple):
    product_rows: int
    price_rows: int


class PublishReport(NamedTuple):
    match_rate: float | None
    published: bool
    live: RawCounts


class AppendReport(NamedTuple):
    rows_added: int
    stored: RawCounts


def read_stored_snapshot(version: Version) -> RawSnapshot:
    """Read both raw tables from the same version."""
    return RawSnapshot(version.read(RAW_PRODUCT), version.read(RAW_PRICE))


def summarize_load(version: Version) -> RawCounts:
    """Log and return the row counts of both raw tables."""
    counts = RawCounts(*version.row_counts(RAW_PRODUCT, RAW_PRICE).values())
    log.info("%s has %d rows, %s has %d", RAW_PRODUCT, counts[0], RAW_PRICE, counts[1])
    return counts


def replace_snapshot(target: Target, snapshot: RawSnapshot) -> None:
    """Overwrite both raw tables atomically, so readers never see a mix of old and new data."""
    snapshot = snapshot.checked()
    with target.change() as draft:
        _require_no_source_tracking(draft)
        draft.replace(RAW_PRODUCT, snapshot.products)
        draft.replace(RAW_PRICE, snapshot.prices)


def publish_if_consistent(
    target: Target,
    snapshot: RawSnapshot,
    min_match_rate: float = MIN_MATCH_RATE,
    refresh: Callable[[Target, RawSnapshot], object] = replace_snapshot,
) -> PublishReport:
    """Fully refresh the raw tables if the price-to-product match rate meets ``min_match_rate``."""
    match_rate = (
        compute_match_rates(StarSchema(snapshot.checked()).fact_keys).first().match_rate
    )
    is_consistent = match_rate is not None and match_rate >= min_match_rate
    if is_consistent:
        refresh(target, snapshot)
    else:
        log.warning("snapshot refused: its match rate is %s", match_rate)
    return PublishReport(match_rate, is_consistent, summarize_load(target.latest()))


def append_past_mark(target: Target, snapshot: RawSnapshot) -> AppendReport:
    """Overwrite the products and append prices newer than the high-water mark.

    If no stored timestamp can be parsed, there is no mark and incoming prices overwrite the table.
    The mark is derived from the table itself, so reruns neither drop nor duplicate rows.
    """
    products, prices = snapshot.checked()
    with target.change() as draft:
        _require_no_source_tracking(draft)
        draft.replace(RAW_PRODUCT, products)
        high_water_mark = get_latest_scrape_time(draft.read(RAW_PRICE, like=prices))
        prices = filter_scraped_after(prices, high_water_mark)
        rows_added = 0
        if RAW_PRICE not in draft.tables or not prices.isEmpty():
            write = draft.append if high_water_mark else draft.replace
            rows_added = write(RAW_PRICE, prices).count()
    log.info("added %d price rows after %s", rows_added, high_water_mark)
    return AppendReport(rows_added, summarize_load(draft))


def _require_no_source_tracking(version: Version) -> None:
    if FETCH_LOG in version.tables:
        raise MixedLoadError(
            "the target keeps its raw rows by source; name the snapshot's source"
        )
