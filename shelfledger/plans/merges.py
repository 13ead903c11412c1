"""Update stored models incrementally, without a full rebuild. All jobs are idempotent."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from shelfledger.functions.times import month_key
from shelfledger.models.facts import IntegrityError
from shelfledger.models.staging import filter_scraped_after
from shelfledger.models.star import StarSchema
from shelfledger.models.stored import DIMENSION, FACT, HISTORY
from shelfledger.plans.build import rebuild_months
from shelfledger.plans.upserts import INSERTED, UNCHANGED, UPDATED, upsert_observations
from shelfledger.quality.checks import relationships, run_checks
from shelfledger.sources.inputs import RawSnapshot
from shelfledger.sources.scratch import staging_folder
from shelfledger.sources.target import Draft, Target

log = logging.getLogger(__name__)

RETAINED = "retained"


def upsert_dimension(draft: Draft, incoming: DataFrame) -> DataFrame:
    """Upsert products, retaining those absent from ``incoming`` for historical facts to reference.

    Returns the ``merge_action`` for each product key.
    """
    before, after = col("before"), col("after")
    join_inputs = {"before": draft.read(DIMENSION, like=incoming), "after": incoming}
    existing, updates = (
        df.select("product_key", struct(*incoming.columns).alias(name))
        for name, df in join_inputs.items()
    )
    joined = existing.join(updates, "product_key", "full")
    draft.replace(
        DIMENSION, joined.select(coalesce(after, before).alias("row")).select("row.*")
    )
    action = (
        when(before.isNull(), INSERTED)
        .when(after.isNull(), RETAINED)
        .when(before == after, UNCHANGED)
        .otherwise(UPDATED)
    )
    return joined.select("product_key", action.alias("merge_action"))


def append_facts(target: Target, snapshot: RawSnapshot) -> None:
    """Append a snapshot's facts past the high-water mark, keeping product keys stable.

    Each batch is resolved against its own product file, and dimension rows are never deleted,
    so existing facts still reference the correct products when ids are reissued.
    """
    products, prices = snapshot.checked()
    with target.change() as draft:
        high_water_mark = None
        if FACT in draft.tables:
            high_water_mark = (
                draft.read_last_partition(FACT).agg(F.max("observed_at")).first()[0]
            )
        batch = StarSchema(
            RawSnapshot(products, filter_scraped_after(prices, high_water_mark))
        )
        upsert_dimension(draft, batch.catalog.dimension)
        draft.append(FACT, batch.fact, month_key("observed_at"))
        (fk_check,) = run_checks(
            [relationships(FACT, "product_key", DIMENSION)], draft.read
        )
        if fk_check.failures:
            raise IntegrityError(
                f"{fk_check.failures} facts have no row in {DIMENSION}"
            )


def merge_feed(target: Target, feed: DataFrame) -> DataFrame:
    """Merge late-arriving, duplicate and repriced raw rows into the cleaned price history.

    Returns the post-merge state and ``merge_action`` of each observation in the feed.
    """
    with target.change() as draft:
        changes = upsert_observations(draft, HISTORY, feed)
    return changes.log.select("after.*", "merge_action")


def refresh_months(target: Target, feed: DataFrame) -> list[int]:
    """Apply a feed to the history, fact and mart tables of a previously built target.

    Rewrites only the affected months and returns them as yyyyMM.
    """
    with target.change() as draft, staging_folder(target.spark) as staging_dir:
        months = upsert_observations(draft, HISTORY, feed, staging_dir).months
        rebuild_months(draft, months)
    log.info("refreshed the months %s", months)
    return months
