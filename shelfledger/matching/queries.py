"""Reports on product identity, computed from the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfledger.matching import audits, groups, names
from shelfledger.models.products import ProductCatalog
from shelfledger.sources.inputs import read_input
from shelfledger.sources.target import Target


def key_tier_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and daily ids per retailer and key tier."""
    return audits.compute_tier_coverage(_load_catalog(spark, data_dir).identified)


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product keys whose listings have conflicting attributes."""
    return audits.find_conflicting_keys(_load_catalog(spark, data_dir).identified)


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize barcode validity per retailer."""
    return audits.summarize_barcode_validity(_load_catalog(spark, data_dir).identified)


def daily_id_crosswalk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the mapping from the prior snapshot's ids to the current ones."""
    prior = _load_catalog(spark, data_dir, "prior_product")
    current = _load_catalog(spark, data_dir)
    crosswalk = audits.build_id_crosswalk(prior.identified, current.identified)
    return Target(spark, target).replace("daily_id_crosswalk", crosswalk)


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are transitively linked by shared barcodes, SKUs or names."""
    return groups.build_identity_groups(_load_catalog(spark, data_dir).identified)


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-retailer product pairs with near-duplicate names."""
    return names.find_similar_names(_load_catalog(spark, data_dir).dimension)


def _load_catalog(
    spark: SparkSession, data_dir: str, table: str = "raw_product"
) -> ProductCatalog:
    return ProductCatalog.from_raw(read_input(spark, data_dir, table))
