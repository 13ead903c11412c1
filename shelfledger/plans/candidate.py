"""Build a candidate in an isolated target and compare it with production before promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfledger.models.stored import FACT
from shelfledger.operators.rows import count_differences, union_all
from shelfledger.plans.build import MODELS, build
from shelfledger.quality.checks import CheckReport
from shelfledger.quality.suite import check_target
from shelfledger.sources.inputs import RawSnapshot
from shelfledger.sources.target import Target

PRODUCTION = "production"


def get_named_target(
    spark: SparkSession, warehouse: str, name: str = PRODUCTION
) -> Target:
    """Return the target stored under ``name`` in the warehouse directory."""
    return Target(spark, f"{warehouse.rstrip('/')}/{name}")


def evaluate_candidate(
    production: Target, candidate: Target, raw: RawSnapshot, known_retailers: DataFrame
) -> tuple[CheckReport, DataFrame]:
    """Build the candidate and return its check report and ``compare_marts`` result."""
    if candidate.root == production.root:
        raise ValueError("a candidate needs a target of its own")
    build(candidate, raw)
    return check_target(candidate, known_retailers), compare_marts(
        production, candidate
    )


def compare_marts(production: Target, candidate: Target) -> DataFrame:
    """Return total and unmatched row counts per mart for production and the candidate.

    A mart skipped by the candidate's quality gates is treated as empty.
    """
    production_version = production.latest()
    candidate_version = candidate.latest()

    def compare_mart(name: str) -> DataFrame:
        prod_df = production_version.read(name)
        key = "product_key" if name == FACT else None
        return count_differences(
            prod_df, candidate_version.read(name, like=prod_df), key
        ).select(
            lit(name).alias("model"),
            col("left_rows").alias("production_rows"),
            col("right_rows").alias("candidate_rows"),
            col("only_left").alias("only_production"),
            col("only_right").alias("only_candidate"),
        )

    return union_all(
        compare_mart(name) for name, model in MODELS.items() if model.layer == "marts"
    )
