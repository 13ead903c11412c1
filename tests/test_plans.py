"""Tests for the physical plan properties that keep core queries efficient on large tables."""

from __future__ import annotations

import re

import pytest

from shelfledger.models import queries
from shelfledger.models.star import StarSchema
from tests.support import get_query_plan


def _find_node_ids(plan: str, node_name: str) -> list[int]:
    return [
        int(node_id)
        for node_id in re.findall(rf"^\((\d+)\) {node_name}\b", plan, re.MULTILINE)
    ]


@pytest.fixture(scope="module")
def fact_plan(spark, awkward_dir) -> str:
    return get_query_plan(StarSchema.from_folder(spark, awkward_dir).fact)


def test_duplicates_are_dropped_before_single_shuffle(spark, awkward_dir):
    plan = get_query_plan(queries.stg_prices(spark, awkward_dir))
    (shuffle_node_id,) = _find_node_ids(plan, "Exchange")
    assert min(_find_node_ids(plan, "WindowGroupLimit")) < shuffle_node_id


def _count_shuffles_by_key(plan: str, key: str) -> int:
    return len(re.findall(rf"Arguments: hashpartitioning\({key}", plan))


def test_fact_plan_scans_and_shuffles_prices_once(fact_plan):
    assert len(re.findall(r"ReadSchema: .*nowtime", fact_plan)) == 1
    assert _count_shuffles_by_key(fact_plan, "observed_at") == 1
    # The only other shuffle deduplicates the lookup to one key per product ID.
    assert len(_find_node_ids(fact_plan, "Exchange")) == 2


def test_fact_plan_prunes_free_text_columns_and_has_no_python_udfs(fact_plan):
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", fact_plan))
    assert "nowtime" in read_schemas
    assert not re.search("other|price_per_unit|detail_url|brand", read_schemas)
    assert not re.search("Python|Arrow", fact_plan)


def test_timestamps_are_parsed_once(fact_plan):
    assert fact_plan.count("as timestamp_ntz") == 1


def test_products_are_broadcast_only_within_size_threshold(
    fact_plan, spark_at_scale, awkward_dir
):
    assert _find_node_ids(fact_plan, "BroadcastHashJoin")
    star_at_scale = StarSchema.from_folder(spark_at_scale, awkward_dir)
    assert "Broadcast" not in get_query_plan(star_at_scale.valid_prices)


def test_model_schemas_are_independent_of_join_strategy(
    spark, spark_at_scale, medium_dir
):
    star, star_at_scale = (
        StarSchema.from_folder(session, medium_dir)
        for session in (spark, spark_at_scale)
    )
    for model in ("history", "observations", "fact_keys", "sightings"):
        assert getattr(star, model).dtypes == getattr(star_at_scale, model).dtypes
    plan = get_query_plan(star_at_scale.fact)
    assert "_salt" in plan
    assert len(re.findall(r"ReadSchema: .*nowtime", plan)) == 1
