"""Exact least squares for the two-way fixed effects model ``value = level effect + group effect``.

The number of groups (e.g. products) grows with the data, while levels (months, retailers) are few.
Spark eliminates the group effects by demeaning each group, then aggregates the result into normal
equations with one row per level. Their size does not depend on the number of groups, so they
are solved directly instead of by iterating over the data.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    size,
    sort_array,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_level_effects(
    df: DataFrame,
    keys: Sequence[str],
    level_col: str,
    value_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fit level effects separately per ``scope``, from at most one row per group and level.

    Groups are identified by ``keys``. Returns the scope, the level, its row count (``cells``),
    its ``effect`` and ``first_level``, the smallest level connected to it through shared groups.
    Only effects with the same ``first_level`` are comparable; they sum to zero.
    """
    group_window = Window.partitionBy(*keys)
    # Groups with the same set of levels contribute the same terms, so explode each set only once.
    level_patterns = (
        df.select(
            *scope,
            col(level_col).alias("level"),
            sort_array(collect_list(level_col).over(group_window)).alias("levels"),
            (col(value_col) - avg(value_col).over(group_window)).alias("centred"),
        )
        .groupBy(*scope, "level", "levels")
        .agg(count("*").alias("cells"), F.sum("centred").alias("centred"))
    )
    equations = (
        level_patterns.withColumn("other", explode("levels"))
        .groupBy(*scope, "level", "other")
        .agg(
            F.sum("cells").alias("cells"),
            F.sum("centred").alias("centred"),
            F.sum(col("cells") / size("levels")).alias("overlap"),
        )
    )
    template = equations.select(*scope, "level", "cells").withColumns(
        {"effect": lit(0.0), "first_level": col("level")}
    )
    effects = equations.groupBy(*scope).applyInPandas(
        _solve_effects, template.schema.toNullable()
    )
    return effects.withColumnRenamed("level", level_col)


def _solve_effects(equations: pd.DataFrame) -> pd.DataFrame:
    diagonal = equations[equations["level"] == equations["other"]].sort_values("level")
    levels = pd.Index(diagonal["level"])
    rows = levels.get_indexer(equations["level"])
    columns = levels.get_indexer(equations["other"])
    matrix = np.diag(diagonal["cells"].to_numpy(float))
    matrix[rows, columns] -= equations["overlap"].to_numpy()

    roots = np.arange(len(levels))
    while (roots[rows] != roots[columns]).any():
        np.minimum.at(roots, rows, roots[columns])

    # Effects are identified up to a constant per connected component; constrain each sum to zero.
    effects = np.linalg.solve(
        matrix + np.equal.outer(roots, roots), diagonal["centred"].to_numpy()
    )
    return diagonal.drop(columns=["other", "centred", "overlap"]).assign(
        effect=effects, first_level=levels[roots]
    )
