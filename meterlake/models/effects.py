"""Least-squares fitting of an additive model: a mean plus one effect per categorical factor.

The normal equations consist of the co-occurrence counts of each pair of levels, computed in one
aggregation. They are solved with the conjugate gradient method: on the driver if their row count is
small enough, and otherwise with iterative distributed joins.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    grouping,
    lit,
    struct,
    when,
)

from meterlake.models.convergence import Progress, StalledFitError
from meterlake.operators.lookup import Lookup, join_null_safe
from meterlake.sources.scratch import (
    create_local_dataframe,
    materialize,
    materialize_as_table,
)

ENTRIES_SOLVED_IN_MEMORY = 1_000_000

# Exact arithmetic needs at most one iteration per level, and the residual may rise until then.
EXTRA_ITERATIONS = 50

# Relative convergence tolerance on the squared residual.
TOLERANCE = 1e-22

LEVEL_KEY = ("factor", "level")
OTHER_LEVEL_KEY = ("other_factor", "other_level")


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model. ``levels`` holds the ``rows``, ``total`` and ``effect`` of each level."""

    factors: Mapping[str, Column]
    mean: float
    levels: DataFrame

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the prediction as column ``name``. Unseen levels have an effect of zero."""
        levels = Lookup.of(self.levels.select(*LEVEL_KEY, "effect"))
        rows = rows.withColumn(name, lit(self.mean))
        for factor, level in self.factors.items():
            effects = levels.part(col("factor") == factor, "level", "effect")
            rows = (
                effects.attach(
                    rows.withColumn("level", level.cast("long")), ["level"], "left"
                )
                .withColumn(name, col(name) + coalesce("effect", lit(0.0)))
                .drop("level", "effect")
            )
        return rows


def fit_effects(
    rows: DataFrame, target: Column, factors: Mapping[str, Column], penalty: float = 0.0
) -> EffectsModel:
    """Fit a finite target on factors whose levels are integers or null.

    ``penalty`` is a ridge penalty, equivalent to that many extra zero-effect rows per level. If the
    system is underdetermined, one of its solutions is returned.
    """
    equations = materialize(_normal_equations(rows, target, factors))
    num_entries, total, count = equations.agg(
        F.count("*"), F.sum("total"), F.sum("rows")
    ).first()
    mean = total / count if count else 0.0
    solve = (
        _solve_in_memory if num_entries <= ENTRIES_SOLVED_IN_MEMORY else _solve_by_joins
    )
    return EffectsModel(factors, mean, solve(equations, mean, penalty))


def _normal_equations(
    rows: DataFrame, target: Column, factors: Mapping[str, Column]
) -> DataFrame:
    """Aggregate row count and target sum per level pair, and per level (null ``other_factor``)."""
    cells = rows.groupBy(
        *(level.cast("long").alias(name) for name, level in factors.items())
    ).agg(F.count("*").alias("rows"), F.sum(target).alias("total"))
    grouped_levels = array(
        *(
            when(
                grouping(f) == 0, struct(lit(f).alias("factor"), col(f).alias("level"))
            )
            for f in factors
        )
    )
    grouping_sets = [*combinations(factors, 1), *combinations(factors, 2)]
    marginals = cells.groupingSets(grouping_sets, *factors).agg(
        F.sum("rows").alias("rows"),
        F.sum("total").alias("total"),
        grouped_levels.alias("grouped"),
    )
    first, second = (get(array_compact("grouped"), i) for i in (0, 1))
    return marginals.select(
        *(first[name].alias(name) for name in LEVEL_KEY),
        *(second[name].alias(other) for name, other in zip(LEVEL_KEY, OTHER_LEVEL_KEY)),
        "rows",
        "total",
    )


def _solve_in_memory(equations: DataFrame, mean: float, penalty: float) -> DataFrame:
    entries = list(zip(*equations.toArrow().to_pydict().values()))
    levels = [
        (f, level, n, total)
        for f, level, other, _, n, total in entries
        if other is None
    ]
    index = {level[:2]: i for i, level in enumerate(levels)}
    pairs = [(index[e[:2]], index[e[2:4]], e[4]) for e in entries if e[2] is not None]
    left, right, pair_counts = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
    counts, totals = (
        np.array([level[2:] for level in levels], dtype=float).reshape(-1, 2).T
    )

    diagonal = counts + penalty
    residual = totals - mean * counts
    scale = np.abs(totals).max(initial=0.0) or 1.0
    effect, residual = np.zeros(len(levels)), residual / scale
    direction = residual / diagonal
    norm = residual @ direction
    tol = TOLERANCE * np.sum((totals / scale) ** 2 / diagonal)
    progress = Progress(len(levels) + EXTRA_ITERATIONS)
    while _should_continue(norm, tol, progress):
        matvec = (
            diagonal * direction
            + np.bincount(left, pair_counts * direction[right], len(levels))
            + np.bincount(right, pair_counts * direction[left], len(levels))
        )
        step_size = norm / (direction @ matvec)
        effect, residual = effect + step_size * direction, residual - step_size * matvec
        norm, prev_norm = residual @ (residual / diagonal), norm
        direction = residual / diagonal + norm / prev_norm * direction

    solution = [
        (*level, value) for level, value in zip(levels, (effect * scale).tolist())
    ]
    schema = "factor string, level long, rows long, total double, effect double"
    return create_local_dataframe(equations.sparkSession, solution, schema)


def _solve_by_joins(equations: DataFrame, mean: float, penalty: float) -> DataFrame:
    is_pair = col("other_factor").isNotNull()
    pairs = equations.where(is_pair).select(*LEVEL_KEY, *OTHER_LEVEL_KEY, "rows")
    pairs = pairs.union(pairs.select(*OTHER_LEVEL_KEY, *LEVEL_KEY, "rows"))
    levels = equations.where(~is_pair).drop(*OTHER_LEVEL_KEY)

    diagonal = col("rows") + penalty
    total = col("total")
    residual = col("residual")
    direction = col("direction")
    matvec = diagonal * direction + coalesce("from_others", lit(0.0))
    squared_residual = F.sum(residual * residual / diagonal)

    scale = levels.agg(F.max(F.abs(total))).first()[0] or 1.0
    initial_residual = (total - mean * col("rows")) / scale
    state = levels.withColumns({"effect": lit(0.0), "residual": initial_residual})
    state = state.withColumn("direction", residual / diagonal)
    squared_total = F.sum((total / scale) ** 2 / diagonal)
    norm, tol, size = state.agg(
        squared_residual, TOLERANCE * squared_total, F.count("*")
    ).first()
    progress = Progress(size + EXTRA_ITERATIONS)
    key_counts = materialize(pairs.groupBy(*OTHER_LEVEL_KEY).count())
    while _should_continue(norm, tol, progress):
        directions = Lookup.of(
            state.select(*LEVEL_KEY, direction).toDF(*OTHER_LEVEL_KEY, "direction")
        )
        by_level = directions.attach(pairs, OTHER_LEVEL_KEY, counts=key_counts).groupBy(
            *LEVEL_KEY
        )
        off_diagonal = by_level.agg(F.sum(col("rows") * direction).alias("from_others"))
        state = materialize_as_table(
            join_null_safe(state, off_diagonal, LEVEL_KEY, "left")
        )
        step_size = norm / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("from_others")
        norm, prev_norm = state.agg(squared_residual).first()[0], norm
        state = state.withColumn(
            "direction", residual / diagonal + norm / prev_norm * direction
        )
    return state.select(
        *LEVEL_KEY, "rows", "total", (col("effect") * scale).alias("effect")
    )


def _should_continue(norm: float, tol: float, progress: Progress) -> bool:
    if norm > tol and progress.has_stalled(norm):
        raise StalledFitError(
            f"the effects are stuck at a squared residual of {progress.lowest}"
        )
    return norm > tol
