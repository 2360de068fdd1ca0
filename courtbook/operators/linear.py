"""Linear algebra whose vectors are tables. Only a few sums per step leave the executors."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from courtbook.functions.expressions import with_exprs, named_exprs, union_all
from courtbook.workspace import materialize, materialize_measured, release

MAX_ITERATIONS = 1_000


class ConvergenceError(RuntimeError):
    """An iteration did not reach its tolerance."""


def conjugate_gradients(step: Callable[[float, float], dict], tolerance: float) -> None:
    """Call ``step`` with a momentum and a stride, both 0 at first, until its ``error`` is within the tolerance.

    This is the form of Chronopoulos and Gear (1989), whose inner products, ``fit`` and ``curvature``,
    can both be taken while a step is written, so a step is one action.
    """
    sums = step(0.0, 0.0)
    last_fit = float("inf")
    stride = 1.0
    for _ in range(MAX_ITERATIONS):
        if sums["error"] <= tolerance:
            return
        momentum = sums["fit"] / last_fit
        last_fit = sums["fit"]
        stride = sums["fit"] / (sums["curvature"] - momentum * sums["fit"] / stride)
        sums = step(momentum, stride)
    raise ConvergenceError(f"No solution within {MAX_ITERATIONS} steps")


def solve(
    system: DataFrame,
    multiply: Callable[[DataFrame], DataFrame],
    tolerance: float,
    norm: str = "sqrt(sum(residual * residual))",
) -> DataFrame:
    """Solve ``(diag(ridge) + M) x = target`` by conjugate gradients; returns ``id`` and ``x``.

    The matrix must be symmetric and positive definite.

    Args:
        system: One row per unknown: ``id``, ``target``, ``ridge``, and ``diagonal``, the whole
            matrix's diagonal entry, by which the steps are scaled.
        multiply: Maps a vector of ``id`` and ``value`` to rows of ``id`` and ``product`` that add
            up to M times that vector.
        tolerance: Stop once ``norm``, an aggregate of ``residual``, is no more than this.
    """
    zeros = (f"0D AS {name}" for name in ("x", "direction", "image", "product"))
    stored = materialize(
        system.selectExpr("id", "ridge", "diagonal", "target AS residual", *zeros)
    )
    carried = {name: f"sum({name})" for name in stored.columns[1:]}
    scaled = "residual / diagonal"

    def step(momentum: float, stride: float) -> dict:
        nonlocal stored
        state = with_exprs(
            stored,
            direction=f"{scaled} + {momentum}D * direction",
            image=f"product + {momentum}D * image",
        )
        state = with_exprs(
            state,
            x=f"x + {stride}D * direction",
            residual=f"residual - {stride}D * image",
        )
        terms = [
            with_exprs(state, product=f"ridge * {scaled}"),
            multiply(state.selectExpr("id", f"{scaled} AS value")),
        ]
        state, sums = materialize_measured(
            union_all(terms).groupBy("id").agg(*named_exprs(**carried)),
            error=f"coalesce({norm}, 0D)",
            fit=f"sum(residual * {scaled})",
            curvature=f"sum(product * {scaled})",
        )
        release(stored)
        stored = state
        return sums

    conjugate_gradients(step, tolerance)
    return stored.select("id", "x")


@dataclass(frozen=True)
class Moments:
    """Count, sums and summed outer products of some vectors. Those of two groups add up."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n + other.n, self.sums + other.sums, self.products + other.products
        )

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n

    @property
    def covariance(self) -> np.ndarray:
        return self.products / self.n - np.outer(self.mean, self.mean)


def moments_by(
    rows: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> dict[tuple, Moments]:
    """The moments of non-null columns in one pass, for a key with few values such as a season."""
    upper = np.triu_indices(len(columns))
    sums = ", ".join(f"sum(double({name}))" for name in columns)
    products = ", ".join(
        f"sum(double({columns[i]}) * {columns[j]})" for i, j in zip(*upper)
    )
    groups = rows.groupBy(*key).agg(
        *named_exprs(n="count(*)", sums=f"array({sums})", products=f"array({products})")
    )
    found = {}
    for group in groups.collect():
        square = np.zeros((len(columns), len(columns)))
        square[upper] = square.T[upper] = group.products
        found[tuple(group[name] for name in key)] = Moments(
            group.n, np.array(group.sums), square
        )
    return found


def standardize(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``vector``: the columns' standard scores over all rows, 0 for a constant column."""
    stored, found = materialize_measured(
        rows,
        **{f"mean_{name}": f"avg({name})" for name in columns},
        **{
            f"deviation_{name}": f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
            for name in columns
        },
    )

    def score(name: str) -> str:
        mean = found[f"mean_{name}"]
        deviation = found[f"deviation_{name}"]
        # Twelve digits hide the order in which tasks were added up, so a rerun gives equal scores.
        return f"({name} - {mean:.12g}D) / {deviation:.12g}D" if deviation else "0D"

    return with_exprs(stored, vector=f"array({', '.join(map(score, columns))})")
