"""Exact least squares by conjugate gradients, for a sparse design matrix with any number of terms.

A matrix that is known to be small is solved in memory. For larger ones, the solver's vectors are
stored as DataFrame columns, so no single process ever holds all terms.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.errors import VerificationError
from tillsift.operators.joins import lookup_join
from tillsift.operators.staging import stage

# Convergence tolerance for the gradient relative to the targets, and the iteration limit.
TOLERANCE = 1e-10
MOST_STEPS = 2_000


class Solution(NamedTuple):
    """The fitted (term, coefficient) table and the explained sum of squares."""

    coefficients: DataFrame
    explained: float


class _SolverState(Protocol):
    """Conjugate gradient state. Each term's gradient is preconditioned by its sum of squares."""

    steepness: float

    def curvature(self, momentum: float) -> float:
        """Update the search direction and return the curvature along it.

        The new direction is the preconditioned gradient plus `momentum` times the previous one.
        """

    def advance(self, length: float) -> None:
        """Take a step and update `steepness`, the gradient's preconditioned squared norm."""

    def coefficients(self) -> DataFrame:
        """Return the current coefficients."""


def solve_least_squares(entries: DataFrame) -> Solution:
    """Solve least squares for a design matrix given as (row, term, value, target) entries.

    If terms are collinear, the result is one of the equally good solutions.
    """
    design = stage(
        entries.where("value != 0"), squares=F.expr("coalesce(sum(target * target), 0)")
    )
    solver: _SolverState = (
        _InMemorySolver(design.frame)
        if design.fits_one_task
        else _DistributedSolver(design.frame)
    )
    explained_ss = momentum = 0.0
    for _ in range(MOST_STEPS):
        grad_norm_sq = solver.steepness
        if grad_norm_sq <= TOLERANCE**2 * design.figures["squares"]:
            return Solution(solver.coefficients(), explained_ss)
        step_length = grad_norm_sq / solver.curvature(momentum)
        solver.advance(step_length)
        explained_ss = explained_ss + step_length * grad_norm_sq
        momentum = solver.steepness / grad_norm_sq
    raise VerificationError(f"the linear fit did not converge in {MOST_STEPS:,} steps")


class _InMemorySolver:
    def __init__(self, design: DataFrame):
        self._spark = design.sparkSession
        entries = design.toArrow()
        terms = entries["term"].combine_chunks().dictionary_encode()
        self._names = terms.dictionary
        self._terms = terms.indices.to_numpy()
        self._rows = np.unique(entries["row"].to_numpy(), return_inverse=True)[1]
        self._values = entries["value"].to_numpy()
        self._scale = self._by_term(self._values)
        self._gradient = self._by_term(entries["target"].to_numpy())
        self._place, self._direction, self._change = np.zeros((3, len(self._names)))
        self.advance(0.0)

    def _by_term(self, factors: np.ndarray) -> np.ndarray:
        return np.bincount(self._terms, self._values * factors).astype(float)

    def curvature(self, momentum: float) -> float:
        self._direction = self._gradient / self._scale + momentum * self._direction
        fitted = np.bincount(self._rows, self._values * self._direction[self._terms])
        self._change = self._by_term(fitted[self._rows])
        return float(fitted @ fitted)

    def advance(self, length: float) -> None:
        self._place += length * self._direction
        self._gradient -= length * self._change
        self.steepness = float(self._gradient @ (self._gradient / self._scale))

    def coefficients(self) -> DataFrame:
        return self._spark.createDataFrame(
            pa.table({"term": self._names, "coefficient": self._place})
        )


class _DistributedSolver:
    def __init__(self, design: DataFrame):
        self._design = design
        sums = F.expr("sum(value * value) AS scale"), F.expr(
            "sum(value * target) AS gradient"
        )
        terms = design.groupBy("term").agg(*sums)
        self._settle(terms.selectExpr("*", "0D AS coefficient", "0D AS direction"))

    def _settle(self, terms: DataFrame) -> None:
        self._terms = stage(terms, steepness=F.expr("sum(gradient * gradient / scale)"))
        self.steepness = self._terms.figures["steepness"]

    def curvature(self, momentum: float) -> float:
        direction = F.col("gradient") / F.col("scale") + momentum * F.col("direction")
        updated_terms = self._terms.frame.withColumn("direction", direction)
        direction_lookup = self._terms.bounding(
            updated_terms.select("term", "direction")
        )
        fitted = F.expr("sum(value * direction) OVER (PARTITION BY row)")
        entries = lookup_join(self._design, direction_lookup, ["term"]).withColumn(
            "fitted", fitted
        )
        gradient_changes = entries.groupBy("term").agg(
            F.expr("sum(value * fitted) AS change")
        )
        self._terms = stage(
            updated_terms.join(gradient_changes, "term"),
            bend=F.expr("sum(direction * change)"),
        )
        return self._terms.figures["bend"]

    def advance(self, length: float) -> None:
        updates = {
            "coefficient": F.col("coefficient") + length * F.col("direction"),
            "gradient": F.col("gradient") - length * F.col("change"),
        }
        self._settle(self._terms.frame.withColumns(updates).drop("change"))

    def coefficients(self) -> DataFrame:
        return self._terms.frame.select("term", "coefficient")
