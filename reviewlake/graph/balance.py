"""Solver for linear systems in which each reader's or book's value depends on the values of its neighbours.

Influence scores and rating offsets are both the solution of a system with one equation per node:

    (weighted degree + shrinkage) * value + coupling * sum(weight * neighbour's value) = load

Fixed-point iteration needs about a hundred passes over the edges to converge. Substituting the reader equations into
the book equations gives a symmetric positive definite system (the Schur complement), which the conjugate gradient
method solves in about a dozen. The Chronopoulos and Gear (1989) variant is used because it needs only one global
reduction per iteration.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reviewlake.graph.bipartite import BOOK_COLUMN, READER_COLUMN, ReaderGraph
from reviewlake.scratch import checkpoint

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class GraphLinearSystem:
    """A linear system over a graph whose edges have a ``weight``. The right-hand side, ``load``, aggregates a node's edges."""

    graph: ReaderGraph
    load: Column
    coupling: float
    shrinkage: float = 0.0

    def book_values(self, tolerance: float) -> DataFrame:
        """Solve for each book's ``value``, iterating until every Jacobi-preconditioned residual is within ``tolerance``."""
        books = self._starting_point()
        alpha = prev_gamma = None
        scaled_residual = col("residual") / col("stiffness")
        for _ in range(_MAX_ITERATIONS):
            books = checkpoint(self._with_response(books, scaled_residual))
            gamma, delta, max_residual = books.agg(
                F.sum(scaled_residual * col("residual")),
                F.sum(scaled_residual * col("response")),
                F.max(F.abs(scaled_residual)),
            ).first()
            if max_residual is None or max_residual <= tolerance:
                return books.select(
                    BOOK_COLUMN, (col("value") + scaled_residual).alias("value")
                )

            beta = gamma / prev_gamma if alpha else 0.0
            alpha = gamma / (delta - beta * gamma / alpha) if alpha else gamma / delta
            prev_gamma = gamma
            direction = scaled_residual + beta * col("direction")
            direction_matvec = col("response") + beta * col("effect")
            books = books.select(
                BOOK_COLUMN,
                "stiffness",
                (col("value") + alpha * direction).alias("value"),
                (col("residual") - alpha * direction_matvec).alias("residual"),
                direction.alias("direction"),
                direction_matvec.alias("effect"),
            )
        raise RuntimeError(
            f"The values still move by {max_residual} after {_MAX_ITERATIONS} passes"
        )

    def reader_values(self, books: DataFrame) -> DataFrame:
        """Compute each reader's ``value`` by back-substituting the values of all books."""
        value = (self._unmet() / self._stiffness()).alias("value")
        return (
            self.graph.edges_with(BOOK_COLUMN, books).groupBy(READER_COLUMN).agg(value)
        )

    def _stiffness(self) -> Column:
        return F.sum("weight") + self.shrinkage

    def _unmet(self) -> Column:
        return self.load - self.coupling * F.sum(col("weight") * col("value"))

    def _starting_point(self) -> DataFrame:
        """Initialize all book values to zero and compute their residuals after solving the reader equations."""
        readers = self.graph.edges.groupBy(READER_COLUMN).agg(
            (self.load / self._stiffness()).alias("value")
        )
        edges_by_book = self.graph.edges_with(READER_COLUMN, readers).groupBy(
            BOOK_COLUMN
        )
        initial_state = edges_by_book.agg(
            self._stiffness().alias("stiffness"), self._unmet().alias("residual")
        )
        return initial_state.withColumns(
            dict.fromkeys(["value", "direction", "effect"], lit(0.0))
        )

    def _with_response(self, books: DataFrame, vector: Column) -> DataFrame:
        """Add a ``response`` column with the matrix-vector product of the Schur complement and ``vector``."""
        weighted_value = col("weight") * col("nudge")
        book_messages = self.graph.edges_with(
            BOOK_COLUMN, books.select(BOOK_COLUMN, vector.alias("nudge"))
        )
        readers = book_messages.groupBy(READER_COLUMN).agg(
            (F.sum(weighted_value) / self._stiffness()).alias("nudge")
        )
        coupling_terms = self.graph.edges_with(READER_COLUMN, readers).select(
            BOOK_COLUMN, (-(self.coupling**2) * weighted_value).alias("response")
        )
        diagonal_terms = books.withColumn("response", col("stiffness") * vector)
        sums = [
            F.sum(name).alias(name)
            for name in diagonal_terms.columns
            if name != BOOK_COLUMN
        ]
        return (
            diagonal_terms.unionByName(coupling_terms, allowMissingColumns=True)
            .groupBy(BOOK_COLUMN)
            .agg(*sums)
        )
