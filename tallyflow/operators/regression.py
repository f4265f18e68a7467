"""Fit a small ridge regression for each group in a single aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


class GroupedRidge:
    """Minimises ``sum(weight * error ** 2) + penalty * sum(coefficient ** 2)`` in each group.

    The normal equations are plain sums, so partial aggregation reduces a group of any size to one
    row per partition before the shuffle. They are then solved by Gauss-Jordan elimination using
    column expressions, which is only suitable for a small number of features.

    Args:
        features: mapping from coefficient name to feature column.
    """

    def __init__(
        self,
        features: Mapping[str, Column],
        target: Column,
        weight: Column,
        penalty: float,
    ) -> None:
        num_features = len(features)
        terms = [*features.values(), target]
        self._sums = [
            (F.sum(weight * terms[i] * terms[j]) + (penalty if i == j else 0)).alias(
                _cell_name(i, j)
            )
            for i in range(num_features)
            for j in range(num_features + 1)
        ]
        # The matrix is positive definite, so no pivot is zero.
        self._eliminations = [
            {
                _cell_name(i, j): _eliminate_cell(i, j, pivot)
                for i in range(num_features)
                for j in range(pivot + 1, num_features + 1)
            }
            for pivot in range(num_features)
        ]
        self._solution = [
            _cell_column(i, num_features).alias(name) for i, name in enumerate(features)
        ]

    def fit(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per group, with a column for each fitted coefficient."""
        equations = df.groupBy(*keys).agg(*self._sums)
        for elimination in self._eliminations:
            equations = equations.withColumns(elimination)
        return equations.select(*keys, *self._solution)


def _cell_name(row: int, column: int) -> str:
    return f"_cell_{row}_{column}"


def _cell_column(row: int, column: int) -> Column:
    return col(_cell_name(row, column))


def _eliminate_cell(row: int, column: int, pivot: int) -> Column:
    scaled = _cell_column(pivot, column) / _cell_column(pivot, pivot)
    return (
        scaled
        if row == pivot
        else _cell_column(row, column) - _cell_column(row, pivot) * scaled
    )
