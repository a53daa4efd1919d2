"""Eliminate the block of property type indicators from a regression without building a matrix over the types.

Each indicator contrasts one type with the *remaining* types: the first (reference) type, the aliased ones and all later
ones. How much of an indicator the preceding columns explain follows from the means of those two groups, and hence from
cumulative sums over the types. ``InMemoryTypeMoments`` computes these in memory, ``DistributedTypeMoments`` on Spark.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from joulebook.models.design import TypeValues
from joulebook.operators.moments import CellTable, Moments
from joulebook.operators.ordering import split_into_blocks, with_running_totals
from joulebook.schema import PROPERTY_TYPE_COL

# A column is aliased (collinear) if the preceding columns leave less than this fraction of its variance unexplained.
ALIAS_TOLERANCE = 1e-9


@dataclass(frozen=True)
class InMemoryTypeMoments:
    """Moments of a small number of property types, held in memory and sorted by type."""

    types: Moments

    @property
    def within(self) -> np.ndarray:
        """The within-type scatter matrix, summed over all types."""
        return self.types.scatter.sum(axis=0)

    def without_indicator(self, leading_columns: Sequence[str]) -> Moments:
        """Return the moments of the reference type and of types whose indicator is aliased given ``leading_columns``."""
        types = self.types
        column_indices = [self.types.columns.index(name) for name in leading_columns]
        scatter = types.pooled_scatter()[np.ix_(column_indices, column_indices)]
        offsets = (types.mean - types.pooled_mean())[:, column_indices]
        omitted_indices, n_remaining, remaining_sum = (
            [0],
            (n_rows := types.n_rows),
            np.zeros(len(column_indices)),
        )
        for index, n in enumerate(types.count[1:].tolist(), 1):
            variance = n * (n_remaining - n) / n_remaining
            covariance = n * (offsets[index] - remaining_sum / n_remaining)
            if variance - covariance @ np.linalg.solve(
                scatter, covariance
            ) < ALIAS_TOLERANCE * n * (1 - n / n_rows):
                omitted_indices.append(index)
            else:
                n_remaining = n_remaining - n
                remaining_sum = remaining_sum - n * offsets[index]
                scatter = scatter - np.outer(covariance, covariance) / variance
        return types.where(np.array(omitted_indices))

    def combine_means(
        self,
        weights: Mapping[str, float],
        shift: float = 0.0,
        zeroed_types: Sequence[str] = (),
    ) -> TypeValues:
        """Return the weighted sum of each type's column means plus ``shift``, or zero for ``zeroed_types``."""
        means = self.types.mean[:, [self.types.columns.index(name) for name in weights]]
        values = dict(
            zip(
                self.types.keys[PROPERTY_TYPE_COL],
                (means @ list(weights.values()) + shift).tolist(),
                strict=True,
            )
        )
        return TypeValues(values | dict.fromkeys(zeroed_types, 0.0))


@dataclass(frozen=True)
class DistributedTypeMoments:
    """Spark counterpart of ``InMemoryTypeMoments``, for a stored table with one cell per type and known ``total`` moments."""

    types: CellTable
    total: Moments

    @cached_property
    def within(self) -> np.ndarray:
        return self.types.summed_scatter()

    def without_indicator(self, leading_columns: Sequence[str]) -> Moments:
        if len(leading_columns) > 1:
            raise ValueError(
                "With this many types, at most one predictor may come before the type"
            )
        column_indices = [self.total.columns.index(name) for name in leading_columns]
        scatter, within = (
            float(np.diag(matrix)[column_indices].prod())
            for matrix in (self.total.pooled_scatter(), self.within)
        )
        reference_type, n_reference = self.types.table.agg(
            F.min(PROPERTY_TYPE_COL), min_by(self.types.count(), PROPERTY_TYPE_COL)
        ).first()
        offset = sum(
            map(self.types.mean, leading_columns),
            lit(-float(self.total.pooled_mean()[column_indices].sum())),
        )
        sums = self.types.table.select(
            PROPERTY_TYPE_COL,
            *(self.types.count() * offset**power for power in range(3)),
        )
        omitted_types = [reference_type]
        # The remaining types always include the reference type, and within-type scatter is never explained. The
        # resulting bound usually rules out aliasing, so the loop is skipped.
        while n_reference / self.total.n_rows * within / scatter < ALIAS_TOLERANCE:
            blocks = split_into_blocks(
                sums.toDF(PROPERTY_TYPE_COL, "n", "sum", "squares").where(
                    ~col(PROPERTY_TYPE_COL).isin(omitted_types)
                ),
                [],
                PROPERTY_TYPE_COL,
            )
            running_totals = with_running_totals(
                blocks, [], PROPERTY_TYPE_COL, ["n", "sum", "squares"]
            )
            running_totals = running_totals.withColumn(
                "n_rest", self.total.n_rows - col("n_before")
            )
            residual_scatter = (
                f"{scatter!r}D - squares_before - pow(sum_before, 2) / n_rest"
            )
            unexplained = f"n * (n_rest - n) / n_rest - try_divide(pow(sum + n * sum_before / n_rest, 2), {residual_scatter})"
            aliased = running_totals.where(
                f"{unexplained} < {ALIAS_TOLERANCE}D * n * (1 - n / {self.total.n_rows})"
            )
            # Omitting an aliased type changes the running totals after it, so only the first match is reliable.
            if (
                first_aliased := aliased.agg(F.min(PROPERTY_TYPE_COL)).first()[0]
            ) is None:
                break
            omitted_types.append(first_aliased)
        return self.types.where(col(PROPERTY_TYPE_COL).isin(omitted_types)).collect()

    def combine_means(
        self,
        weights: Mapping[str, float],
        shift: float = 0.0,
        zeroed_types: Sequence[str] = (),
    ) -> TypeValues:
        value = sum(
            (weight * self.types.mean(name) for name, weight in weights.items()),
            lit(shift),
        )
        value = when(col(PROPERTY_TYPE_COL).isin([*zeroed_types]), 0.0).otherwise(value)
        table = self.types.table.select(
            PROPERTY_TYPE_COL, value, self.types.count().cast("long")
        )
        return TypeValues(table=table.toDF(PROPERTY_TYPE_COL, "value", "n_rows"))
