"""Least-squares regression from a single aggregation, dropping columns that are collinear with earlier ones.

The year and its four weather measures are linearly dependent, so the full design has no unique solution. MLlib
would spread the weight over all five, which changes the predictions for a new year. Here, a column that depends on
earlier ones is *aliased*: it gets no coefficient.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnan, isnull, lit, when

from joulebook.concurrency import run_concurrently
from joulebook.models.design import TypeValues, design_columns, max_listed_types
from joulebook.models.type_blocks import (
    ALIAS_TOLERANCE,
    InMemoryTypeMoments,
    DistributedTypeMoments,
)
from joulebook.operators.evaluation import compute_error_metrics, with_fold_summary
from joulebook.operators.joins import lookup_join
from joulebook.operators.moments import NULLS, CellTable, Moments
from joulebook.operators.reshaping import stack
from joulebook.schema import EUI_COL, PREDICTORS, PROPERTY_TYPE_COL
from joulebook.sources import files
from joulebook.sources.tables import create_small_df

INTERCEPT = "(Intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: an intercept, slopes for the unaliased numeric predictors, and an effect per property type.

    The reference type and the ``aliased_types`` have an effect of zero. If fitted on empty input, it predicts null.
    """

    predictors: tuple[str, ...]
    intercept: float | None = None
    slopes: dict[str, float] = field(default_factory=dict)
    effects: TypeValues = field(default_factory=TypeValues)
    aliased_types: tuple[str, ...] = ()

    def equation(self, type_effect: Column) -> Column:
        """Return the prediction as a column expression, given the row's property type effect (null if unseen)."""
        terms = expr(
            " + ".join(
                ["0D", *(f"{slope!r}D * {name}" for name, slope in self.slopes.items())]
            )
        )
        return (
            lit(self.intercept).cast("double") + terms + coalesce(type_effect, lit(0.0))
        )

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a prediction column to a batch or streaming DataFrame."""
        return (
            self.effects.attach(df, "_effect")
            .withColumn(output_col, self.equation(col("_effect")))
            .drop("_effect")
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, starting with the intercept. Aliased terms have a null coefficient."""
        schema = "term string, term_no int, coefficient double, aliased boolean"
        if self.intercept is None:
            return create_small_df(spark, [], schema)
        term = col("column_name")
        type_effect = when(
            ~term.isin(
                [
                    PROPERTY_TYPE_COL + property_type
                    for property_type in self.aliased_types
                ]
            ),
            col("value"),
        )
        coefficient = coalesce(
            *(
                when(term == predictor, slope)
                for predictor, slope in self.slopes.items()
            ),
            type_effect,
        )
        columns_df = design_columns(spark, self.effects, self.predictors)
        intercept_df = create_small_df(
            spark, [(INTERCEPT, 0, self.intercept, False)], schema
        )
        return intercept_df.union(
            columns_df.select(term, "column_no", coefficient, coefficient.isNull())
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        aliased_predictors = [
            name
            for name in self.predictors
            if name != PROPERTY_TYPE_COL and name not in self.slopes
        ]
        metadata = vars(self) | {
            "effects": self.effects.save(model_dir),
            "aliased_predictors": aliased_predictors,
        }
        files.write_text(
            spark, f"{model_dir}/model.json", json.dumps(metadata, indent=1)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        metadata = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
        effects = TypeValues.load(spark, model_dir, metadata["effects"])
        aliased_types = tuple(metadata["aliased_types"])
        return cls(
            tuple(metadata["predictors"]),
            metadata["intercept"],
            metadata["slopes"],
            effects,
            aliased_types,
        )


@dataclass(frozen=True)
class LeastSquares:
    """Sufficient statistics, computed in one pass, for fitting a regression on any subset of groups and any label.

    Grouping by property type avoids expanding its indicator columns. With few types, ``moments`` holds the per-type
    statistics. With many, they stay distributed in ``by_type``, and ``moments`` is pooled over the types.
    """

    moments: Moments
    by_type: CellTable | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        predictors: Sequence[str] = PREDICTORS,
        labels: Sequence[str] = (EUI_COL,),
        keys: Sequence[str] = (),
    ) -> "LeastSquares":
        """Compute the sufficient statistics of ``df``, grouped by the low-cardinality columns in ``keys``."""
        columns = [*(name for name in predictors if name != PROPERTY_TYPE_COL), *labels]
        if PROPERTY_TYPE_COL not in predictors:
            return cls(CellTable.of(df, columns, keys).collect())
        grouped_moments = CellTable.of(
            df.withColumn("untyped", isnull(PROPERTY_TYPE_COL)),
            columns,
            [*keys, "untyped", PROPERTY_TYPE_COL],
        )
        if local_moments := grouped_moments.collect(max_listed_types(df.sparkSession)):
            return cls(local_moments)
        grouped_moments = grouped_moments.stored()
        return cls(
            grouped_moments.pooled([*keys, "untyped", NULLS]).collect(), grouped_moments
        )

    def parts(self, key: str) -> list:
        """Return the sorted distinct values of a grouping key."""
        return sorted(set(self.moments.keys[key]))

    def among(self, key: str, values: Collection) -> "LeastSquares":
        """Filter the statistics to the groups whose ``key`` is in ``values``."""
        mask = np.array([value in values for value in self.moments.keys[key]], bool)
        return LeastSquares(
            self.moments.where(mask),
            self.by_type and self.by_type.where(col(key).isin([*values])),
        )

    def n_rows(self, label: str = EUI_COL) -> int:
        return self.moments.where(self.moments.filled(label)).n_rows

    def _types(
        self, moments: Moments, label: str
    ) -> InMemoryTypeMoments | DistributedTypeMoments:
        if self.by_type is None:
            return InMemoryTypeMoments(
                moments.merged(PROPERTY_TYPE_COL, moments.keys[PROPERTY_TYPE_COL])
            )
        return DistributedTypeMoments(
            self.by_type.where(~isnan(self.by_type.mean(label)))
            .pooled([PROPERTY_TYPE_COL])
            .stored(),
            moments,
        )

    def type_means(self) -> TypeValues:
        """Return the mean EUI of each property type."""
        return self._types(self.moments, EUI_COL).combine_means({EUI_COL: 1.0})

    def solve(
        self, predictors: Sequence[str] = PREDICTORS, label: str = EUI_COL
    ) -> LinearModel:
        """Fit a least-squares model to the rows with a non-null label."""
        moments = self.moments.where(self.moments.filled(label))
        numeric_predictors = [name for name in predictors if name != PROPERTY_TYPE_COL]
        if any(moments.keys.get("untyped", ())) or not all(
            moments.filled(name).all() for name in numeric_predictors
        ):
            raise ValueError(
                "Rows with a null predictor must be set aside before fitting"
            )
        if not moments.n_rows:
            return LinearModel(tuple(predictors))
        column_indices = [
            moments.columns.index(name) for name in (*numeric_predictors, label)
        ]
        total_scatter = moments.pooled_scatter()[np.ix_(column_indices, column_indices)]
        min_pivots = ALIAS_TOLERANCE * np.diag(total_scatter)

        def fit_coefficients(
            scatter: np.ndarray, mean: np.ndarray
        ) -> tuple[float, dict[str, float]]:
            retained_indices, slopes = solve_normal_equations(scatter, min_pivots)
            slopes_by_name = {
                numeric_predictors[index]: slope
                for index, slope in zip(retained_indices, slopes.tolist(), strict=True)
            }
            return (
                float(
                    mean[column_indices[-1]]
                    - mean[column_indices][retained_indices] @ slopes
                ),
                slopes_by_name,
            )

        intercept, slopes = fit_coefficients(total_scatter, moments.pooled_mean())
        if PROPERTY_TYPE_COL not in predictors:
            return LinearModel(tuple(predictors), intercept, slopes)

        # Each indicator gives its type a separate intercept, so the slopes are estimated from the within-type scatter.
        leading_predictors = predictors[: predictors.index(PROPERTY_TYPE_COL)]
        type_moments = self._types(moments, label)
        min_pivots[: len(leading_predictors)] = [
            0 if name in slopes else np.inf for name in leading_predictors
        ]
        baseline_moments = type_moments.without_indicator(
            [name for name in leading_predictors if name in slopes]
        )
        within_scatter = (
            type_moments.within
            - baseline_moments.scatter.sum(axis=0)
            + baseline_moments.pooled_scatter()
        )
        (intercept, slopes), baseline_types = fit_coefficients(
            within_scatter[np.ix_(column_indices, column_indices)],
            baseline_moments.pooled_mean(),
        ), list(baseline_moments.keys[PROPERTY_TYPE_COL])
        effects = type_moments.combine_means(
            {label: 1.0} | {name: -slope for name, slope in slopes.items()},
            -intercept,
            baseline_types,
        )
        return LinearModel(
            tuple(predictors), intercept, slopes, effects, tuple(baseline_types[1:])
        )


def fit_linear(df: DataFrame, predictors: Sequence[str] = PREDICTORS) -> LinearModel:
    """Regress EUI on the predictors, none of which may be null."""
    return LeastSquares.measure(df, predictors).solve(predictors)


def solve_normal_equations(
    scatter: np.ndarray, min_pivots: np.ndarray
) -> tuple[list[int], np.ndarray]:
    """Solve normal equations whose last column is the label. Return the retained columns' indices and coefficients.

    Each pivot is the variance unexplained by earlier columns. A column is dropped if its pivot is below its minimum.
    """
    reduced, retained_indices = scatter.copy(), []
    for index in range(len(scatter) - 1):
        pivot = reduced[index, index]
        trailing = slice(index + 1, None)
        if pivot > 0 and pivot >= min_pivots[index]:
            retained_indices.append(index)
            reduced[trailing, trailing] -= (
                np.outer(reduced[trailing, index], reduced[index, trailing]) / pivot
            )
    return retained_indices, np.linalg.solve(
        np.triu(reduced[np.ix_(retained_indices, retained_indices)]),
        reduced[retained_indices, -1],
    )


def cross_validate_linear(
    df: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> tuple[DataFrame, LinearModel]:
    """Return the validation error per ``fold``, with its mean and spread, and the model refitted on all rows.

    Fitting all the models takes one pass over the data, and scoring them takes a second.
    """
    stats = LeastSquares.measure(df, predictors, keys=["fold"])
    train_stats_by_fold = {
        fold: stats.among("fold", set(stats.parts("fold")) - {fold})
        for fold in stats.parts("fold")
    }
    return with_fold_summary(
        _compute_errors_by_group(df, "fold", train_stats_by_fold, predictors)
    ), stats.solve(predictors)


def backtest_linear(df: DataFrame) -> DataFrame:
    """Return the error for each year after the first, using a model fitted on the ``n_train`` rows of earlier years."""
    stats = LeastSquares.measure(df.withColumn("period", col("year")), keys=["period"])
    years = stats.parts("period")
    train_stats_by_year = {
        year: stats.among("period", years[:index])
        for index, year in enumerate(years[1:], 1)
    }
    errors_df = _compute_errors_by_group(
        df, "year", train_stats_by_year, PREDICTORS
    ).drop("n_rows")
    train_sizes = [
        (year, train_stats.n_rows())
        for year, train_stats in train_stats_by_year.items()
    ]
    return create_small_df(
        df.sparkSession, train_sizes, "year int, n_train bigint"
    ).join(errors_df, "year")


def _compute_errors_by_group(
    df: DataFrame,
    group_col: str,
    train_stats_by_group: Mapping[int, LeastSquares],
    predictors: Sequence[str],
) -> DataFrame:
    """Score each group with its own model in a single pass, and return the error metrics per group."""
    models = run_concurrently(
        df.sparkSession,
        (partial(stats.solve, predictors) for stats in train_stats_by_group.values()),
    )
    prediction = when(isnull(group_col), lit(None).cast("double"))
    effect_dfs = []
    for group_id, model in zip(train_stats_by_group, models, strict=True):
        type_effect = model.effects.of_listed()
        if model.effects.table is not None:
            type_effect = col("_effect")
            effect_dfs.append(
                model.effects.table.selectExpr(
                    f"{group_id} AS {group_col}", PROPERTY_TYPE_COL, "value AS _effect"
                )
            )
        prediction = prediction.when(
            expr(f"{group_col} = {group_id}"), model.equation(type_effect)
        )
    if effect_dfs:
        df = lookup_join(
            df, stack(effect_dfs), [group_col, PROPERTY_TYPE_COL], df.columns
        )
    return compute_error_metrics(
        df.select(
            group_col, col(EUI_COL).alias("actual"), prediction.alias("predicted")
        ),
        [group_col],
    )
