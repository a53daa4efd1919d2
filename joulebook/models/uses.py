"""Model applications: outlier detection for readings, fuel and emissions modelling, and weather sensitivity analysis."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from joulebook.concurrency import run_concurrently
from joulebook.functions.numbers import constant
from joulebook.models.forest import (
    DEFAULT_FOREST,
    Forest,
    RandomForestSettings,
    fit_forest,
)
from joulebook.models.linear import (
    LeastSquares,
    LinearModel,
    solve_normal_equations,
    fit_linear,
)
from joulebook.operators.distributions import Distribution
from joulebook.operators.evaluation import (
    METRICS,
    MODEL_NAMES,
    Model,
    compute_error_metrics,
    score,
)
from joulebook.operators.joins import fill_missing_groups, lookup_join
from joulebook.operators.moments import measure
from joulebook.operators.ordering import first_per_key
from joulebook.operators.reshaping import stack
from joulebook.operators.sampling import (
    Holdout,
    in_modelling_years,
    in_validation_year,
    is_complete,
    label_periods,
)
from joulebook.schema import (
    AREA_COL,
    EUI_COL,
    MODEL_COLUMNS,
    PREDICTORS,
    SCORE_COL,
    PROPERTY_TYPE_COL,
    WEATHER_COLUMNS,
)
from joulebook.sources.tables import create_small_df

EMISSIONS = "total_ghg_emissions"
FUEL_USES = {"gas": "natural_gas_use", "electricity": "electricity_use"}
# Two fuels are collinear if one leaves less than this fraction of the other's sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-12

# Scores are percentiles, so the median building scores 50.
MEDIAN_SCORE = 50

FORECAST_YEAR = 2030
WARMING_STEPS = (0.0, 1.0, 2.0, 4.0)
# Days per year above the degree-day base temperature in a temperate climate. Warming increases cooling on these days
# and reduces heating on the others.
COOLING_DAYS = 120


def predict_with_status(rows: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``predicted`` and a ``status``: ``incomplete`` (not predicted), ``unseen_type`` or ``scored``."""
    effect = col("_effect")
    status = (
        when(~is_complete(), "incomplete")
        .when(effect.isNotNull(), "scored")
        .otherwise("unseen_type")
    )
    outputs = {
        "status": status,
        "predicted": when(is_complete(), model.equation(effect)),
    }
    return model.effects.attach(rows, "_effect").withColumns(outputs).drop("_effect")


def suspect_readings(rows: DataFrame, model: Model) -> DataFrame:
    """Return rows whose residual is an outlier within their property type, with a too-high or too-low ``verdict``."""
    outliers = Distribution(
        score(rows, model), "residual", [PROPERTY_TYPE_COL]
    ).outliers("row_id")
    verdict = when(col("side") == "low", "reading_too_high").otherwise(
        "reading_too_low"
    )
    return outliers.withColumn("verdict", verdict).drop("side", "fence")


def _fuel_intensity(fuel: str) -> Column:
    """Return a fuel's use per square foot, or null if the use is missing or the area is not positive."""
    return expr(f"if({AREA_COL} > 0, {FUEL_USES[fuel]} / {AREA_COL}, NULL)")


def _compute_fuel_statistics(train: DataFrame) -> LeastSquares:
    """Compute the sufficient statistics for regressing both fuel intensities on the predictors."""
    return LeastSquares.measure(
        train.withColumns({fuel: _fuel_intensity(fuel) for fuel in FUEL_USES}),
        labels=[*FUEL_USES],
    )


def _with_predicted_intensities(rows: DataFrame, fuel_stats: LeastSquares) -> DataFrame:
    """Add each fuel's predicted intensity as a column named after the fuel."""
    for fuel in FUEL_USES:
        rows = fuel_stats.solve(label=fuel).predict(rows, fuel)
    return rows


def evaluate_fuel_models(holdout: Holdout) -> DataFrame:
    """Regress each fuel's use per square foot on the predictors, and evaluate on the test and validation sets.

    Rows missing a fuel's use or a positive area are excluded for that fuel. Both models are fitted in a single pass.
    """
    fuel_stats = _compute_fuel_statistics(holdout.train)
    train_sizes = [
        (fuel, set_name, fuel_stats.n_rows(fuel))
        for fuel in FUEL_USES
        for set_name in ("test", "validation")
    ]
    fuel_structs = array(
        *(
            struct(lit(fuel), _fuel_intensity(fuel), col(fuel).alias("predicted"))
            for fuel in FUEL_USES
        )
    )
    scored = _with_predicted_intensities(
        holdout.test_and_validation(), fuel_stats
    ).select("set_name", inline(fuel_structs))
    scored = scored.toDF("set_name", "fuel", "actual", "predicted")
    metrics = compute_error_metrics(scored, ["fuel", "set_name"])
    all_groups = create_small_df(
        metrics.sparkSession,
        train_sizes,
        "fuel string, set_name string, n_train bigint",
    )
    joined = fill_missing_groups(
        all_groups, metrics, ["fuel", "set_name"], ["n_scored"]
    )
    return joined.select(*all_groups.columns, "n_scored", *METRICS)


def emission_factors(rows: DataFrame) -> dict[str, float | None]:
    """Estimate tonnes emitted per kBtu of each fuel by least squares with no intercept; all None if not identifiable."""
    columns = [*FUEL_USES.values(), EMISSIONS]
    moments = measure(rows.dropna(subset=columns), columns)
    gram_matrix = moments.scatter.sum(axis=0) + np.einsum(
        "c,ci,cj->ij", moments.count, moments.mean, moments.mean
    )
    independent_columns, factors = solve_normal_equations(
        gram_matrix, _COLLINEARITY_TOLERANCE * np.diag(gram_matrix)
    )
    return (
        dict(zip(FUEL_USES, factors.tolist()))
        if len(independent_columns) == len(FUEL_USES)
        else dict.fromkeys(FUEL_USES)
    )


def forecast_emissions(holdout: Holdout) -> DataFrame:
    """Predict emissions for validation rows with a positive area, from predicted fuel use and emission factors.

    Models and factors are fitted on the training set. Negative predicted use is clipped to zero.
    """
    tasks = [
        partial(_compute_fuel_statistics, holdout.train),
        partial(emission_factors, holdout.train),
    ]
    fuel_stats, factors = run_concurrently(holdout.panel.sparkSession, tasks)
    use_cols = {
        fuel: when(col(fuel) < 0, 0.0).otherwise(col(fuel)) * col(AREA_COL)
        for fuel in FUEL_USES
    }
    factor_cols = {fuel: lit(factor).cast("double") for fuel, factor in factors.items()}
    return _with_predicted_intensities(
        holdout.validation.where(col(AREA_COL) > 0), fuel_stats
    ).select(
        "row_id",
        "property_id",
        *(use_col.alias(f"predicted_{fuel}") for fuel, use_col in use_cols.items()),
        *(
            factor_col.alias(f"{fuel}_factor")
            for fuel, factor_col in factor_cols.items()
        ),
        sum(use_cols[fuel] * factor_cols[fuel] for fuel in FUEL_USES).alias(
            "predicted_emissions"
        ),
        col(EMISSIONS).alias("reported_emissions"),
    )


def retrofit_savings(
    holdout: Holdout,
    settings: RandomForestSettings = DEFAULT_FOREST,
    target_score: int = MEDIAN_SCORE,
) -> DataFrame:
    """Estimate the fuel and emissions each validation row with a positive area would save by reaching ``target_score``.

    One forest per fuel is fitted to use per square foot, and predicts it at both the current and the target score.
    Rows already at or above the target save nothing. Savings are not clipped, so they may be negative.
    """
    buildings = holdout.validation.where(col(AREA_COL) > 0).select(
        "row_id", "property_id", *PREDICTORS
    )

    def fit_fuel_forest(fuel: str) -> Forest:
        return fit_forest(
            holdout.train.withColumn(EUI_COL, _fuel_intensity(fuel)).where(
                isnotnull(EUI_COL)
            ),
            settings,
        )

    def estimate_savings(fuel: str, forest: Forest) -> DataFrame:
        retrofitted = forest.predict(buildings, "intensity_now").withColumn(
            SCORE_COL, greatest(SCORE_COL, lit(target_score))
        )
        saving = expr(f"(intensity_now - intensity_after) * {AREA_COL}")
        return forest.predict(retrofitted, "intensity_after").select(
            "row_id",
            lit(fuel).alias("fuel"),
            "property_id",
            col(SCORE_COL).alias("target_score"),
            "intensity_now",
            "intensity_after",
            saving.alias("energy_saving"),
            (saving * lit(factors[fuel]).cast("double")).alias("emission_saving"),
        )

    tasks = [
        partial(emission_factors, holdout.train),
        *(partial(fit_fuel_forest, fuel) for fuel in FUEL_USES),
    ]
    factors, *forests = run_concurrently(buildings.sparkSession, tasks)
    return stack(map(estimate_savings, FUEL_USES, forests))


def compare_weather_models(
    panel: DataFrame, settings: RandomForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Fit a regression and a forest on both per-row weather and yearly mean weather, and validate all four models.

    ``weather_share`` is the fraction of a forest's error reduction that comes from splits on weather features.
    """
    spark = panel.sparkSession
    local_df = (
        label_periods(panel).where(is_complete()).select("row_id", *MODEL_COLUMNS)
    )
    yearly_means = local_df.groupBy("year").agg(
        *(avg(name).alias(name) for name in WEATHER_COLUMNS)
    )
    datasets = {
        "local": local_df,
        "regional": lookup_join(
            local_df.drop(*WEATHER_COLUMNS),
            yearly_means,
            ["year"],
            spread_by=["row_id"],
        ),
    }
    n_train = local_df.where(in_modelling_years()).count()

    def fit_and_evaluate(weather: str, model_name: str) -> tuple:
        train = datasets[weather].where(in_modelling_years())
        weather_share = None
        if model_name == "random_forest":
            model = fit_forest(train, settings)
            weather_share = sum(
                row.error_share
                for row in model.importances(spark).collect()
                if row.feature in WEATHER_COLUMNS
            )
        else:
            model = fit_linear(train)
        metrics = compute_error_metrics(
            score(datasets[weather].where(in_validation_year()), model)
        ).first()
        return (
            weather,
            MODEL_NAMES[model_name],
            n_train,
            metrics.n_rows,
            metrics.rmse,
            metrics.mae,
            weather_share,
        )

    tasks = (
        partial(fit_and_evaluate, weather, model_name)
        for weather in datasets
        for model_name in ("multiple_regression", "random_forest")
    )
    return create_small_df(
        spark,
        run_concurrently(spark, tasks),
        "weather string, model string, n_train bigint, n_validation bigint, rmse double, mae double,"
        " weather_share double",
    )


def forecast_warming_impact(
    panel: DataFrame,
    model: Model,
    train: DataFrame,
    steps: Sequence[float] = WARMING_STEPS,
    year: int = FORECAST_YEAR,
    cooling_days: int = COOLING_DAYS,
) -> DataFrame:
    """Predict each property's EUI in ``year`` with its latest weather warmed by each of ``steps`` degrees F.

    ``eui_change`` is relative to the same year without warming. Trees do not extrapolate beyond the weather range of
    their training set, ``train``, so rows flagged ``beyond_training_weather`` understate the change.
    """
    complete_df = panel.where(is_complete() & isnotnull("property_id")).select(
        "property_id", "row_id", *PREDICTORS
    )
    latest_df = first_per_key(
        complete_df, ["property_id"], [desc("year"), desc("row_id")]
    )
    warming = col("warming_f")
    steps_array = constant(list(steps), "array<double>")
    warmed_weather = {
        "cdd": greatest(col("cdd") + warming * cooling_days, lit(0.0)),
        "hdd": greatest(col("hdd") - warming * (365 - cooling_days), lit(0.0)),
        "mean_max_temp": col("mean_max_temp") + warming,
        "mean_min_temp": col("mean_min_temp") + warming,
    }
    # A zero step doubles as the baseline, unless negative degree days would be clipped. Otherwise, add a null step for it.
    zero_is_baseline = lit(0 in steps) & (least("cdd", "hdd") >= 0)
    scenario_steps = when(zero_is_baseline, steps_array).otherwise(
        array_append(steps_array, lit(None).cast("double"))
    )
    scenarios_df = latest_df.withColumn(
        "warming_f", explode(scenario_steps)
    ).withColumns(
        {
            name: when(warming.isNull(), col(name)).otherwise(value)
            for name, value in warmed_weather.items()
        }
        | {
            "base_year": col("year"),
            "year": lit(year),
            "unwarmed": warming.isNull() | zero_is_baseline & (warming == 0),
        }
    )
    baseline_eui = F.max(when(col("unwarmed"), col("predicted_eui"))).over(
        Window.partitionBy("property_id")
    )
    training_ranges = train.select(
        struct(
            *(array(F.min(name), F.max(name)).alias(name) for name in WEATHER_COLUMNS)
        )
    ).scalar()
    out_of_range = " OR ".join(
        f"{name} NOT BETWEEN seen.{name}[0] AND seen.{name}[1]"
        for name in WEATHER_COLUMNS
    )
    return (
        model.predict(scenarios_df, "predicted_eui")
        .withColumn("unwarmed_eui", baseline_eui)
        .where(warming.isNotNull())
        .withColumn("seen", training_ranges)
        .selectExpr(
            "property_id",
            PROPERTY_TYPE_COL,
            "base_year",
            "year AS forecast_year",
            "warming_f",
            *WEATHER_COLUMNS,
            "predicted_eui",
            "predicted_eui - unwarmed_eui AS eui_change",
            f"{out_of_range} AS beyond_training_weather",
        )
    )
