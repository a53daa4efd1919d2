"""Test that the warming forecast calls the model once and does not score duplicate weather scenarios."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from joulebook.models.uses import COOLING_DAYS, forecast_warming_impact
from tests.building import make_df, make_panel_rows


@pytest.mark.parametrize(("steps", "n_asked"), [([0.0, 1.0], 7), ([1.0, 2.0], 9)])
def test_scores_all_scenarios_and_baseline_in_one_pass(spark, steps, n_asked):
    cdds, scored_row_counts = [1000.0, 0.0, -50.0], []
    rows = [
        row | {"property_id": property_id, "cdd": cdds[property_id]}
        for property_id, row in enumerate(make_panel_rows(3))
    ]
    panel_df = make_df(spark, "energy_panel", rows)

    def predict(scenarios_df, prediction_col):
        scored_row_counts.append(scenarios_df.count())
        return scenarios_df.withColumn(prediction_col, col("cdd") + col("year"))

    forecast_df = forecast_warming_impact(
        panel_df, SimpleNamespace(predict=predict), panel_df, steps
    )
    assert scored_row_counts == [n_asked]
    assert sorted(
        forecast_df.select("property_id", "warming_f", "eui_change").collect()
    ) == [
        (property_id, step, max(cdd + step * COOLING_DAYS, 0) - cdd)
        for property_id, cdd in enumerate(cdds)
        for step in steps
    ]
