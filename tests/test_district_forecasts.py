"""District forecasts: probabilities, quality on held-out days, and models that a later run only loads."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from emberwatch.plans import district_forecasts as df
from emberwatch.plans import models
from emberwatch.plans import zone_features as zf
from emberwatch.plans import zone_panel as zp


def test_severity_levels(spark, sf_small):
    found = df.train_severity_levels(spark, sf_small, rounds=25).toPandas()
    panel = zp.fuse_zone_panel(spark, sf_small)
    rows = df.level_rows(panel).toPandas().sort_values(["date", "district"])
    cut = int(0.8 * len(rows))
    assert set(zip(found.district, found.date)) == set(zip(rows.district[cut:], rows.date[cut:]))
    probabilities = found[["prob_low", "prob_moderate", "prob_high"]].to_numpy()
    assert probabilities.min() >= 0 and probabilities.sum(1) == pytest.approx(1)
    assert (found.severity_pred == np.array(["Low", "Moderate", "High"])[probabilities.argmax(1)]).all()

    shares = rows.severity[:cut].value_counts(normalize=True).reindex([0, 1, 2], fill_value=0).to_numpy()
    loss = lambda p: -np.log(np.maximum(p, 1e-15)).mean()
    assert loss(probabilities[np.arange(len(found)), found.severity]) < loss(shares[found.severity])

    held = df.level_rows(panel).where("not is_train")
    again = df.score_levels(held, df.saved_levels(spark, sf_small)).toPandas()
    both = found.merge(again, on=["district", "date"])
    assert both.prob_high_x.to_numpy() == pytest.approx(both.prob_high_y.to_numpy())
    report, confusion = df.severity_report(spark, sf_small)
    assert {row.label for row in report.collect()} >= {"0", "1", "2"}
    assert sum(row.n for row in confusion.collect()) == len(found)


@pytest.mark.parametrize("seen, expected", [([], (0, 0, 0)), ([1, 1], (0, 1, 0))])
def test_levels_without_a_choice(spark, seen, expected):
    features = ", ".join(f"{name} double" for name in df.LEVEL_FEATURES)
    rows = spark.createDataFrame([(level, True, *[0.0] * len(df.LEVEL_FEATURES)) for level in seen], f"severity int, is_train boolean, {features}")
    assert tuple(df.fit_levels(rows, 2).values()) == expected


def test_surge_forecast_and_a_later_run(spark, sf_small, monkeypatch):
    found = df.forecast_zone_surge(spark, sf_small).toPandas()
    windows = zf.zone_sequence_windows(spark, sf_small).toPandas().sort_values(["date", "district"])
    panel = zp.fuse_zone_panel(spark, sf_small).toPandas()
    usual = panel.groupby("district").thermal_count.mean()
    held = windows[int(0.8 * len(windows)) :]
    surge = {(d, day): int(y >= usual[d] + 2) for d, day, y in zip(held.district, held.date, held.y)}
    tested = found[found.surge.notna()]
    assert {(d, day): s for d, day, s in zip(tested.district, tested.date, tested.surge)} == surge
    tomorrow = found[found.surge.isna()]
    last = panel.date.max()
    assert (tomorrow.date == last + dt.timedelta(days=1)).all()
    assert set(tomorrow.district) == set(panel.district[panel.date == last])
    assert found.probability.between(0, 1).all() and ((found.probability > 0.3) == found.predicted).all()

    ranks, positive = tested.probability.rank(), tested.surge == 1
    if min(positive.sum(), (~positive).sum()) >= 20:
        area = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
        assert area > 0.5

    monkeypatch.setattr(df, "fit_surge_forecast", lambda rows: pytest.fail("trained again"))
    later = df.forecast_surge_tomorrow(spark, sf_small).toPandas()
    assert dict(zip(later.district, later.probability)) == pytest.approx(dict(zip(tomorrow.district, tomorrow.probability)))
    with pytest.raises(ValueError, match="no surge-forecast model"):
        df.forecast_surge_tomorrow(spark, sf_small, version="v0")


def test_a_forecast_replaces_that_of_the_same_date(spark, scratch_dir):
    day = dt.date(2024, 3, 17)
    table = spark.createDataFrame([("a", day), ("b", day)], "grid_id string, forecast_date date")
    assert models.write_forecast(table, scratch_dir, day).count() == 2
    assert models.write_forecast(table.limit(0), scratch_dir, day).count() == 0
    assert models.write_forecast(table, scratch_dir, day + dt.timedelta(days=1)).columns == table.columns
