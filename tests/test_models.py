"""Model kernels: closed forms, planted signals and failure handling."""

from __future__ import annotations

import time

import numpy as np
import pytest

from monthcast.models import PluginModel, SeasonalNaiveModel
from monthcast.operators.forecast import safe_forecast_group

START = 2016 * 12


def calendar(n):
    months = np.arange(START, START + n)
    return months, np.arange(START + n, START + n + 12)


def test_failure_is_isolated_to_its_series():
    class Fussy(SeasonalNaiveModel):
        def fit(self, months, values):
            if values[0] < 0:
                raise ValueError("made-up failure for the test")
            return super().fit(months, values)

    months, future = calendar(24)
    y = np.vstack([np.arange(24.0), -np.ones(24), np.full(24, np.nan)])
    preds, errors = safe_forecast_group(PluginModel("fussy", Fussy), months, y, future, {})
    assert errors[0] is None and np.allclose(preds[0], np.arange(12.0, 24.0))
    assert "made-up failure" in errors[1] and np.all(preds[1] == 0)
    assert "non-finite" in errors[2] and np.all(preds[2] == 0)
