"""Seasonal naive forecaster as a plug-in model."""

from __future__ import annotations

import numpy as np

from monthcast.models.base import SeriesModel


class SeasonalNaiveModel(SeriesModel):
    """Each future month repeats the value one season (12 months) earlier.

    For a target beyond one season ahead, the latest observed month of the
    same calendar position is used.
    """

    def __init__(self, season: int = 12):
        self.season = season

    def fit(self, months, values):
        if len(values) < self.season:
            raise ValueError(f"needs at least {self.season} months, got {len(values)}")
        self.last_month = int(months[-1])
        self.tail = np.asarray(values[-self.season:], dtype=float)
        return self

    def predict(self, future):
        offsets = (np.asarray(future) - self.last_month - 1) % self.season
        return self.tail[offsets]
