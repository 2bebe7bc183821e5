"""Per-series forecasting kernels run inside Spark tasks.

A kernel model has a ``name`` and a method
``forecast_group(months, y, future, ctx) -> (preds, errors)`` that fits
every row of ``y`` (series sharing the integer month calendar ``months``)
separately and forecasts the months ``future``.  ``errors`` holds one
entry per series: None, or text describing why that series failed.
"""
from monthcast.models.base import PluginModel, SeriesModel
from monthcast.models.naive import SeasonalNaiveModel


__all__ = ["PluginModel", "SeasonalNaiveModel",
           "SeriesModel"]
