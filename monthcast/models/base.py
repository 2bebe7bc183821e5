"""The plug-in interface: a named model fitted afresh on each series."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np


class SeriesModel(ABC):
    """A forecaster for one regular monthly series.

    ``fit`` receives integer month indexes (``year * 12 + month - 1``) and
    the quantities; ``predict`` receives the future month indexes and
    returns one forecast per month.  A new instance is built for every
    series, so a model never sees another series' history.
    """

    @abstractmethod
    def fit(self, months: np.ndarray, values: np.ndarray) -> "SeriesModel":
        ...

    @abstractmethod
    def predict(self, future: np.ndarray) -> np.ndarray:
        ...


class PluginModel:
    """Adapts a factory of :class:`SeriesModel` to the kernel interface.

    The factory must be picklable (a class or a module-level function),
    since it travels to the executors with the task.
    """

    def __init__(self, name: str, factory: Callable[[], SeriesModel]):
        self.name = name
        self.factory = factory

    def forecast_group(self, months, y, future, ctx):
        preds = np.zeros((y.shape[0], len(future)))
        errors: list[str | None] = [None] * y.shape[0]
        for j in range(y.shape[0]):
            try:
                preds[j] = np.asarray(self.factory().fit(months, y[j]).predict(future), dtype=float)
            except Exception as exc:
                errors[j] = f"{self.name}: {type(exc).__name__}: {exc}"
        return preds, errors
