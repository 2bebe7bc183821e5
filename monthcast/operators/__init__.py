"""DataFrame -> DataFrame operators of the demand-forecasting chain."""

SERIES_KEYS = ("product", "customer")
