"""monthcast: monthly demand analytics and forecasting on Apache Spark.

The package turns order histories (long order-line tables or wide CSV
extracts) into product-by-customer monthly series, selects the
highest-volume products and customers, segments series with PCA and
k-means, and forecasts every series 12 months ahead with an ensemble of
an additive trend/season model, a seasonal ARIMA model and a random
forest.  Every step is a DataFrame -> DataFrame function; model kernels
run inside Arrow-batched ``mapInPandas`` tasks over packed series.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
