"""End-to-end jobs built from the operators.

:mod:`monthcast.plans.order_jobs` and :mod:`monthcast.plans.history_jobs`
expose one function per job, each taking ``(spark, folder)`` where
``folder`` holds the input tables as ``<name>.parquet``.
"""
