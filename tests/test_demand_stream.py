"""The streamed demand table against the same lines counted in one go."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from monthcast.operators.demand import monthly_demand
from monthcast.sources.tables import TableSet
from monthcast.streaming import demand_stream
from tests.conftest import data_folder, oracle_folders


@pytest.mark.parametrize("folder", oracle_folders())
def test_stream_equals_batch_after_a_restart(spark, scratch_dir, folder, monkeypatch):
    monkeypatch.setattr(demand_stream, "COMPACT_EVERY", 3)
    tables = TableSet(spark, data_folder(folder))
    lines, masters = tables.order_lines.cache(), (tables.product_master, tables.customer_accounts)
    arrivals = f"{scratch_dir}/arrivals"
    half = F.xxhash64("line_id", "loaded_ts") % 2 == 0  # later loads of a line may arrive first
    for part in (lines.where(half), lines.where(~half)):
        part.repartition(3).write.mode("append").parquet(arrivals)
        query = demand_stream.start_demand_stream(spark, arrivals, *masters, f"{scratch_dir}/demand", f"{scratch_dir}/checkpoint",
                                                  max_files_per_trigger=2)
        query.awaitTermination()
    got = {tuple(r)[:3]: r["qty"] for r in demand_stream.read_demand_table(spark, f"{scratch_dir}/demand").select("product", "customer", "period", "qty").collect()}
    want = {tuple(r)[:3]: r["qty"] for r in monthly_demand(lines, *masters).select("product", "customer", "period", "qty").collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_changes_need_no_python_per_line(spark):
    tables = TableSet(spark, data_folder("sf0.001"))
    masters = tables.product_master, tables.customer_accounts
    changes = demand_stream.demand_changes(tables.order_lines, *masters)
    assert "Pandas" not in changes._jdf.queryExecution().toString()
    total = changes.agg(F.sum("qty")).first()[0]
    assert total == pytest.approx(monthly_demand(tables.order_lines, *masters).agg(F.sum("qty")).first()[0])
