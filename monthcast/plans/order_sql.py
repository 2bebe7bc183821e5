"""Reference SQL (DuckDB dialect) for the order-line jobs.

Each constant states in plain SQL what the same-named job in
:mod:`monthcast.plans.order_jobs` returns, over views named after the
input tables.  The tests run both and compare.
"""

# Demand: latest load of each line, keyed by the master descriptions.
_DEMAND_CTE = """
lines AS (
  SELECT line_id, arg_max(struct_pack(order_ts, customer_code, product_code, qty_ordered, qty_billed),
                          loaded_ts) AS v
  FROM order_lines GROUP BY line_id
),
kept AS (
  SELECT v.product_code AS pc, v.customer_code AS cc,
         date_trunc('month', v.order_ts)::DATE AS period,
         coalesce(CASE WHEN isnan(v.{metric}) THEN 0 ELSE v.{metric} END, 0) AS qty
  FROM lines WHERE v.order_ts IS NOT NULL
),
demand AS (
  SELECT p.description AS product, c.description AS customer, period, sum(qty) AS qty
  FROM kept
  JOIN product_master p ON p.product_code = kept.pc
  JOIN customer_accounts c ON c.customer_code = kept.cc
  WHERE p.description IS NOT NULL AND c.description IS NOT NULL
  GROUP BY ALL
)"""

DEMAND_CTE = _DEMAND_CTE.format(metric="qty_ordered")

MONTHLY_DEMAND = f"WITH {DEMAND_CTE} SELECT product, customer, period, qty FROM demand"

BILLED_MONTHLY_DEMAND = (f"WITH {_DEMAND_CTE.format(metric='qty_billed')} "
                         "SELECT product, customer, period, qty FROM demand")

DIMENSION_TOTALS = f"""WITH {DEMAND_CTE}
SELECT 'product' AS dimension, product AS value, sum(qty) AS total_qty FROM demand GROUP BY product
UNION ALL
SELECT 'customer', customer, sum(qty) FROM demand GROUP BY customer"""

SERIES_LAST_PERIOD = f"""WITH {DEMAND_CTE}
SELECT product, customer, min(period) AS first_period, max(period) AS last_period,
       count(*)::INTEGER AS n_periods
FROM demand GROUP BY product, customer"""

DISTINCT_SERIES = f"WITH {DEMAND_CTE} SELECT DISTINCT product, customer FROM demand"

RUN_COUNTS = f"""WITH {DEMAND_CTE},
span AS (SELECT (date_diff('month', min(period), max(period)) + 1) AS months FROM demand),
counts AS (SELECT count(*) AS demand_rows, count(DISTINCT (product, customer)) AS series FROM demand)
SELECT demand_rows, series, series * coalesce(months, 0) AS dense_rows,
       (SELECT count(*) FROM forecast_csv_lines WHERE line_no > 0) AS forecast_rows
FROM counts, span"""

_CALENDAR = """calendar AS (
  SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period FROM demand
)"""

_DENSE_CTE = f"""{DEMAND_CTE},
{_CALENDAR},
dense AS (
  SELECT s.product, s.customer, calendar.period, coalesce(d.qty, 0) AS qty
  FROM (SELECT DISTINCT product, customer FROM demand) s CROSS JOIN calendar
  LEFT JOIN demand d ON d.product = s.product AND d.customer = s.customer AND d.period = calendar.period
)"""

ORDER_LINES_TO_DEMAND = f"WITH {_DENSE_CTE} SELECT product, customer, period, qty FROM dense"

REGULARIZE_MONTHLY = f"""WITH {DEMAND_CTE},
spans AS (SELECT product, customer, min(period) AS lo, max(period) AS hi FROM demand GROUP BY ALL),
months AS (SELECT product, customer, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS period FROM spans)
SELECT m.product, m.customer, m.period, coalesce(d.qty, 0) AS qty
FROM months m LEFT JOIN demand d USING (product, customer, period)"""

MIN_HISTORY_FILTER = f"""WITH {DEMAND_CTE}
SELECT product, customer, period, qty FROM demand
QUALIFY count(*) OVER (PARTITION BY product, customer) >= 12"""

TRAINING_CUTOFF = f"""WITH {DEMAND_CTE}
SELECT product, customer, period, qty FROM demand WHERE period < DATE '2025-01-01'"""

TOP_SERIES_CTE = f"""{DEMAND_CTE},
top_p AS (
  SELECT product, sum(qty) AS total_qty FROM demand GROUP BY product
  ORDER BY total_qty DESC, product LIMIT 10
),
top_c AS (
  SELECT customer, sum(qty) AS total_qty FROM demand GROUP BY customer
  ORDER BY total_qty DESC, customer LIMIT 5
),
top_rows AS (
  SELECT * FROM demand
  WHERE product IN (SELECT product FROM top_p) AND customer IN (SELECT customer FROM top_c)
),
{_CALENDAR},
panel AS (
  SELECT s.product, s.customer, calendar.period, coalesce(d.qty, 0) AS qty
  FROM (SELECT DISTINCT product, customer FROM top_rows) s CROSS JOIN calendar
  LEFT JOIN top_rows d ON d.product = s.product AND d.customer = s.customer AND d.period = calendar.period
),
last_month AS (SELECT max(period) AS t FROM calendar)"""

TOP_PRODUCTS = f"""WITH {DEMAND_CTE}
SELECT product, total_qty, rank::INTEGER AS rank FROM (
  SELECT product, sum(qty) AS total_qty,
         row_number() OVER (ORDER BY sum(qty) DESC, product) AS rank
  FROM demand GROUP BY product) WHERE rank <= 10"""

TOP_CUSTOMERS = f"""WITH {DEMAND_CTE}
SELECT customer, total_qty, rank::INTEGER AS rank FROM (
  SELECT customer, sum(qty) AS total_qty,
         row_number() OVER (ORDER BY sum(qty) DESC, customer) AS rank
  FROM demand GROUP BY customer) WHERE rank <= 5"""

FILTER_TOP_SERIES = f"WITH {TOP_SERIES_CTE} SELECT product, customer, period, qty FROM top_rows"

TOP_SERIES_PANEL = f"WITH {TOP_SERIES_CTE} SELECT product, customer, period, qty FROM panel"

SERIES_LOOKUP = f"""WITH {DEMAND_CTE}
SELECT product, customer, period, qty FROM demand
WHERE product = 'Piñón cónico M8x25mm' AND customer = 'Distribuidora Tarnelvi del Norte S.A. de C.V.'"""

SERIES_PROFILE_MATRIX = f"""WITH {TOP_SERIES_CTE}
SELECT product, customer, list(qty ORDER BY period) AS profile FROM panel GROUP BY ALL"""

STANDARDIZE_PROFILES = f"""WITH {TOP_SERIES_CTE},
stats AS (SELECT period, avg(qty) AS mu, stddev_pop(qty) AS sd FROM panel GROUP BY period)
SELECT product, customer, period,
       CASE WHEN sd = 0 THEN 0.0 ELSE (qty - mu) / sd END AS z
FROM panel JOIN stats USING (period)"""

CALENDAR_FEATURES = f"""WITH {DEMAND_CTE},
bounds AS (SELECT min(period) AS lo, max(period) AS hi FROM demand),
months AS (SELECT unnest(generate_series(lo, (hi + INTERVAL 12 MONTH)::DATE, INTERVAL 1 MONTH))::DATE AS period,
                  hi FROM bounds)
SELECT period, year(period)::INTEGER AS year, month(period)::INTEGER AS month,
       quarter(period)::INTEGER AS quarter, period > hi AS future
FROM months"""

FORECAST_HORIZON = f"""WITH {DEMAND_CTE},
last AS (SELECT product, customer, max(period) AS t FROM demand GROUP BY ALL)
SELECT product, customer, h::INTEGER AS step, (t + to_months(h))::DATE AS period
FROM last, range(1, 13) r(h)"""

HOLIDAY_FEATURES = f"""WITH {TOP_SERIES_CTE},
months AS (
  SELECT unnest(generate_series(min(period), (max(period) + INTERVAL 12 MONTH)::DATE,
                                INTERVAL 1 MONTH))::DATE AS period
  FROM panel
),
mx AS (
  SELECT period, 'MX' AS country, 'new_year' AS holiday FROM months WHERE month(period) = 1
  UNION ALL SELECT period, 'MX', 'labour_day' FROM months WHERE month(period) = 5
  UNION ALL SELECT period, 'MX', 'constitution_day' FROM months
    WHERE month(period) = 2 AND year(period) >= 2006 AND isodow(period) = 1
  UNION ALL SELECT period, 'MX', 'transfer_of_power' FROM months
    WHERE (month(period) = 12 AND year(period) BETWEEN 1970 AND 2018 AND (year(period) - 1970) % 6 = 0)
       OR (month(period) = 10 AND year(period) >= 2024 AND (year(period) - 2024) % 6 = 0)
)
SELECT * FROM mx
UNION ALL
SELECT DISTINCT holiday_date AS period, country, holiday_name AS holiday
FROM holiday_calendar
WHERE country <> 'MX' AND holiday_date IN (SELECT period FROM months)"""

SHIFTED_YEAR = """
  SELECT product, customer, (period + INTERVAL 12 MONTH)::DATE AS period, qty AS forecast
  FROM {panel} WHERE period > (SELECT t FROM last_month) - INTERVAL 12 MONTH"""

TOP_SERIES_NAIVE_FORECAST = f"""WITH {TOP_SERIES_CTE}
SELECT period, product, customer, greatest(forecast, 0) AS forecast FROM ({SHIFTED_YEAR.format(panel='panel')})"""

FORECAST_CSV_SINK = TOP_SERIES_NAIVE_FORECAST

FORECAST_CUSTOM_MODEL = f"""WITH {_DENSE_CTE},
last_month AS (SELECT max(period) AS t FROM calendar)
SELECT product, customer, 'seasonal_naive' AS model, period, forecast FROM ({SHIFTED_YEAR.format(panel='dense')})"""

CLIP_NON_NEGATIVE = f"""WITH {_DENSE_CTE},
last_month AS (SELECT max(period) AS t FROM calendar)
SELECT product, customer, 'seasonal_naive' AS model, period,
       CASE WHEN forecast IS NULL THEN NULL ELSE greatest(forecast, 0) END AS forecast
FROM ({SHIFTED_YEAR.format(panel='dense')})"""

_MEMBER_INPUTS = f"""{TOP_SERIES_CTE},
series AS (SELECT DISTINCT product, customer FROM panel),
steps AS (
  SELECT s.product, s.customer, h, (t + to_months(h))::DATE AS period,
         (SELECT qty FROM panel p WHERE p.product = s.product AND p.customer = s.customer
            AND p.period = (t + to_months(h - 12))::DATE) AS q_season,
         (SELECT qty FROM panel p WHERE p.product = s.product AND p.customer = s.customer
            AND p.period = t) AS q_last,
         (SELECT qty FROM panel p WHERE p.product = s.product AND p.customer = s.customer
            AND p.period = (t - INTERVAL 12 MONTH)::DATE) AS q_year_ago,
         (SELECT sum(qty) FROM panel p WHERE p.product = s.product AND p.customer = s.customer
            AND p.period > (t - INTERVAL 12 MONTH)::DATE) AS s1,
         (SELECT sum(qty) FROM panel p WHERE p.product = s.product AND p.customer = s.customer
            AND p.period > (t - INTERVAL 24 MONTH)::DATE
            AND p.period <= (t - INTERVAL 12 MONTH)::DATE) AS s0
  FROM series s, last_month, range(1, 13) r(h)
)"""

ENSEMBLE_MEAN = f"""WITH {_MEMBER_INPUTS}
SELECT product, customer, period,
       (greatest(q_season, 0) + greatest(q_last, 0)
        + greatest(q_last + h * (q_last - q_year_ago) / 12, 0)) / 3 AS forecast
FROM steps"""

FORECAST_FAILURE_FALLBACK = f"""WITH {_MEMBER_INPUTS},
members AS (
  SELECT product, customer, period, greatest(q_season, 0) AS seasonal,
         CASE WHEN s0 = 0 THEN NULL ELSE greatest(q_season * s1 / s0, 0) END AS ratio,
         CASE WHEN s0 = 0 THEN 'ratio: previous season sums to zero' END AS ratio_error
  FROM steps
)
SELECT product, customer, 'seasonal' AS model, period, seasonal AS forecast, NULL AS error FROM members
UNION ALL
SELECT product, customer, 'ratio', period, coalesce(ratio, 0), ratio_error FROM members
UNION ALL
SELECT product, customer, 'ensemble', period, (seasonal + coalesce(ratio, 0)) / 2, NULL FROM members"""

NAIVE_HOLDOUT_ERROR = f"""WITH {TOP_SERIES_CTE},
held AS (
  SELECT a.product, a.customer, a.qty AS actual, greatest(f.qty, 0) AS forecast
  FROM panel a JOIN panel f ON f.product = a.product AND f.customer = a.customer
   AND f.period = (a.period - INTERVAL 12 MONTH)::DATE
  WHERE a.period > (SELECT t FROM last_month) - INTERVAL 12 MONTH
)
SELECT product, customer, avg(abs(actual - forecast)) AS mae, sum(actual) AS actual_total,
       sum(forecast) AS forecast_total, sum(forecast) - sum(actual) AS bias
FROM held GROUP BY ALL"""

FILL_MISSING_DEMAND = """
SELECT line_id, coalesce(CASE WHEN isnan(v.q) THEN 0 ELSE v.q END, 0) AS qty
FROM (SELECT line_id, arg_max(struct_pack(q := qty_ordered), loaded_ts) AS v
      FROM order_lines GROUP BY line_id)"""

ORDER_LINE_DEDUP = """
SELECT line_id, n_loads, first_loaded_ts, last_loaded_ts, v.order_no, v.order_ts,
       v.customer_code, v.product_code, v.qty_ordered
FROM (SELECT line_id, count(*)::INTEGER AS n_loads, min(loaded_ts) AS first_loaded_ts,
             max(loaded_ts) AS last_loaded_ts,
             arg_max(struct_pack(order_no, order_ts, customer_code, product_code, qty_ordered),
                     loaded_ts) AS v
      FROM order_lines GROUP BY line_id)"""
