"""Reference SQL (DuckDB dialect) for the saved-export jobs.

Each constant states what the same-named job in
:mod:`monthcast.plans.export_jobs` returns, over a view named
``forecast_csv_lines``.
"""

_NA = ("'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', "
       "'#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'")

# Exports parsed as CSV: fields split at commas outside double quotes,
# quotes removed and doubled quotes undoubled, NA tokens as null.
SCAN_CTE = f"""
lines AS (
  SELECT file_id, line_no, exported_ts,
         list_transform(
           regexp_extract_all(',' || regexp_replace(decode(raw), '\\r?\\n$', ''),
                              ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM forecast_csv_lines
),
hdr AS (
  SELECT file_id,
         coalesce(list_position(fields, 'Fecha'), 0) AS p_date,
         coalesce(list_position(fields, 'Producto_Descripcion'), 0) AS p_product,
         coalesce(list_position(fields, 'Cliente_Descripcion'), 0) AS p_customer,
         coalesce(list_position(fields, 'Pronostico_Demanda'), 0) AS p_forecast,
         coalesce(list_position(fields, 'Cluster_Grupo'), 0) AS p_cluster
  FROM lines WHERE line_no = 0
),
cells AS (
  SELECT l.file_id, l.line_no, l.exported_ts, h.p_cluster > 0 AS has_cluster,
         list_transform(l.fields, lambda f: CASE WHEN f IN ({_NA}) THEN NULL ELSE f END) AS v,
         h.p_date, h.p_product, h.p_customer, h.p_forecast, h.p_cluster
  FROM lines l JOIN hdr h USING (file_id) WHERE l.line_no > 0
),
scan AS (
  SELECT file_id, line_no, exported_ts, has_cluster,
         try_strptime(CASE WHEN p_date > 0 THEN v[p_date] END, '%Y-%m-%d')::DATE AS period,
         CASE WHEN p_product > 0 THEN v[p_product] END AS product,
         CASE WHEN p_customer > 0 THEN v[p_customer] END AS customer,
         TRY_CAST(CASE WHEN p_forecast > 0 THEN v[p_forecast] END AS DOUBLE) AS forecast,
         TRY_CAST(CASE WHEN p_cluster > 0 THEN v[p_cluster] END AS INTEGER) AS cluster
  FROM cells
)"""

FORECAST_CSV_SCAN = f"""WITH {SCAN_CTE}
SELECT file_id, line_no, period, product, customer, forecast, cluster FROM scan"""

FORECAST_PREVIEW = f"""WITH {SCAN_CTE}
SELECT file_id, line_no, period, product, customer, forecast, cluster FROM scan WHERE line_no <= 5"""

UNION_FORECASTS = f"""WITH {SCAN_CTE}
SELECT file_id, line_no, period, product, customer, forecast FROM scan"""

_FIRST_N = f"""{SCAN_CTE},
starts AS (SELECT file_id, product, customer, min(line_no) AS first_line_no FROM scan GROUP BY ALL),
firsts AS (
  SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY first_line_no) - 1)::INTEGER AS series_no,
         product, customer, first_line_no::INTEGER AS first_line_no
  FROM starts QUALIFY series_no < 5
)"""

FIRST_N_SERIES = f"WITH {_FIRST_N} SELECT * FROM firsts"

_CHART = """
SELECT s.file_id, s.product, s.customer, s.period, s.forecast, (f.first_line_no - 1)::INTEGER AS row_index,
       coalesce(CAST(fr.cluster AS VARCHAR), 'N/A') AS cluster_label,
       replace('Grafica_' || (f.first_line_no - 1) || '_'
               || regexp_replace(s.product[1:10], '^\\s+|\\s+$', '', 'g') || '.png', ' ', '_') AS chart_file,
       'Pronóstico de Demanda: ' || s.product || chr(10) || 'Cliente: ' || s.customer
         || ' (Cluster ' || coalesce(CAST(fr.cluster AS VARCHAR), 'N/A') || ')' AS title
FROM {scan} s
JOIN firsts f ON f.file_id = s.file_id AND f.product IS NOT DISTINCT FROM s.product
  AND f.customer IS NOT DISTINCT FROM s.customer
JOIN {scan} fr ON fr.file_id = f.file_id AND fr.line_no = f.first_line_no"""

CHART_SERIES_DATA = f"WITH {_FIRST_N} {_CHART.format(scan='scan')}"

FORECAST_CHART_REPORT = f"""WITH {_FIRST_N.replace(
    "FROM forecast_csv_lines",
    "FROM forecast_csv_lines WHERE file_id = (SELECT arg_max(file_id, (exported_ts, file_id)) "
    "FROM forecast_csv_lines)")} {_CHART.format(scan='scan')}"""

CURRENT_FORECAST_MERGE = f"""WITH {SCAN_CTE}
SELECT product, customer, period, v.forecast, v.cluster, v.file_id, v.exported_ts FROM (
  SELECT product, customer, period,
         arg_max(struct_pack(forecast, cluster, file_id, exported_ts), (exported_ts, file_id, line_no)) AS v
  FROM scan GROUP BY ALL)"""
