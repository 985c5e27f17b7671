"""SQL statements (DuckDB dialect) of the portfolio, budget and extract-comparison results, used in tests."""

from __future__ import annotations

from stayframe.plans.stays_sql import (
    CURRENT_CTE, DELIVERIES_CTE, INGESTED_CTE, MONTHLY_RATIO_REPORT, MONTHLY_YOY_REPORT, day_of, strip,
)

_REVPAR = """
, monthly AS (
  SELECT hotel_id, year_month, year, month, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS rooms,
    CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue
  FROM cur GROUP BY ALL),
revpar AS (
  SELECT m.hotel_id, m.year_month, m.rooms, m.revenue,
    CAST(h.room_count * day(last_day(make_date(m.year, m.month, 1))) AS BIGINT) AS available
  FROM monthly m LEFT JOIN hotels h ON m.hotel_id = h.hotel_id),
revpar_full AS (
  SELECT *, CAST(rooms AS DOUBLE) / nullif(CAST(available AS DOUBLE), 0) AS occupancy,
    CAST(revenue AS DOUBLE) / nullif(CAST(rooms AS DOUBLE), 0) AS adr,
    CAST(revenue AS DOUBLE) / nullif(CAST(available AS DOUBLE), 0) AS revpar
  FROM revpar)
"""

REVPAR_MONTHLY = CURRENT_CTE + _REVPAR + "SELECT * FROM revpar_full"

REVPAR_TOP_HOTELS = CURRENT_CTE + _REVPAR + """
SELECT year_month, CAST(position AS INTEGER) AS position, hotel_id, revpar FROM (
  SELECT year_month, hotel_id, revpar,
    row_number() OVER (PARTITION BY year_month ORDER BY revpar DESC, hotel_id ASC) AS position
  FROM revpar_full WHERE revpar IS NOT NULL)
WHERE position <= 10
"""

HOTEL_YOY_RANKING = CURRENT_CTE + """
, y AS (
  SELECT hotel_id,
    CAST(coalesce(sum(ca_room) FILTER (WHERE year = 2024), 0) AS DECIMAL(28,2)) AS revenue_2024,
    CAST(coalesce(sum(ca_room) FILTER (WHERE year = 2025), 0) AS DECIMAL(28,2)) AS revenue_2025
  FROM cur WHERE year IN (2024, 2025) GROUP BY hotel_id),
g AS (
  SELECT *, CAST(revenue_2025 - revenue_2024 AS DOUBLE) / nullif(CAST(revenue_2024 AS DOUBLE), 0) * 100.0
    AS growth_pct FROM y)
SELECT hotel_id, revenue_2024, revenue_2025, growth_pct,
  CASE WHEN growth_pct IS NOT NULL THEN CAST(row_number() OVER (
    PARTITION BY growth_pct IS NULL ORDER BY growth_pct DESC, hotel_id ASC) AS INTEGER) END AS position
FROM g
"""

PORTFOLIO_MONTHLY_ROLLUP = CURRENT_CTE + _REVPAR + """
, j AS (SELECT r.*, h.country_code FROM revpar_full r LEFT JOIN hotels h ON r.hotel_id = h.hotel_id),
agg AS (
  SELECT country_code, year_month, count(*) AS n_hotels, CAST(sum(rooms) AS BIGINT) AS rooms,
    CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue, CAST(sum(available) AS BIGINT) AS available,
    sum(rooms) FILTER (WHERE available IS NOT NULL) AS cap_rooms,
    sum(revenue) FILTER (WHERE available IS NOT NULL) AS cap_revenue
  FROM j WHERE country_code IS NOT NULL GROUP BY country_code, year_month
  UNION ALL
  SELECT NULL, year_month, count(*), CAST(sum(rooms) AS BIGINT), CAST(sum(revenue) AS DECIMAL(28,2)),
    CAST(sum(available) AS BIGINT), sum(rooms) FILTER (WHERE available IS NOT NULL),
    sum(revenue) FILTER (WHERE available IS NOT NULL)
  FROM j GROUP BY year_month)
SELECT country_code, year_month, n_hotels, rooms, revenue, available,
  CAST(cap_rooms AS DOUBLE) / nullif(CAST(available AS DOUBLE), 0) AS occupancy,
  CAST(cap_revenue AS DOUBLE) / nullif(CAST(available AS DOUBLE), 0) AS revpar
FROM agg
"""

_MONTHLY = """
, monthly AS (
  SELECT hotel_id, year, month, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS n_rooms,
    CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS ca_room
  FROM cur GROUP BY ALL),
hist AS (
  SELECT hotel_id, month, CAST(count(*) AS INTEGER) AS n_years, avg(CAST(ca_room AS DOUBLE)) AS mean_revenue,
    avg(CAST(n_rooms AS DOUBLE)) AS mean_rooms
  FROM monthly GROUP BY hotel_id, month)
"""

BUDGET_HISTORY_MEAN = CURRENT_CTE + _MONTHLY + "SELECT * FROM hist"

BUDGET_PRIOR_YEAR = CURRENT_CTE + _MONTHLY + """
SELECT h.hotel_id, CAST(t.month AS INTEGER) AS month, m.hotel_id IS NOT NULL AS has_prior,
  m.ca_room AS prior_revenue, m.n_rooms AS prior_rooms
FROM hotels h CROSS JOIN range(1, 13) AS t(month)
LEFT JOIN monthly m ON m.hotel_id = h.hotel_id AND m.year = 2025 AND m.month = t.month
"""

_LATEST = """
winners AS (
  SELECT hotel_id, year, arg_max(save_id, (saved_at, save_id)) AS save_id FROM stored_budgets GROUP BY ALL),
won AS (
  SELECT DISTINCT s.hotel_id, s.year, s.month, s.save_id, s.saved_at, s.budget_revenue, s.budget_rooms, s.budget_adr
  FROM stored_budgets s JOIN winners w USING (hotel_id, year, save_id)),
latest AS (
  SELECT * FROM won QUALIFY count(*) OVER (PARTITION BY hotel_id, year, month) = 1)
"""

BUDGET_STORE_LATEST = "WITH " + _LATEST + "SELECT * FROM latest"

_ANNUAL = """
, saved AS (SELECT DISTINCT hotel_id FROM stored_budgets WHERE year = 2026),
targets AS (
  SELECT h.hotel_id, 2026 AS year, t.month FROM hotels h CROSS JOIN range(1, 13) AS t(month)
  WHERE h.hotel_id NOT IN (SELECT hotel_id FROM saved)),
based AS (
  SELECT t.hotel_id, t.year, t.month,
    CASE WHEN p.hotel_id IS NOT NULL THEN CAST(p.ca_room AS DOUBLE) ELSE coalesce(hi.mean_revenue, 0.0) END AS base_revenue,
    CASE WHEN p.hotel_id IS NOT NULL THEN CAST(p.n_rooms AS DOUBLE) ELSE coalesce(hi.mean_rooms, 0.0) END AS base_rooms
  FROM targets t
  LEFT JOIN monthly p ON p.hotel_id = t.hotel_id AND p.year = t.year - 1 AND p.month = t.month
  LEFT JOIN hist hi ON hi.hotel_id = t.hotel_id AND hi.month = t.month),
report AS (
  SELECT hotel_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
    budget_revenue, budget_rooms, budget_adr, 'stored' AS source
  FROM latest WHERE year = 2026 AND hotel_id IN (SELECT hotel_id FROM hotels)
  UNION ALL
  SELECT hotel_id, CAST(year AS INTEGER), CAST(month AS INTEGER), base_revenue * 1.05, base_rooms,
    CASE WHEN base_rooms > 0 THEN base_revenue * 1.05 / base_rooms ELSE 0.0 END, 'generated'
  FROM based)
"""

_BUDGET_PREFIX = CURRENT_CTE + _MONTHLY + "," + _LATEST + _ANNUAL

BUDGET_ANNUAL_REPORT = _BUDGET_PREFIX + "SELECT * FROM report"

BUDGET_TOTALS = _BUDGET_PREFIX + """
SELECT hotel_id, tr AS total_revenue, tm AS total_rooms, CASE WHEN tm > 0 THEN tr / tm ELSE 0.0 END AS avg_adr
FROM (SELECT hotel_id, coalesce(sum(budget_revenue), 0.0) AS tr, coalesce(sum(budget_rooms), 0.0) AS tm
      FROM report GROUP BY hotel_id)
"""

BUDGET_DISPLAY = _BUDGET_PREFIX + """
SELECT hotel_id, month, monthname(make_date(2000, month, 1)) AS month_label,
  '€' || format('{:,.2f}', budget_revenue) AS budget_revenue_text, budget_rooms,
  '€' || format('{:,.2f}', budget_adr) AS budget_adr_text
FROM report
"""

BUDGET_VS_ACTUAL = CURRENT_CTE + _MONTHLY + "," + _LATEST + """
, j AS (
  SELECT b.hotel_id, b.month, b.budget_revenue, coalesce(CAST(m.ca_room AS DOUBLE), 0.0) AS actual_revenue,
    b.budget_rooms, coalesce(m.n_rooms, 0) AS actual_rooms
  FROM latest b LEFT JOIN monthly m ON m.hotel_id = b.hotel_id AND m.year = 2025 AND m.month = b.month
  WHERE b.year = 2025)
SELECT hotel_id, CAST(month AS INTEGER) AS month, budget_revenue, actual_revenue,
  actual_revenue - budget_revenue AS revenue_variance,
  (actual_revenue - budget_revenue) / nullif(budget_revenue, 0) * 100.0 AS revenue_variance_pct,
  budget_rooms, CAST(actual_rooms AS BIGINT) AS actual_rooms,
  CAST(actual_rooms AS DOUBLE) - budget_rooms AS rooms_variance,
  (CAST(actual_rooms AS DOUBLE) - budget_rooms) / nullif(budget_rooms, 0) * 100.0 AS rooms_variance_pct
FROM j
"""

FORECAST_SCENARIO_REPORT = CURRENT_CTE + _MONTHLY + """
, last AS (SELECT hotel_id, date_trunc('month', max(day)) AS m0 FROM cur GROUP BY hotel_id),
targets AS (
  SELECT hotel_id, CAST(year(m0 + to_months(k)) AS INTEGER) AS year, CAST(month(m0 + to_months(k)) AS INTEGER) AS month
  FROM last, range(1, 4) AS r(k)),
based AS (
  SELECT t.hotel_id, t.year, t.month,
    CASE WHEN p.hotel_id IS NOT NULL THEN CAST(p.ca_room AS DOUBLE) ELSE coalesce(hi.mean_revenue, 0.0) END AS base_revenue,
    CASE WHEN p.hotel_id IS NOT NULL THEN CAST(p.n_rooms AS DOUBLE) ELSE coalesce(hi.mean_rooms, 0.0) END AS base_rooms
  FROM targets t
  LEFT JOIN monthly p ON p.hotel_id = t.hotel_id AND p.year = t.year - 1 AND p.month = t.month
  LEFT JOIN hist hi ON hi.hotel_id = t.hotel_id AND hi.month = t.month)
SELECT hotel_id, year, month, monthname(make_date(2000, month, 1)) AS month_name,
  base_revenue * 1.05 * 1.05 AS budget_revenue, base_rooms AS budget_rooms,
  CASE WHEN base_rooms > 0 THEN base_revenue * 1.05 / base_rooms * 1.05 ELSE 0.0 END AS budget_adr,
  0.05 AS growth_rate
FROM based
"""

SNAPSHOT_CHANGES = f"WITH {INGESTED_CTE}" + """
, seg AS (
  SELECT hotel_id, file_id, snapshot_date, received_at, day, type, sous_type,
    coalesce(sum(n_rooms), 0) AS rooms, coalesce(sum(ca_room), 0) AS revenue
  FROM ingested WHERE type IS NOT NULL AND sous_type IS NOT NULL GROUP BY ALL),
deliveries AS (SELECT DISTINCT hotel_id, file_id, snapshot_date, received_at FROM seg),
pairs AS (
  SELECT * FROM (
    SELECT hotel_id, file_id, lag(file_id) OVER (
      PARTITION BY hotel_id ORDER BY snapshot_date, received_at, file_id) AS previous_file_id
    FROM deliveries) WHERE previous_file_id IS NOT NULL),
days AS (SELECT DISTINCT file_id, day FROM seg),
both_days AS (
  SELECT p.hotel_id, p.file_id, p.previous_file_id, a.day FROM pairs p
  JOIN days a ON a.file_id = p.file_id JOIN days b ON b.file_id = p.previous_file_id AND b.day = a.day),
cur_side AS (
  SELECT b.hotel_id, b.file_id, b.previous_file_id, s.day, s.type, s.sous_type, s.rooms, s.revenue
  FROM both_days b JOIN seg s ON s.file_id = b.file_id AND s.day = b.day),
prev_side AS (
  SELECT b.hotel_id, b.file_id, b.previous_file_id, s.day, s.type, s.sous_type, s.rooms, s.revenue
  FROM both_days b JOIN seg s ON s.file_id = b.previous_file_id AND s.day = b.day),
j AS (
  SELECT coalesce(c.hotel_id, p.hotel_id) AS hotel_id, coalesce(c.file_id, p.file_id) AS file_id,
    coalesce(c.previous_file_id, p.previous_file_id) AS previous_file_id, coalesce(c.day, p.day) AS day,
    coalesce(c.type, p.type) AS type, coalesce(c.sous_type, p.sous_type) AS sous_type,
    CAST(coalesce(c.rooms, 0) - coalesce(p.rooms, 0) AS BIGINT) AS rooms_delta,
    CAST(coalesce(c.revenue, 0) - coalesce(p.revenue, 0) AS DECIMAL(28,2)) AS revenue_delta
  FROM cur_side c FULL OUTER JOIN prev_side p
    ON c.file_id = p.file_id AND c.day = p.day AND c.type = p.type AND c.sous_type = p.sous_type)
SELECT * FROM j WHERE rooms_delta <> 0 OR revenue_delta <> 0
"""

PICKUP_PACE = f"WITH {INGESTED_CTE}" + """
, otb AS (
  SELECT hotel_id, file_id, snapshot_date, received_at, strftime(day, '%Y-%m') AS year_month,
    CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS otb_rooms, CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS otb_revenue
  FROM ingested WHERE day > snapshot_date GROUP BY ALL)
SELECT hotel_id, file_id, snapshot_date, year_month, otb_rooms, otb_revenue,
  CAST(otb_rooms - lag(otb_rooms) OVER (
    PARTITION BY hotel_id, year_month ORDER BY snapshot_date, received_at, file_id) AS BIGINT) AS pickup_rooms
FROM otb
"""

EXTRACT_OVERLAP_AUDIT = CURRENT_CTE + """
, per_day AS (
  SELECT hotel_id, day, count(DISTINCT file_id) AS n_files, coalesce(sum(n_rooms), 0) AS rooms,
    coalesce(sum(ca_room), 0) AS revenue FROM ingested GROUP BY ALL),
stacked AS (
  SELECT hotel_id, count(*) AS n_days, count(*) FILTER (WHERE n_files >= 2) AS n_days_overlap,
    CAST(sum(rooms) AS BIGINT) AS stacked_rooms, CAST(sum(revenue) AS DECIMAL(28,2)) AS stacked_revenue
  FROM per_day GROUP BY hotel_id),
nd AS (SELECT hotel_id, count(DISTINCT file_id) AS n_deliveries FROM ingested GROUP BY hotel_id),
c AS (
  SELECT hotel_id, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS current_rooms,
    CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS current_revenue FROM cur GROUP BY hotel_id)
SELECT s.hotel_id, nd.n_deliveries, s.n_days, s.n_days_overlap, s.stacked_rooms,
  coalesce(c.current_rooms, 0) AS current_rooms, CAST(s.stacked_rooms - coalesce(c.current_rooms, 0) AS BIGINT)
    AS rooms_overcount, s.stacked_revenue, CAST(coalesce(c.current_revenue, 0) AS DECIMAL(28,2)) AS current_revenue
FROM stacked s JOIN nd USING (hotel_id) LEFT JOIN c USING (hotel_id)
"""

_LINE_COLS = """hotel_id, source_file, day, type_0, type_1, sous_type, nbre_ch, nbre_clients, ca_chambre,
    room_pm, pm_total_chambre, ca_total, nb_ch_facturees, pct_ca"""

REDELIVERY_DETECTION = """
WITH lines AS (
  SELECT file_id, to_json(struct_pack(
    hotel_id, source_file, day, type_0, type_1, sous_type, nbre_ch, nbre_clients, ca_chambre,
    room_pm, pm_total_chambre, ca_total, nb_ch_facturees, pct_ca)) AS line
  FROM extract_rows),
content AS (SELECT file_id, list(line ORDER BY line) AS lines FROM lines GROUP BY file_id),
cand AS (
  SELECT f.file_id, f.hotel_id, f.file_name, f.received_at, c.lines
  FROM extract_files f JOIN content c ON c.file_id = f.file_id WHERE f.file_name IS NOT NULL)
SELECT file_id, hotel_id,
  first_value(file_id) OVER (PARTITION BY hotel_id, file_name, lines ORDER BY received_at, file_id) AS original_file_id,
  count(*) OVER (PARTITION BY hotel_id, file_name, lines) AS n_copies
FROM cand
QUALIFY n_copies >= 2
"""

EXTRACT_QUALITY_REPORT = f"""WITH {DELIVERIES_CTE},
g AS (SELECT file_id, {_LINE_COLS}, count(*) AS c FROM extract_rows GROUP BY ALL),
p AS (SELECT g.*, {day_of('day')} AS pday FROM g),
per_file AS (
  SELECT file_id, sum(c) AS n_lines,
    coalesce(sum(c) FILTER (WHERE pday IS NULL), 0) AS n_bad_day,
    coalesce(sum(c) FILTER (WHERE pday IS NOT NULL AND (type_1 IS NULL OR {strip('type_1')} = '')), 0)
      AS n_null_type,
    coalesce(sum(c) FILTER (WHERE pday IS NOT NULL AND (nbre_ch < 0 OR ca_chambre < 0)), 0) AS n_negative,
    coalesce(sum(c - 1) FILTER (WHERE pday IS NOT NULL), 0) AS n_repeated,
    min(pday) AS min_day, max(pday) AS max_day
  FROM p GROUP BY file_id)
SELECT f.file_id, f.hotel_id,
  (f.file_name IS NOT NULL AND ends_with(f.file_name, '.xlsx') AND f.snapshot_date IS NOT NULL) AS accepted,
  CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines, CAST(coalesce(n_bad_day, 0) AS BIGINT) AS n_bad_day,
  CAST(coalesce(n_null_type, 0) AS BIGINT) AS n_null_type, CAST(coalesce(n_negative, 0) AS BIGINT) AS n_negative,
  CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated, min_day, max_day
FROM classified_files f LEFT JOIN per_file USING (file_id)
"""

BOOKING_PACE_TO_ACTUAL = f"WITH {INGESTED_CTE}" + """
, flagged AS (
  SELECT *, strftime(day, '%Y-%m') AS year_month, day > snapshot_date AS future,
    file_id = first_value(file_id) OVER (
      PARTITION BY hotel_id, day ORDER BY snapshot_date DESC, received_at DESC, file_id DESC) AS is_current
  FROM ingested),
per AS (
  SELECT hotel_id, year_month, file_id, snapshot_date, count(*) FILTER (WHERE future) AS n_future, min(day) AS month_day,
    CAST(coalesce(sum(n_rooms) FILTER (WHERE future), 0) AS BIGINT) AS otb_rooms,
    CAST(coalesce(sum(ca_room) FILTER (WHERE future), 0) AS DECIMAL(28,2)) AS otb_revenue,
    coalesce(sum(n_rooms) FILTER (WHERE is_current), 0) AS cur_rooms,
    coalesce(sum(ca_room) FILTER (WHERE is_current), 0) AS cur_revenue,
    count(*) FILTER (WHERE is_current AND future) AS n_open
  FROM flagged GROUP BY ALL),
w AS (
  SELECT *, CAST(sum(cur_rooms) OVER (PARTITION BY hotel_id, year_month) AS BIGINT) AS actual_rooms,
    CAST(sum(cur_revenue) OVER (PARTITION BY hotel_id, year_month) AS DECIMAL(28,2)) AS actual_revenue,
    sum(n_open) OVER (PARTITION BY hotel_id, year_month) AS month_open
  FROM per)
SELECT hotel_id, file_id, snapshot_date, year_month,
  CAST((year(month_day) * 12 + month(month_day)) - (year(snapshot_date) * 12 + month(snapshot_date)) AS INTEGER)
    AS months_ahead,
  otb_rooms, otb_revenue, actual_rooms, actual_revenue,
  CAST(otb_revenue AS DOUBLE) / nullif(CAST(actual_revenue AS DOUBLE), 0) * 100.0 AS revenue_share_pct
FROM w WHERE n_future > 0 AND month_open = 0
"""


def _sheet_cells(sheet: str, report: str, order: str, numbers: list[str], texts: list[str]) -> str:
    """SQL for the filled cells of a report's sheet, rows numbered in reading order."""
    numbered = f"(SELECT *, CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY {order}) AS INTEGER) AS row_no FROM ({report}))"
    cell = "SELECT hotel_id, '{sheet}' AS sheet, row_no, '{name}' AS header, {number} AS number, {text} AS text FROM {rows} WHERE {name} IS NOT NULL"
    number_cells = [cell.format(sheet=sheet, name=n, number=f"CAST({n} AS DOUBLE)", text="NULL", rows=numbered) for n in numbers]
    text_cells = [cell.format(sheet=sheet, name=n, number="NULL", text=n, rows=numbered) for n in texts]
    return " UNION ALL ".join(number_cells + text_cells)


HOTEL_REPORT_WORKBOOKS = " UNION ALL ".join([
    _sheet_cells(
        "Monthly", MONTHLY_YOY_REPORT, "month NULLS LAST",
        ["month", "n_rooms_2024", "n_rooms_2025", "ca_room_2024", "ca_room_2025", "n_rooms_variation_25_24", "ca_room_variation_25_24"], ["month_name"],
    ),
    _sheet_cells("Ratios", MONTHLY_RATIO_REPORT, "year, month", ["year", "month", "days_in_month", "n_rooms", "ca_room", "occupancy_pct", "adr"], []),
    _sheet_cells(
        "Budget", BUDGET_ANNUAL_REPORT, "year, month, budget_revenue NULLS FIRST, budget_rooms NULLS FIRST",
        ["year", "month", "budget_revenue", "budget_rooms", "budget_adr"], ["source"],
    ),
])
