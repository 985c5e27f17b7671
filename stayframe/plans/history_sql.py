"""SQL statements (DuckDB dialect) of the version history, the forecast backtest and the report to date, used in tests."""

from __future__ import annotations

from stayframe.plans.stays_sql import CURRENT_CTE, INGESTED_CTE

STAY_VERSION_HISTORY = f"""WITH {INGESTED_CTE},
counted AS (
  SELECT hotel_id, day, snapshot_date, type, sous_type,
    CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS rooms, CAST(coalesce(sum(n_customers), 0) AS BIGINT) AS customers,
    CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue
  FROM (SELECT * FROM ingested
        QUALIFY file_id = first_value(file_id) OVER (PARTITION BY hotel_id, day, snapshot_date ORDER BY received_at DESC, file_id DESC))
  GROUP BY ALL),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY hotel_id, day ORDER BY snapshot_date) AS step,
    lead(snapshot_date) OVER (PARTITION BY hotel_id, day ORDER BY snapshot_date) AS next
  FROM (SELECT DISTINCT hotel_id, day, snapshot_date FROM counted)),
runs AS (
  SELECT *, step - row_number() OVER (PARTITION BY hotel_id, day, type, sous_type, rooms, customers, revenue ORDER BY step) AS run
  FROM counted JOIN steps USING (hotel_id, day, snapshot_date))
SELECT hotel_id, day, type, sous_type, min(snapshot_date) AS valid_from,
  CASE WHEN count(next) = count(*) THEN max(next) END AS valid_to, rooms, customers, revenue
FROM runs GROUP BY hotel_id, day, type, sous_type, rooms, customers, revenue, run
"""

STAY_TO_DATE_REPORT = CURRENT_CTE + """
, reported AS (SELECT hotel_id, max(snapshot_date) AS report_date FROM ingested GROUP BY hotel_id),
spans AS (
  SELECT hotel_id, report_date, period, CASE period WHEN 'day' THEN report_date ELSE CAST(date_trunc(period, report_date) AS DATE) END AS start
  FROM reported, (VALUES ('day'), ('month'), ('year')) periods(period)),
sums AS (
  SELECT s.hotel_id, period, report_date, start,
    count(DISTINCT day) FILTER (day BETWEEN start AND report_date) AS n_days,
    CAST(coalesce(sum(n_rooms) FILTER (day BETWEEN start AND report_date), 0) AS BIGINT) AS rooms,
    CAST(coalesce(sum(ca_room) FILTER (day BETWEEN start AND report_date), 0) AS DECIMAL(28,2)) AS revenue,
    count(DISTINCT day) FILTER (day BETWEEN start - INTERVAL 1 YEAR AND report_date - INTERVAL 1 YEAR) AS n_days_last_year,
    CAST(coalesce(sum(n_rooms) FILTER (day BETWEEN start - INTERVAL 1 YEAR AND report_date - INTERVAL 1 YEAR), 0) AS BIGINT) AS rooms_last_year,
    CAST(coalesce(sum(ca_room) FILTER (day BETWEEN start - INTERVAL 1 YEAR AND report_date - INTERVAL 1 YEAR), 0) AS DECIMAL(28,2)) AS revenue_last_year
  FROM spans s JOIN cur USING (hotel_id) GROUP BY ALL)
SELECT s.hotel_id, period, report_date, n_days, rooms, revenue, CAST(room_count * (report_date - start + 1) AS BIGINT) AS available,
  rooms / nullif(available, 0) AS occupancy, revenue::DOUBLE / nullif(rooms, 0) AS adr, revenue::DOUBLE / nullif(available, 0) AS revpar,
  n_days_last_year, rooms_last_year, revenue_last_year,
  (revenue::DOUBLE - revenue_last_year::DOUBLE) / nullif(revenue_last_year::DOUBLE, 0) * 100 AS revenue_change_pct
FROM sums s LEFT JOIN hotels h ON h.hotel_id = s.hotel_id
"""

FORECAST_BACKTEST = CURRENT_CTE + """
, reported AS (SELECT hotel_id, max(snapshot_date) AS latest FROM ingested GROUP BY hotel_id),
ends AS (
  SELECT DISTINCT hotel_id, latest, CAST(last_day(m) AS DATE) AS made_on
  FROM reported, range(DATE '2015-01-01', latest, INTERVAL 1 MONTH) months(m)),
known AS (
  SELECT e.hotel_id, made_on, day, coalesce(sum(ca_room), 0)::DOUBLE AS revenue
  FROM (SELECT made_on, i.* FROM ends e JOIN ingested i ON i.hotel_id = e.hotel_id AND snapshot_date <= made_on AND day <= made_on
        QUALIFY file_id = first_value(file_id) OVER (
          PARTITION BY i.hotel_id, made_on, day ORDER BY snapshot_date DESC, received_at DESC, file_id DESC)) e
  GROUP BY ALL),
recent AS (
  SELECT hotel_id, made_on, avg(revenue) AS mean
  FROM (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY hotel_id, made_on ORDER BY day DESC) <= 30) GROUP BY ALL),
known_months AS (SELECT hotel_id, made_on, year(day) AS y, month(day) AS m, sum(revenue) AS revenue FROM known GROUP BY ALL),
actual AS (
  SELECT hotel_id, CAST(last_day(day) AS DATE) AS month_end, coalesce(sum(ca_room), 0) AS revenue FROM cur GROUP BY ALL),
targets AS (
  SELECT t.*, k, a.month_end, a.revenue AS actual
  FROM recent t, range(1, 4) horizons(k), actual a, reported r
  WHERE a.hotel_id = t.hotel_id AND r.hotel_id = t.hotel_id AND a.month_end <= r.latest
    AND a.month_end = last_day(date_trunc('month', made_on) + to_months(CAST(k AS INTEGER)))),
forecasts AS (
  SELECT hotel_id, 'daily' AS method, k, mean * day(month_end) AS forecast, actual FROM targets
  UNION ALL
  SELECT hotel_id, 'monthly', k, 1.05 * coalesce(
      (SELECT revenue FROM known_months n WHERE n.hotel_id = t.hotel_id AND n.made_on = t.made_on AND m = month(month_end) AND y = year(month_end) - 1),
      (SELECT avg(revenue) FROM known_months n WHERE n.hotel_id = t.hotel_id AND n.made_on = t.made_on AND m = month(month_end)), 0), actual
  FROM targets t)
SELECT hotel_id, method, CAST(k AS INTEGER) AS horizon, count(*) AS n_months, sum(forecast) AS forecast_revenue,
  CAST(sum(actual) AS DECIMAL(28,2)) AS actual_revenue, sum(abs(forecast - actual::DOUBLE)) / nullif(sum(actual)::DOUBLE, 0) * 100 AS error_pct,
  (sum(forecast) - sum(actual)::DOUBLE) / nullif(sum(actual)::DOUBLE, 0) * 100 AS bias_pct
FROM forecasts GROUP BY ALL
"""
