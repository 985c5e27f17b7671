"""SQL statements (DuckDB dialect) of the revenue bridge, the ledger reconciliation and the known part of the reforecast, used in tests."""

from __future__ import annotations

from stayframe.plans.ledger_sql import _CURRENT_MONTHS, LEDGER_CTE
from stayframe.plans.portfolio_sql import _LATEST
from stayframe.plans.stays_sql import CURRENT_CTE, DELIVERIES_CTE, day_of

REVENUE_CHANGE_BRIDGE = CURRENT_CTE + """
, closed AS (SELECT hotel_id, max(snapshot_date) AS latest FROM ingested GROUP BY hotel_id),
segments AS (
  SELECT hotel_id, month, sous_type,
    coalesce(sum(n_rooms) FILTER (year = 2024), 0)::DOUBLE AS r0, coalesce(sum(ca_room) FILTER (year = 2024), 0)::DOUBLE AS v0,
    coalesce(sum(n_rooms) FILTER (year = 2025), 0)::DOUBLE AS r1, coalesce(sum(ca_room) FILTER (year = 2025), 0)::DOUBLE AS v1,
    count(*) FILTER (year = 2024) AS n0, count(*) FILTER (year = 2025) AS n1
  FROM cur WHERE year IN (2024, 2025) GROUP BY ALL),
months AS (
  SELECT hotel_id, month, sum(r0) AS r0, sum(v0) AS v0, sum(r1) AS r1, sum(v1) AS v1, CASE WHEN sum(r0) > 0 THEN sum(v0) / sum(r0) END AS p0
  FROM segments GROUP BY ALL HAVING sum(n0) > 0 AND sum(n1) > 0),
effects AS (
  SELECT s.hotel_id, s.month, sum(s.r1 * (p - m.p0)) AS mix, sum(s.v1 - s.r1 * p) AS price
  FROM (SELECT s.*, CASE WHEN s.r0 > 0 THEN s.v0 / s.r0 ELSE m.p0 END AS p FROM segments s JOIN months m USING (hotel_id, month)) s
  JOIN months m USING (hotel_id, month) WHERE m.p0 IS NOT NULL GROUP BY ALL)
SELECT hotel_id, month, CAST(v0 AS DECIMAL(28,2)) AS revenue_2024, CAST(v1 AS DECIMAL(28,2)) AS revenue_2025,
  round((r1 - r0) * p0, 2) AS volume_effect, round(mix, 2) AS mix_effect, round(price, 2) AS price_effect
FROM months LEFT JOIN effects USING (hotel_id, month) JOIN closed USING (hotel_id)
WHERE last_day(make_date(2025, month, 1)) <= latest
"""

LEDGER_STAY_RECONCILIATION = LEDGER_CTE + "," + _CURRENT_MONTHS + "," + DELIVERIES_CTE + f""",
lines AS (
  SELECT r.hotel_id, {day_of('day')} AS day, ca_total, file_id, snapshot_date, received_at
  FROM extract_rows r JOIN accepted_files USING (file_id)),
newest AS (
  SELECT * FROM lines WHERE day IS NOT NULL
  QUALIFY file_id = first_value(file_id) OVER (PARTITION BY hotel_id, day ORDER BY snapshot_date DESC, received_at DESC, file_id DESC)),
extract_months AS (
  SELECT hotel_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(coalesce(sum(ca_total), 0) AS DECIMAL(28,2)) AS extract_revenue
  FROM newest GROUP BY ALL),
closed AS (SELECT hotel_id, max(snapshot_date) AS latest FROM lines WHERE day IS NOT NULL GROUP BY hotel_id)
SELECT hotel_id, month_start,
  CASE WHEN m.upload_id IS NULL THEN 'extracts' WHEN extract_revenue IS NULL THEN 'ledger' ELSE 'both' END AS found_in,
  coalesce(last_day(month_start) <= latest, false) AS month_closed, m.revenue AS ledger_revenue, extract_revenue,
  m.revenue - extract_revenue::DOUBLE AS difference,
  (m.revenue - extract_revenue::DOUBLE) / nullif(extract_revenue::DOUBLE, 0) * 100 AS difference_pct
FROM current_months m FULL JOIN extract_months USING (hotel_id, month_start) LEFT JOIN closed USING (hotel_id)
"""

# What the reforecast of 2025 knows for certain; its pick-up is learned.
REFORECAST_KNOWN = CURRENT_CTE + "," + _LATEST + """
, latest_snapshot AS (SELECT hotel_id, max(snapshot_date) AS snapshot FROM ingested GROUP BY hotel_id),
months AS (SELECT hotel_id, snapshot, CAST(m AS INTEGER) AS month FROM latest_snapshot, range(1, 13) months(m) WHERE last_day(make_date(2025, m, 1)) > snapshot)
SELECT m.hotel_id, m.month, m.snapshot AS snapshot_date,
  CAST(coalesce(sum(n_rooms) FILTER (day <= snapshot), 0) AS BIGINT) AS actual_rooms,
  CAST(coalesce(sum(ca_room) FILTER (day <= snapshot), 0) AS DECIMAL(28,2)) AS actual_revenue,
  CAST(coalesce(sum(n_rooms) FILTER (day > snapshot), 0) AS BIGINT) AS otb_rooms,
  CAST(coalesce(sum(ca_room) FILTER (day > snapshot), 0) AS DECIMAL(28,2)) AS otb_revenue,
  max(b.budget_revenue) AS budget_revenue
FROM months m LEFT JOIN cur c ON c.hotel_id = m.hotel_id AND c.year = 2025 AND c.month = m.month
LEFT JOIN latest b ON b.hotel_id = m.hotel_id AND b.year = 2025 AND b.month = m.month
GROUP BY ALL
"""
