"""SQL statements (DuckDB dialect) of the stay queries' results, used to test the Spark jobs.

Each constant is one self-contained query over the delivered tables registered
as views under their own names. The shared steps are written once as CTE text:
delivery acceptance, line conforming, the ingested stays and the current view.
"""

from __future__ import annotations

def strip(col: str) -> str:
    """SQL that strips leading and trailing blanks, tabs and line breaks."""
    return f"regexp_replace({col}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


def day_of(col: str) -> str:
    """SQL for the date of an extract day text, null when it does not parse."""
    t = strip(col)
    return f"""(CASE
      WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?')
        THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({t}, '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}')
        THEN try(make_date(CAST(split_part({t}, '-', 3) AS BIGINT), CAST(split_part({t}, '-', 2) AS BIGINT),
                           CAST(split_part({t}, '-', 1) AS BIGINT)))
      WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
        THEN try(make_date(CAST(split_part({t}, '/', 3) AS BIGINT), CAST(split_part({t}, '/', 2) AS BIGINT),
                           CAST(split_part({t}, '/', 1) AS BIGINT)))
    END)"""


def _label(col: str) -> str:
    return f"nullif({strip(f'upper(nfc_normalize({col}))')}, '')"


DELIVERIES_CTE = r"""
classified_files AS (
  SELECT file_id, hotel_id, file_name, received_at,
    CASE
      WHEN regexp_matches(file_name, '^\d{4}_\d{4}_\d{2}_\d{2}_PU')
        THEN CAST(try_strptime(substr(file_name, 6, 10), '%Y_%m_%d') AS DATE)
      WHEN regexp_matches(file_name, '^\d{4}_\d{2}_\d{2}_PU')
        THEN CAST(try_strptime(substr(file_name, 1, 10), '%Y_%m_%d') AS DATE)
      WHEN regexp_matches(file_name, '^\d{4}_PU')
        THEN make_date(CAST(substr(file_name, 1, 4) AS BIGINT), 12, 31)
    END AS snapshot_date,
    TRY_CAST(substr(file_name, 1, 4) AS INTEGER) AS extract_year
  FROM extract_files
),
accepted_files AS (
  SELECT * FROM classified_files
  WHERE file_name IS NOT NULL AND ends_with(file_name, '.xlsx') AND snapshot_date IS NOT NULL
)"""

LINES_CTE = f"""
conformed_lines AS (
  SELECT file_id, hotel_id, source_file, day AS day_text, {day_of('day')} AS day,
    {_label('type_1')} AS type, {_label('sous_type')} AS sous_type,
    CAST(nbre_ch AS BIGINT) AS n_rooms, CAST(nbre_clients AS BIGINT) AS n_customers,
    CAST(ca_chambre AS DECIMAL(18,2)) AS ca_room, CAST(coalesce(room_pm, pm_total_chambre) AS DOUBLE) AS pm
  FROM extract_rows
)"""

INGESTED_CTE = f"""{DELIVERIES_CTE},{LINES_CTE},
ingested AS (
  SELECT l.file_id, l.hotel_id, l.source_file, a.extract_year, a.snapshot_date, l.day, l.type, l.sous_type,
    l.n_rooms, l.n_customers, l.ca_room, l.pm, a.received_at
  FROM conformed_lines l JOIN accepted_files a ON l.file_id = a.file_id
  WHERE l.day IS NOT NULL
)"""

CALENDAR = """CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
  strftime(day, '%B') AS month_name, strftime(day, '%Y-%m') AS year_month, strftime(day, '%A') AS day_of_week"""

STAY_COLS = """file_id, hotel_id, source_file, extract_year, snapshot_date, day, type, sous_type,
  n_rooms, n_customers, ca_room, pm"""

CURRENT_CTE = f"""WITH {INGESTED_CTE},
newest AS (
  SELECT * FROM ingested
  QUALIFY file_id = first_value(file_id) OVER (
    PARTITION BY hotel_id, day ORDER BY snapshot_date DESC, received_at DESC, file_id DESC)
),
cur AS (SELECT {STAY_COLS}, {CALENDAR} FROM newest)
"""

LANDING_VALIDATE = r"""
SELECT file_id, file_name, reason = 'ok' AS valid, reason FROM (
  SELECT file_id, file_name,
    CASE WHEN file_name IS NULL THEN 'missing'
         WHEN NOT ends_with(file_name, '.xlsx') THEN 'bad_suffix'
         WHEN NOT starts_with(file_name, '2025_PU') THEN 'bad_prefix'
         ELSE 'ok' END AS reason
  FROM extract_files)
"""

STAY_PARSE_DAY = f"""
SELECT day_text, {day_of('day_text')} AS day
FROM (SELECT DISTINCT day AS day_text FROM extract_rows WHERE day IS NOT NULL)
"""

STAY_CONFORM = f"""
WITH {LINES_CTE.strip()}
SELECT file_id, hotel_id, source_file, day, type, sous_type, n_rooms, n_customers, ca_room, pm, {CALENDAR}
FROM conformed_lines
"""

BUDGET_INPUT_LOAD = f"""
WITH {DELIVERIES_CTE}, {LINES_CTE}
SELECT l.file_id, l.hotel_id, source_file, day, type, sous_type, n_rooms, n_customers, ca_room, pm, {CALENDAR},
  CASE WHEN file_name = '2025_02_12_PU.xlsx' THEN 'separate' ELSE 'main' END AS part
FROM conformed_lines l JOIN accepted_files USING (file_id)
"""

STAY_EXTRACT_INGEST = f"WITH {INGESTED_CTE} SELECT {STAY_COLS} FROM ingested"

STAY_CURRENT = CURRENT_CTE + "SELECT * FROM cur"

STAYS_AS_OF = f"""WITH {INGESTED_CTE}
SELECT file_id, hotel_id, snapshot_date, day, type, sous_type, n_rooms, n_customers, ca_room, pm
FROM ingested WHERE snapshot_date <= DATE '2025-06-30'
QUALIFY file_id = first_value(file_id) OVER (
  PARTITION BY hotel_id, day ORDER BY snapshot_date DESC, received_at DESC, file_id DESC)
"""

STAY_TOTALS = CURRENT_CTE + """
SELECT hotel_id, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS total_rooms,
  CAST(coalesce(sum(n_customers), 0) AS BIGINT) AS total_customers,
  CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS total_revenue
FROM cur GROUP BY hotel_id
"""

_DAILY = """daily AS (
  SELECT hotel_id, day, coalesce(sum(n_rooms), 0) AS rooms, coalesce(sum(ca_room), 0) AS revenue
  FROM cur GROUP BY hotel_id, day)"""

STAY_DAILY_AVERAGES = CURRENT_CTE + f""", {_DAILY}
SELECT hotel_id, count(*) AS n_days, avg(CAST(rooms AS DOUBLE)) AS avg_daily_rooms,
  avg(CAST(revenue AS DOUBLE)) AS avg_daily_revenue
FROM daily GROUP BY hotel_id
"""

STAY_AVG_PRICE = CURRENT_CTE + "SELECT hotel_id, avg(pm) AS avg_room_price FROM cur GROUP BY hotel_id"

STAY_OCCUPANCY = CURRENT_CTE + """
, per_hotel AS (
  SELECT hotel_id, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS rooms_sold, count(DISTINCT day) AS n_days
  FROM cur GROUP BY hotel_id)
SELECT p.hotel_id, p.rooms_sold, CAST(h.room_count * p.n_days AS BIGINT) AS rooms_available,
  CAST(p.rooms_sold AS DOUBLE) / nullif(CAST(h.room_count * p.n_days AS DOUBLE), 0) * 100.0 AS occupancy_rate
FROM per_hotel p LEFT JOIN hotels h ON p.hotel_id = h.hotel_id
"""

_METRICS = ["total_rooms", "total_customers", "total_revenue", "avg_daily_rooms",
            "avg_daily_revenue", "avg_room_price", "occupancy_rate"]
_TOTALS = {"total_rooms", "total_customers", "total_revenue"}


def _compare_years_sql(first: int, second: int) -> str:
    def side(m: str, y: int) -> str:
        v = f"max(CASE WHEN year = {y} THEN CAST({m} AS DOUBLE) END)"
        return f"coalesce({v}, 0.0)" if m in _TOTALS else v

    parts = []
    for m in _METRICS:
        parts.append(
            f"SELECT hotel_id, '{m}' AS metric, {side(m, first)} AS value_{first}, "
            f"{side(m, second)} AS value_{second} FROM yearly GROUP BY hotel_id"
        )
    union = "\nUNION ALL\n".join(parts)
    return CURRENT_CTE + f"""
, d AS (
  SELECT hotel_id, year, day, coalesce(sum(n_rooms), 0) AS rooms, coalesce(sum(n_customers), 0) AS customers,
    coalesce(sum(ca_room), 0) AS revenue, sum(pm) AS pm_sum, count(pm) AS pm_n
  FROM cur WHERE year IN ({first}, {second}) GROUP BY hotel_id, year, day),
yearly AS (
  SELECT d.hotel_id, d.year, sum(rooms) AS total_rooms, sum(customers) AS total_customers,
    sum(revenue) AS total_revenue, avg(CAST(rooms AS DOUBLE)) AS avg_daily_rooms,
    avg(CAST(revenue AS DOUBLE)) AS avg_daily_revenue,
    CAST(sum(pm_sum) AS DOUBLE) / nullif(CAST(sum(pm_n) AS DOUBLE), 0) AS avg_room_price,
    CAST(sum(rooms) AS DOUBLE) / nullif(CAST(any_value(h.room_count) * count(*) AS DOUBLE), 0) * 100.0
      AS occupancy_rate
  FROM d LEFT JOIN hotels h ON d.hotel_id = h.hotel_id GROUP BY d.hotel_id, d.year),
long AS ({union})
SELECT hotel_id, metric, value_{first}, value_{second}, value_{second} - value_{first} AS change,
  (value_{second} - value_{first}) / nullif(value_{first}, 0) * 100.0 AS percent_change
FROM long
"""


COMPARE_YEARS = _compare_years_sql(2024, 2025)

REVENUE_DAILY = CURRENT_CTE + """
SELECT hotel_id, day, CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue FROM cur GROUP BY hotel_id, day
"""

REVENUE_WEEKLY = CURRENT_CTE + """
SELECT hotel_id, CAST(year(day) AS VARCHAR) || '-' || CAST(weekofyear(day) AS VARCHAR) AS week,
  CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue
FROM cur GROUP BY ALL
"""

REVENUE_MONTHLY = CURRENT_CTE + """
SELECT hotel_id, year_month, CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue FROM cur GROUP BY ALL
"""

WEEKDAY_PROFILE = CURRENT_CTE + """
SELECT hotel_id, CAST(isodow(day) AS INTEGER) AS weekday_no, strftime(day, '%A') AS day_of_week,
  CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS n_rooms, CAST(coalesce(sum(n_customers), 0) AS BIGINT) AS n_customers,
  CAST(coalesce(sum(n_customers), 0) AS DOUBLE) / nullif(CAST(coalesce(sum(n_rooms), 0) AS DOUBLE), 0)
    AS avg_customers_per_room
FROM cur GROUP BY ALL
"""

REVENUE_BY_TYPE = CURRENT_CTE + """
, t AS (SELECT hotel_id, type, CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue
        FROM cur WHERE type IS NOT NULL GROUP BY ALL)
SELECT hotel_id, type, revenue,
  CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY hotel_id) AS DOUBLE), 0) * 100.0 AS share_pct,
  CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY revenue DESC, type ASC) AS INTEGER) AS position
FROM t
"""

TRAILING_DAILY_MEAN = CURRENT_CTE + f""", {_DAILY}
SELECT hotel_id, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days,
  avg(CAST(revenue AS DOUBLE)) AS mean_revenue
FROM (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY day DESC) <= 30)
GROUP BY hotel_id
"""

FORECAST_DAILY = CURRENT_CTE + f""", {_DAILY},
trail AS (
  SELECT hotel_id, max(day) AS last_day, avg(CAST(revenue AS DOUBLE)) AS mean_revenue
  FROM (SELECT * FROM daily QUALIFY row_number() OVER (PARTITION BY hotel_id ORDER BY day DESC) <= 30)
  GROUP BY hotel_id)
SELECT hotel_id, day, 'historical' AS kind, CAST(revenue AS DOUBLE) AS revenue FROM daily
UNION ALL
SELECT hotel_id, CAST(last_day + CAST(k AS INTEGER) AS DATE) AS day, 'forecast' AS kind, mean_revenue AS revenue
FROM trail, range(1, 31) AS r(k)
"""

SEGMENT_MIX_MONTHLY = CURRENT_CTE + """
, s AS (SELECT hotel_id, year_month, sous_type, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS rooms,
          CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS revenue
        FROM cur WHERE sous_type IS NOT NULL GROUP BY ALL)
SELECT hotel_id, year_month, sous_type, rooms, revenue,
  CAST(rooms AS DOUBLE) / nullif(CAST(sum(rooms) OVER w AS DOUBLE), 0) * 100.0 AS room_share_pct,
  CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER w AS DOUBLE), 0) * 100.0 AS revenue_share_pct
FROM s WINDOW w AS (PARTITION BY hotel_id, year_month)
"""

MONTHLY_SUMMARY = CURRENT_CTE + """
SELECT hotel_id, year, month, CAST(coalesce(sum(n_rooms), 0) AS BIGINT) AS n_rooms,
  CAST(coalesce(sum(ca_room), 0) AS DECIMAL(28,2)) AS ca_room
FROM cur GROUP BY ALL
"""

MONTHLY_YOY_REPORT = CURRENT_CTE + r"""
, m AS (
  SELECT hotel_id, month,
    CAST(coalesce(sum(n_rooms) FILTER (WHERE year = 2024), 0) AS BIGINT) AS n_rooms_2024,
    CAST(coalesce(sum(n_rooms) FILTER (WHERE year = 2025), 0) AS BIGINT) AS n_rooms_2025,
    CAST(trunc(coalesce(sum(ca_room) FILTER (WHERE year = 2024), 0)) AS BIGINT) AS ca_room_2024,
    CAST(trunc(coalesce(sum(ca_room) FILTER (WHERE year = 2025), 0)) AS BIGINT) AS ca_room_2025
  FROM cur WHERE year IN (2024, 2025) GROUP BY hotel_id, month),
rows AS (
  SELECT hotel_id, month, monthname(make_date(2000, month, 1)) AS month_name,
    n_rooms_2024, n_rooms_2025, ca_room_2024, ca_room_2025 FROM m
  UNION ALL
  SELECT hotel_id, NULL, 'Total', CAST(sum(n_rooms_2024) AS BIGINT), CAST(sum(n_rooms_2025) AS BIGINT),
    CAST(sum(ca_room_2024) AS BIGINT), CAST(sum(ca_room_2025) AS BIGINT) FROM m GROUP BY hotel_id)
SELECT hotel_id, CAST(month AS INTEGER) AS month, month_name, n_rooms_2024, n_rooms_2025, ca_room_2024, ca_room_2025,
  round_even(CAST(n_rooms_2025 - n_rooms_2024 AS DOUBLE) / nullif(CAST(n_rooms_2024 AS DOUBLE), 0) * 100.0 * 10.0, 0)
    / 10.0 AS n_rooms_variation_25_24,
  round_even(CAST(ca_room_2025 - ca_room_2024 AS DOUBLE) / nullif(CAST(ca_room_2024 AS DOUBLE), 0) * 100.0 * 10.0, 0)
    / 10.0 AS ca_room_variation_25_24
FROM rows
"""

MONTHLY_RATIO_REPORT = CURRENT_CTE + r"""
, m AS (
  SELECT hotel_id, month,
    coalesce(sum(n_rooms) FILTER (WHERE year = 2023), 0) AS r23,
    coalesce(sum(n_rooms) FILTER (WHERE year = 2024), 0) AS r24,
    coalesce(sum(n_rooms) FILTER (WHERE year = 2025), 0) AS r25,
    CAST(trunc(coalesce(sum(ca_room) FILTER (WHERE year = 2023), 0)) AS BIGINT) AS c23,
    CAST(trunc(coalesce(sum(ca_room) FILTER (WHERE year = 2024), 0)) AS BIGINT) AS c24,
    CAST(trunc(coalesce(sum(ca_room) FILTER (WHERE year = 2025), 0)) AS BIGINT) AS c25
  FROM cur WHERE year IN (2023, 2024, 2025) GROUP BY hotel_id, month),
y AS (
  SELECT hotel_id, month, 2023 AS year, r23 AS n_rooms, c23 AS ca_room FROM m
  UNION ALL SELECT hotel_id, month, 2024, r24, c24 FROM m
  UNION ALL SELECT hotel_id, month, 2025, r25, c25 FROM m),
z AS (
  SELECT y.*, [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][y.month] AS dim, h.room_count
  FROM y LEFT JOIN hotels h ON y.hotel_id = h.hotel_id)
SELECT hotel_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(dim AS INTEGER) AS days_in_month,
  CAST(n_rooms AS BIGINT) AS n_rooms, CAST(ca_room AS BIGINT) AS ca_room,
  round_even(CAST(n_rooms AS DOUBLE) / nullif(CAST(dim * room_count AS DOUBLE), 0) * 100.0 * 10.0, 0) / 10.0
    AS occupancy_pct,
  round_even(CAST(ca_room AS DOUBLE) / nullif(CAST(n_rooms AS DOUBLE), 0) * 10.0, 0) / 10.0 AS adr
FROM z
"""
