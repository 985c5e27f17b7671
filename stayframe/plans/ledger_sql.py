"""SQL statements (DuckDB dialect) of the ledger queries' results, used to test the Spark jobs."""

from __future__ import annotations

from stayframe.plans.stays_sql import strip

_ROLE_LIST = "('date', 'revenue', 'cost', 'ebitda', 'profit_margin', 'revenue_category', 'cost_category')"
_KEYWORDS = {
    "date": ["date", "period", "month", "year"],
    "revenue": ["revenue", "sales", "income"],
    "cost": ["cost", "expense", "expenditure"],
    "ebitda": ["ebitda", "profit", "margin"],
    "revenue_category": ["category", "type", "segment"],
}


def _keyword_branch(role: str, words: list[str]) -> str:
    cond = " OR ".join(f"contains(lower(header), '{w}')" for w in words)
    return (
        f"SELECT upload_id, col_no, header, false AS is_exact, '{role}' AS role FROM hdr "
        f"WHERE header NOT IN {_ROLE_LIST} AND ({cond})"
    )


_CANDIDATES = "\n  UNION ALL\n  ".join(
    [f"SELECT upload_id, col_no, header, true AS is_exact, header AS role FROM hdr WHERE header IN {_ROLE_LIST}"]
    + [_keyword_branch(r, w) for r, w in _KEYWORDS.items()]
)

MAPPING_CTE = f"""
hdr AS (
  SELECT upload_id, hotel_id, unnest(headers) AS header,
    CAST(unnest(generate_series(1, len(headers))) AS INTEGER) AS col_no
  FROM ledger_uploads),
cand AS (
  {_CANDIDATES}),
ranked AS (
  SELECT *, bool_or(is_exact) OVER (PARTITION BY upload_id, role) AS has_exact,
    row_number() OVER (PARTITION BY upload_id, role, is_exact ORDER BY col_no) AS rk
  FROM cand),
mapping AS (
  SELECT upload_id, role, col_no, header FROM ranked
  WHERE CASE WHEN has_exact THEN is_exact AND rk = 1 ELSE role IN ('revenue', 'cost') OR rk = 1 END)"""

_T = "text"
_PLAIN = (
    f"CASE WHEN regexp_matches({_T}, '[ \\x{{00a0}}\\x{{202f}}]') "
    f"THEN replace(regexp_replace({_T}, '[ \\x{{00a0}}\\x{{202f}}]', '', 'g'), ',', '.') "
    f"ELSE replace({_T}, ',', '') END"
)
_NUM = (
    f"CASE WHEN regexp_full_match({_PLAIN}, '[-+]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    f"THEN CAST({_PLAIN} AS DOUBLE) END"
)
_MONTHS = "['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', " \
          "'october', 'november', 'december']"
_DATE = f"""CASE
    WHEN regexp_full_match({_T}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?')
      THEN CAST(try_strptime(substr({_T}, 1, 10), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match({_T}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}')
      THEN try(make_date(CAST(split_part({_T}, '/', 3) AS BIGINT), CAST(split_part({_T}, '/', 2) AS BIGINT),
                         CAST(split_part({_T}, '/', 1) AS BIGINT)))
    WHEN regexp_full_match({_T}, '\\d{{4}}-\\d{{1,2}}')
      THEN try(make_date(CAST(split_part({_T}, '-', 1) AS BIGINT), CAST(split_part({_T}, '-', 2) AS BIGINT), 1))
    WHEN regexp_full_match({_T}, '[A-Za-z]+ \\d{{4}}') AND list_position({_MONTHS}, lower(split_part({_T}, ' ', 1))) > 0
      THEN try(make_date(CAST(split_part({_T}, ' ', 2) AS BIGINT),
                         list_position({_MONTHS}, lower(split_part({_T}, ' ', 1))), 1))
    WHEN regexp_full_match({_T}, '\\d{{4}}') THEN try(make_date(CAST({_T} AS BIGINT), 1, 1))
  END"""


def _n(role: str) -> str:
    return f"count(m.role) FILTER (WHERE m.role = '{role}') AS n_{role}"


LEDGER_CTE = f"""WITH {MAPPING_CTE},
counts AS (
  SELECT u.upload_id, u.hotel_id, {', '.join(_n(r) for r in ['date', 'revenue', 'cost', 'ebitda', 'profit_margin', 'revenue_category', 'cost_category'])}
  FROM ledger_uploads u LEFT JOIN mapping m ON m.upload_id = u.upload_id GROUP BY u.upload_id, u.hotel_id),
accepted AS (SELECT * FROM counts WHERE n_date > 0 AND n_revenue > 0 AND n_cost > 0),
cells AS (SELECT DISTINCT ON (upload_id, row_no, col_no) upload_id, row_no, col_no, cell FROM ledger_cells),
typed0 AS (
  SELECT c.upload_id, c.row_no, m.role, nullif({strip('c.cell')}, '') AS text
  FROM cells c JOIN accepted a ON a.upload_id = c.upload_id
  LEFT JOIN mapping m ON m.upload_id = c.upload_id AND m.col_no = c.col_no),
typed AS (SELECT *, {_NUM} AS num, {_DATE} AS pdate FROM typed0),
per_row AS (
  SELECT upload_id, row_no,
    max(pdate) FILTER (WHERE role = 'date') AS date,
    max(num) FILTER (WHERE role = 'revenue') AS rev_one,
    sum(coalesce(num, 0.0)) FILTER (WHERE role = 'revenue') AS rev_sum,
    max(num) FILTER (WHERE role = 'cost') AS cost_one,
    sum(coalesce(num, 0.0)) FILTER (WHERE role = 'cost') AS cost_sum,
    max(num) FILTER (WHERE role = 'ebitda') AS ebitda_col,
    max(num) FILTER (WHERE role = 'profit_margin') AS margin_col,
    max(text) FILTER (WHERE role = 'revenue_category') AS revenue_category,
    max(text) FILTER (WHERE role = 'cost_category') AS cost_category
  FROM typed GROUP BY upload_id, row_no),
l1 AS (
  SELECT p.*, a.hotel_id, a.n_ebitda, a.n_profit_margin,
    CASE WHEN a.n_revenue = 1 THEN rev_one ELSE coalesce(rev_sum, 0.0) END AS revenue,
    CASE WHEN a.n_cost = 1 THEN cost_one ELSE coalesce(cost_sum, 0.0) END AS cost
  FROM per_row p JOIN accepted a ON a.upload_id = p.upload_id),
l2 AS (SELECT *, CASE WHEN n_ebitda > 0 THEN ebitda_col ELSE revenue - cost END AS ebitda FROM l1),
ledger AS (
  SELECT upload_id, hotel_id, CAST(row_no AS INTEGER) AS row_no, date, revenue, cost, ebitda,
    CASE WHEN n_profit_margin > 0 THEN margin_col ELSE ebitda / nullif(revenue, 0) END AS profit_margin,
    revenue_category, cost_category
  FROM l2)
"""

LEDGER_HEADER_MAPPING = f"WITH {MAPPING_CTE} SELECT * FROM mapping"

LEDGER_INGEST = LEDGER_CTE + "SELECT * FROM ledger"

LEDGER_KPIS = LEDGER_CTE + """
SELECT upload_id, count(*) AS n_rows, avg(revenue) AS avg_revenue, avg(cost) AS avg_cost, avg(ebitda) AS avg_ebitda,
  avg(profit_margin) AS avg_profit_margin
FROM ledger GROUP BY upload_id
"""

LEDGER_GROWTH = LEDGER_CTE + """
SELECT upload_id,
  (arg_max_null(revenue, row_no) / nullif(arg_min_null(revenue, row_no), 0) - 1.0) * 100.0 AS revenue_growth_pct,
  (arg_max_null(cost, row_no) / nullif(arg_min_null(cost, row_no), 0) - 1.0) * 100.0 AS cost_growth_pct,
  (arg_max_null(ebitda, row_no) / nullif(arg_min_null(ebitda, row_no), 0) - 1.0) * 100.0 AS ebitda_growth_pct
FROM ledger GROUP BY upload_id HAVING count(*) >= 2
"""

_TREND = """
filled AS (
  SELECT upload_id, row_no, last_value(revenue IGNORE NULLS) OVER (
    PARTITION BY upload_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS r
  FROM ledger),
steps AS (
  SELECT upload_id, (r - lag(r) OVER w) / nullif(lag(r) OVER w, 0) AS change FROM filled
  WINDOW w AS (PARTITION BY upload_id ORDER BY row_no)),
trend AS (
  SELECT upload_id, CASE WHEN count(*) >= 2 THEN avg(change) * 100.0 END AS trend_pct FROM steps GROUP BY upload_id)
"""

LEDGER_TREND = LEDGER_CTE + "," + _TREND + "SELECT * FROM trend"

LEDGER_SERIES = LEDGER_CTE + """
SELECT upload_id, row_no, date, measure, value FROM (
  SELECT upload_id, row_no, date, 'revenue' AS measure, revenue AS value FROM ledger
  UNION ALL SELECT upload_id, row_no, date, 'cost', cost FROM ledger
  UNION ALL SELECT upload_id, row_no, date, 'ebitda', ebitda FROM ledger
  UNION ALL SELECT upload_id, row_no, date, 'profit_margin', profit_margin FROM ledger)
WHERE date IS NOT NULL
"""

_CATEGORIES = """
rev_cat AS (
  SELECT upload_id, category, revenue_total,
    revenue_total / nullif(sum(revenue_total) OVER (PARTITION BY upload_id), 0) * 100.0 AS share_pct
  FROM (SELECT upload_id, revenue_category AS category, coalesce(sum(revenue), 0.0) AS revenue_total
        FROM ledger WHERE revenue_category IS NOT NULL GROUP BY ALL)),
cost_cat AS (
  SELECT upload_id, category, cost_total,
    cost_total / nullif(sum(cost_total) OVER (PARTITION BY upload_id), 0) * 100.0 AS share_pct
  FROM (SELECT upload_id, cost_category AS category, coalesce(sum(cost), 0.0) AS cost_total
        FROM ledger WHERE cost_category IS NOT NULL GROUP BY ALL)),
top_rev AS (
  SELECT upload_id, category, share_pct,
    coalesce((category = 'Rooms' AND share_pct > 70) OR (category = 'Food & Beverage' AND share_pct > 30), false)
      AS flagged
  FROM rev_cat QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY revenue_total DESC, category) = 1),
top_cost AS (
  SELECT upload_id, category, share_pct,
    coalesce((category = 'Energy' AND share_pct > 15) OR (category = 'Staff' AND share_pct > 40), false) AS flagged
  FROM cost_cat QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY cost_total DESC, category) = 1)
"""

REVENUE_BY_CATEGORY = LEDGER_CTE + "," + _CATEGORIES + "SELECT * FROM rev_cat"
COST_BY_CATEGORY = LEDGER_CTE + "," + _CATEGORIES + "SELECT * FROM cost_cat"
TOP_REVENUE_CATEGORY = LEDGER_CTE + "," + _CATEGORIES + "SELECT * FROM top_rev"
TOP_COST_CATEGORY = LEDGER_CTE + "," + _CATEGORIES + "SELECT * FROM top_cost"

_SEASONAL = """
seasonal AS (
  SELECT upload_id, CAST(month(date) AS INTEGER) AS month, avg(revenue) AS avg_revenue
  FROM ledger WHERE date IS NOT NULL GROUP BY ALL),
peaks AS (
  SELECT upload_id, arg_min(month, (-avg_revenue, month)) AS peak_month, arg_min(month, (avg_revenue, month)) AS low_month
  FROM seasonal WHERE avg_revenue IS NOT NULL GROUP BY upload_id)
"""

SEASONAL_PROFILE = LEDGER_CTE + "," + _SEASONAL + "SELECT * FROM seasonal"

PEAK_LOW_MONTH = LEDGER_CTE + "," + _SEASONAL + """
SELECT upload_id, peak_month, monthname(make_date(2000, peak_month, 1)) AS peak_name,
  low_month, monthname(make_date(2000, low_month, 1)) AS low_name
FROM peaks
"""

_BASELINE = """
baseline AS (
  SELECT upload_id, max(date) AS latest_date, CAST(count(*) AS INTEGER) AS n_base_rows,
    avg(revenue) AS base_revenue, avg(cost) AS base_cost
  FROM (SELECT * FROM ledger WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY date DESC, row_no DESC) <= 3)
  GROUP BY upload_id)
"""

PLAN_BASELINE = LEDGER_CTE + "," + _BASELINE + "SELECT * FROM baseline"

LEDGER_PLAN_EXPORT = LEDGER_CTE + "," + _BASELINE + """
, steps AS (
  SELECT b.upload_id, h.hotel_id, b.base_revenue, b.base_cost, i,
    CAST(last_day(date_trunc('month', b.latest_date) + to_months(CAST(i + 1 AS INTEGER))) AS DATE) AS date
  FROM baseline b JOIN (SELECT DISTINCT upload_id, hotel_id FROM ledger) h ON h.upload_id = b.upload_id,
    range(0, 12) AS r(i)),
raw AS (
  SELECT upload_id, hotel_id, date,
    [0.8, 0.85, 0.9, 1.0, 1.05, 1.15, 1.25, 1.25, 1.1, 1.0, 0.9, 0.85][month(date)] AS s,
    base_revenue, base_cost, CAST(i AS DOUBLE) / 12.0 AS t
  FROM steps),
vals AS (
  SELECT upload_id, hotel_id, date, base_revenue * pow(1.05, t) * s AS rev,
    base_cost * pow(1.04, t) * (1.0 + (s - 1.0) * 0.5) AS cst
  FROM raw)
SELECT upload_id, hotel_id, date, round_even(rev * 100.0, 0) / 100.0 AS revenue, round_even(cst * 100.0, 0) / 100.0 AS cost,
  round_even((rev - cst) * 100.0, 0) / 100.0 AS ebitda,
  round_even((rev - cst) / nullif(rev, 0) * 10000.0, 0) / 10000.0 AS profit_margin
FROM vals
"""

LEDGER_FILL_DATES = LEDGER_CTE + """
SELECT upload_id, row_no,
  CAST(last_day(DATE '2023-01-01' + to_months(CAST(row_number() OVER (PARTITION BY upload_id ORDER BY row_no) - 1 AS INTEGER)))
    AS DATE) AS date
FROM ledger
WHERE upload_id IN (SELECT upload_id FROM ledger WHERE date IS NULL)
"""

LEDGER_INSIGHT_REPORT = LEDGER_CTE + "," + _TREND + "," + _CATEGORIES + "," + _SEASONAL + """
, base AS (SELECT upload_id, count(*) AS n, avg(profit_margin) AS mm FROM ledger GROUP BY upload_id),
roles AS (
  SELECT upload_id, bool_or(role = 'cost_category') AS hc, bool_or(role = 'revenue_category') AS hr
  FROM mapping GROUP BY upload_id),
j AS (
  SELECT b.upload_id, b.n, b.mm, t.trend_pct, coalesce(r.hc, false) AS hc, coalesce(r.hr, false) AS hr,
    p.peak_month, p.low_month, tc.category AS cc, tc.share_pct AS cs, tr.category AS rc, tr.share_pct AS rs
  FROM base b LEFT JOIN trend t USING (upload_id) LEFT JOIN roles r USING (upload_id)
  LEFT JOIN peaks p USING (upload_id) LEFT JOIN top_cost tc USING (upload_id) LEFT JOIN top_rev tr USING (upload_id))
SELECT upload_id, 'Analysis of your hotel''s financial performance' AS summary,
  list_filter([
    CASE WHEN n >= 2 THEN CASE WHEN coalesce(trend_pct > 0, false) THEN 'trend_positive' ELSE 'trend_negative' END END,
    CASE WHEN n >= 2 THEN CASE WHEN coalesce(mm * 100.0 > 30, false) THEN 'margin_above' ELSE 'margin_below' END END,
    CASE WHEN n >= 12 THEN 'seasonality' END,
    CASE WHEN hc THEN 'top_cost' END,
    CASE WHEN hr THEN 'top_revenue' END], lambda x: x IS NOT NULL) AS insights,
  list_filter([
    CASE WHEN n >= 12 AND peak_month IN (6, 7, 8) THEN 'dynamic_pricing' END,
    CASE WHEN n >= 12 AND low_month IN (1, 2, 11, 12) THEN 'winter_packages' END,
    CASE WHEN hc AND cc = 'Energy' AND cs > 15 THEN 'energy_efficiency'
         WHEN hc AND cc = 'Staff' AND cs > 40 THEN 'staffing_review' END,
    CASE WHEN hr AND rc = 'Rooms' AND rs > 70 THEN 'diversify_revenue'
         WHEN hr AND rc = 'Food & Beverage' AND rs > 30 THEN 'expand_fnb' END,
    'crm', 'booking_channels', 'sustainability'], lambda x: x IS NOT NULL) AS recommendations
FROM j
"""

LEDGER_UPLOAD_DUPLICATES = f"""
WITH cells AS (SELECT DISTINCT ON (upload_id, row_no, col_no) upload_id, row_no, col_no, cell FROM ledger_cells),
content AS (
  SELECT upload_id, list(struct_pack(row_no, col_no, cell) ORDER BY row_no, col_no) AS cell_list
  FROM cells GROUP BY upload_id),
cand AS (
  SELECT u.upload_id, u.hotel_id, u.headers, u.uploaded_at, coalesce(c.cell_list, []) AS cell_list
  FROM ledger_uploads u LEFT JOIN content c USING (upload_id))
SELECT upload_id,
  first_value(upload_id) OVER (PARTITION BY hotel_id, headers, cell_list ORDER BY uploaded_at, upload_id)
    AS original_upload_id,
  count(*) OVER (PARTITION BY hotel_id, headers, cell_list) AS n_copies
FROM cand QUALIFY n_copies >= 2
"""

_CURRENT_MONTHS = """
per_upload AS (
  SELECT l.hotel_id, CAST(date_trunc('month', l.date) AS DATE) AS month_start, l.upload_id,
    sum(revenue) AS revenue, sum(cost) AS cost, sum(ebitda) AS ebitda
  FROM ledger l WHERE l.date IS NOT NULL GROUP BY ALL),
current_months AS (
  SELECT p.hotel_id, p.month_start, p.upload_id, p.revenue, p.cost, p.ebitda
  FROM per_upload p JOIN ledger_uploads u ON u.upload_id = p.upload_id
  QUALIFY p.upload_id = first_value(p.upload_id) OVER (
    PARTITION BY p.hotel_id, p.month_start ORDER BY u.uploaded_at DESC, p.upload_id DESC))
"""

LEDGER_CURRENT_MONTHS = LEDGER_CTE + "," + _CURRENT_MONTHS + "SELECT * FROM current_months"

LEDGER_PORTFOLIO_SUMMARY = LEDGER_CTE + "," + _CURRENT_MONTHS + """
SELECT hotel_id, CAST(year(month_start) AS INTEGER) AS year, count(*) AS n_months, sum(revenue) AS revenue,
  sum(cost) AS cost, sum(ebitda) AS ebitda, sum(ebitda) / nullif(sum(revenue), 0) AS profit_margin
FROM current_months GROUP BY ALL
"""

LEDGER_COST_BENCHMARK = LEDGER_CTE + "," + _CURRENT_MONTHS + """
, lines AS (
  SELECT l.hotel_id, CAST(year(l.date) AS INTEGER) AS year, coalesce(l.cost, 0) AS cost,
    CASE WHEN lower(cost_category) IN ('food & beverage', 'f&b') THEN 'Food & Beverage'
         WHEN lower(cost_category) IN ('staff', 'maintenance', 'energy', 'marketing', 'administration') THEN upper(cost_category[1]) || lower(cost_category[2:])
         ELSE 'Other' END AS category
  FROM ledger l JOIN current_months m ON m.hotel_id = l.hotel_id AND m.upload_id = l.upload_id AND m.month_start = date_trunc('month', l.date)
  WHERE cost_category IS NOT NULL),
costs AS (SELECT hotel_id, year, category, sum(cost) AS cost FROM lines GROUP BY ALL),
totals AS (SELECT hotel_id, year, sum(cost) AS total FROM costs GROUP BY ALL),
shares AS (SELECT c.*, CASE WHEN total > 0 THEN cost / total * 100 END AS share_pct FROM costs c JOIN totals USING (hotel_id, year))
SELECT s.hotel_id, s.year, s.category, s.cost, s.share_pct, count(o.hotel_id) AS n_others,
  CASE WHEN count(o.hotel_id) > 0 THEN sum(coalesce(p.share_pct, 0)) / count(o.hotel_id) END AS others_share_pct
FROM shares s LEFT JOIN totals o ON o.year = s.year AND o.hotel_id <> s.hotel_id AND o.total > 0
LEFT JOIN shares p ON p.hotel_id = o.hotel_id AND p.year = o.year AND p.category = s.category
GROUP BY ALL
"""
