"""DuckDB reference queries for the exact reports in :mod:`weekledger.queries.analysis`."""

from weekledger.queries.common_sql import BASE_CTE, KEY, month_of

_SALES_CTE = f"""{BASE_CTE},
sales AS (
    SELECT *, CAST(year(sale_date) AS INTEGER) AS sale_year FROM current_rows
    WHERE sale_month = {month_of("sale_date")} AND isfinite(sales_amount))"""

_FRIDAY = "sale_date + CAST((12 - dayofweek(sale_date)) % 7 AS INTEGER)"

USABLE_SALES = f"{_SALES_CTE} SELECT * FROM sales"

WEEK_GAPS = f"""{BASE_CTE},
covered AS (SELECT DISTINCT store, {_FRIDAY} AS friday FROM current_rows),
written AS (SELECT DISTINCT store, {_FRIDAY} AS friday FROM week_history WHERE op = 'U'),
gaps AS (
    SELECT store, friday + 7 AS first_week, lead(friday) OVER (PARTITION BY store ORDER BY friday) - 7 AS last_week
    FROM covered)
SELECT *, CAST((last_week - first_week) / 7 + 1 AS INTEGER) AS week_count,
       (SELECT CAST(count(*) AS INTEGER) FROM written w
        WHERE w.store = gaps.store AND friday BETWEEN first_week AND last_week) AS deleted_weeks
FROM gaps WHERE first_week <= last_week"""

LATENESS_AND_REVISIONS = f"""
WITH keys AS (
    SELECT store, CAST(strptime(left(min(commit_time), 8), '%Y%m%d') AS DATE) - sale_date AS delay,
           first(sales_amount ORDER BY commit_time) AS first_sales,
           last(sales_amount ORDER BY commit_time) AS last_sales
    FROM week_history WHERE op = 'U' GROUP BY {KEY})
SELECT store, count(*) AS key_count, median(CAST(delay AS DOUBLE)) AS median_delay_days,
       count(*) FILTER (first_sales IS DISTINCT FROM last_sales) AS revised_keys,
       coalesce(sum(abs(last_sales - first_sales)) FILTER (isfinite(first_sales) AND isfinite(last_sales)), 0)
           AS revised_amount
FROM keys GROUP BY store"""

SALES_ROLLUP = f"""{_SALES_CTE}
SELECT CASE grouping(store, sale_year, sale_month)
            WHEN 0 THEN 'store_month' WHEN 1 THEN 'store_year' WHEN 3 THEN 'store'
            WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'all' END AS grain,
       store, sale_year, sale_month, count(*) AS row_count, sum(sales_amount) AS sales_total,
       avg(sales_amount) AS sales_mean
FROM sales GROUP BY CUBE (store), ROLLUP (sale_year, sale_month) HAVING count(*) > 0"""

TOP_STORES = f"""{_SALES_CTE},
totals AS (SELECT sale_month, store, sum(sales_amount) AS sales_total FROM sales GROUP BY sale_month, store)
SELECT sale_month,
       CAST(row_number() OVER (PARTITION BY sale_month ORDER BY round(sales_total, 2) DESC, store) AS INTEGER) AS place,
       store, sales_total, sales_total / nullif(sum(sales_total) OVER (PARTITION BY sale_month), 0) AS sales_share
FROM totals QUALIFY place <= 10"""

HOLIDAY_UPLIFT = f"""{_SALES_CTE}
SELECT store, sale_year, count(*) FILTER (holiday_flag = 1) AS holiday_weeks,
       count(*) FILTER (holiday_flag = 0) AS ordinary_weeks,
       avg(sales_amount) FILTER (holiday_flag = 1) AS holiday_mean,
       avg(sales_amount) FILTER (holiday_flag = 0) AS ordinary_mean,
       holiday_mean / nullif(ordinary_mean, 0) AS uplift_ratio
FROM sales WHERE holiday_flag IN (0, 1) GROUP BY store, sale_year"""

SAME_STORE_GROWTH = f"""{_SALES_CTE}
SELECT s.sale_month, count(p.store) AS matched_weeks, count(*) - count(p.store) AS unmatched_weeks,
       count(DISTINCT p.store) AS matched_stores, sum(s.sales_amount) FILTER (p.store IS NOT NULL) AS sales_total,
       sum(p.sales_amount) AS prior_total, sales_total / nullif(prior_total, 0) AS growth_ratio
FROM sales s LEFT JOIN sales p ON p.store = s.store AND p.sale_date = s.sale_date - 364 GROUP BY s.sale_month"""

TRAILING_SALES = f"""{_SALES_CTE}
SELECT store, sale_date, sales_amount, count(*) OVER four_weeks AS weeks_in_4,
       avg(sales_amount) OVER four_weeks AS mean_4_weeks, sum(sales_amount) OVER full_year AS total_52_weeks,
       sum(sales_amount) OVER (PARTITION BY store, sale_year ORDER BY sale_date) AS year_to_date
FROM sales
WINDOW four_weeks AS (PARTITION BY store ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING),
       full_year AS (PARTITION BY store ORDER BY sale_date RANGE INTERVAL 363 DAYS PRECEDING)"""

SALES_OUTLIERS = f"""{_SALES_CTE}
SELECT s.store, s.sale_date, s.sales_amount, count(*) AS neighbour_count, median(n.sales_amount) AS local_median,
       s.sales_amount / nullif(local_median, 0) AS median_ratio
FROM sales s JOIN sales n ON n.store = s.store AND abs(n.sale_date - s.sale_date) <= 28
GROUP BY s.store, s.sale_date, s.sales_amount
HAVING count(*) >= 5 AND local_median > 0
   AND (s.sales_amount > 2 * local_median OR s.sales_amount < local_median / 2)"""

SMOOTHED_LEVELS = f"""{_SALES_CTE},
steps AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY store ORDER BY sale_date) AS n FROM sales),
levels AS (
    SELECT store, sale_date, sales_amount, NULL::DOUBLE AS prior_level, sales_amount AS sales_level, n
    FROM steps WHERE n = 1
    UNION ALL
    SELECT s.store, s.sale_date, s.sales_amount, l.sales_level, 0.3 * s.sales_amount + 0.7 * l.sales_level, s.n
    FROM levels l JOIN steps s ON s.store = l.store AND s.n = l.n + 1)
SELECT * EXCLUDE (n) FROM levels"""

SALES_CORRELATIONS = f"""{_SALES_CTE},
readings AS (
    SELECT store, sales_amount, unnest(['temperature', 'fuel_price', 'cpi', 'unemployment']) AS driver,
           unnest([temperature, fuel_price, cpi, unemployment]) AS reading
    FROM sales),
pairs AS (
    SELECT store, driver, CASE WHEN isfinite(reading) THEN reading END AS x,
           CASE WHEN isfinite(reading) THEN sales_amount END AS y
    FROM readings)
SELECT store, driver, count(x) AS pair_count,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM pairs GROUP BY store, driver"""
