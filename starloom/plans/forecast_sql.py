"""DuckDB reference SQL for the forecasting queries that need no parameter search."""

from starloom.plans.music_sql import PLAYS_WITH_GENRE
from starloom.plans.shop_sql import with_ctes

MONTHLY_GRID = """
    WITH reported AS (
        SELECT series_id, make_date(year, month, 1) AS date,
            list(DISTINCT target) FILTER (isfinite(target)) AS targets
        FROM monthly_series WHERE year BETWEEN 1900 AND 2100 AND month BETWEEN 1 AND 12
        GROUP BY ALL),
    months AS (
        SELECT series_id,
            unnest(generate_series(min(date), max(date), INTERVAL 1 MONTH))::DATE AS date
        FROM reported GROUP BY series_id)
    SELECT series_id, date, if(length(targets) = 1, targets[1], NULL) AS target,
        row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 24 AS is_test
    FROM months LEFT JOIN reported USING (series_id, date)"""

SERIES_STATUS = f"""
    SELECT series_id, min(date) AS first_date, max(date) AS last_date,
        count(date)::INT AS n_months, (count(date) - count(target))::INT AS n_missing,
        CASE WHEN n_missing > 0 THEN 'gaps' WHEN n_months < 24 THEN 'short'
             WHEN n_months < 48 THEN 'no_backtest' ELSE 'ready' END AS status
    FROM (SELECT DISTINCT series_id FROM monthly_series)
    LEFT JOIN ({MONTHLY_GRID}) USING (series_id)
    GROUP BY series_id"""

BASELINE_ERRORS = f"""
    WITH grid AS ({MONTHLY_GRID}),
    last_year AS (
        SELECT series_id, month(date) AS month, target AS forecast FROM grid WHERE NOT is_test
        QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) <= 12)
    SELECT series_id, count(*)::INT AS n_scored, avg(abs(target - forecast)) AS mae,
        sqrt(avg((target - forecast) ** 2)) AS rmse,
        100 * avg(abs((target - forecast) / nullif(target, 0))) AS mape
    FROM (SELECT *, month(date) AS month FROM grid WHERE is_test)
    JOIN last_year USING (series_id, month)
    WHERE target IS NOT NULL AND forecast IS NOT NULL GROUP BY series_id"""

STANDARD_FORECAST = f"""
    WITH RECURSIVE usable AS (
        SELECT series_id, max(date) AS last_date, list(target ORDER BY date) AS y
        FROM ({MONTHLY_GRID}) GROUP BY series_id
        HAVING count(*) >= 24 AND count(target) = count(*)),
    starts AS (
        SELECT *, (list_avg(y[13:24]) - list_avg(y[1:12])) / 12 AS b,
            list_avg(y[1:12]) - 6.5 * b AS l
        FROM usable),
    states AS (
        SELECT series_id, last_date, y, l, b, [y[i] - l - i * b FOR i IN range(1, 13)] AS s
        FROM starts
        UNION ALL
        SELECT series_id, last_date, y[2:], next_l, 0.1 * (next_l - l) + 0.9 * b,
            list_append(s[2:], 0.2 * (y[1] - l - b) + 0.8 * s[1])
        FROM (SELECT *, 0.3 * (y[1] - s[1]) + 0.7 * (l + b) AS next_l FROM states
              WHERE length(y) > 0))
    SELECT series_id, (last_date + to_months(h::INT))::DATE AS date, l + h * b + s[h] AS forecast
    FROM (SELECT *, unnest(range(1, 13)) AS h FROM states WHERE length(y) = 0)"""

MONTHLY_CATEGORY_REVENUE = with_ctes("""
    SELECT category, date_trunc('month', date_id) AS month, sum(total_amount) AS revenue
    FROM fact_order JOIN dim_product USING (product_id) GROUP BY ALL""")

MONTHLY_GENRE_REGION_LISTENS = f"""
    SELECT genre, region, date_trunc('month', listen_time) AS month, count(*) AS listens
    FROM ({PLAYS_WITH_GENRE}) WHERE region IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL"""
