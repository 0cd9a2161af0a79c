"""Reference SQL (DuckDB dialect) for the queries about past descriptions, changed days, sessions and prices.

As in :mod:`orderlake.jobs.reference_sql`, each constant is a complete query over the input tables.
"""

from __future__ import annotations

from orderlake.jobs.reference_sql import INCREMENTAL_SILVER_UPSERT_SQL, LAYERS_CTE

# On a day with orders, a customer is described by that day's greatest transaction.
STAR_LOOKUP_AS_OF_SQL = LAYERS_CTE + """,
described AS (
    SELECT customer_id, order_date, arg_max((customer_name, country), (transaction IS NOT NULL, transaction)) AS d
    FROM (SELECT customer_id, order_date, customer_name, country, coalesce(transaction, '') AS transaction, transaction IS NOT NULL AS named FROM silver)
    GROUP BY customer_id, order_date
)
SELECT f.*, d[1] AS customer_name, d[2] AS country
FROM fct f JOIN described USING (customer_id, order_date)
"""

RESTATE_DAILY_REPORT_SQL = f"""
WITH after_load AS ({INCREMENTAL_SILVER_UPSERT_SQL}),
old AS (SELECT order_date, count(*) AS orders, sum(quantity) AS units, sum(quantity * price) AS revenue FROM orders_current GROUP BY order_date),
new AS (SELECT order_date, count(*) AS orders, sum(quantity) AS units, sum(quantity * price) AS revenue FROM after_load GROUP BY order_date)
SELECT coalesce(old.order_date, new.order_date) AS order_date,
       CAST(coalesce(old.orders, 0) AS BIGINT) AS orders_before, CAST(coalesce(new.orders, 0) AS BIGINT) AS orders_after,
       CAST(coalesce(old.units, 0) AS BIGINT) AS units_before, CAST(coalesce(new.units, 0) AS BIGINT) AS units_after,
       CAST(old.revenue AS DECIMAL(31, 2)) AS revenue_before, CAST(new.revenue AS DECIMAL(31, 2)) AS revenue_after
FROM old FULL JOIN new ON old.order_date = new.order_date
WHERE (coalesce(old.orders, 0), coalesce(old.units, 0)) <> (coalesce(new.orders, 0), coalesce(new.units, 0))
   OR old.revenue IS DISTINCT FROM new.revenue
"""

BUYING_SESSIONS_SQL = LAYERS_CTE + """,
marked AS (
    SELECT *, CASE WHEN order_date - lag(order_date) OVER w <= 30 THEN 0 ELSE 1 END AS starts
    FROM fct WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS session FROM marked
),
sessions AS (
    SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS orders,
           CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(31, 2)) AS revenue
    FROM numbered GROUP BY customer_id, session
)
SELECT *, CAST(session_start - lag(session_end) OVER (PARTITION BY customer_id ORDER BY session_start) AS INTEGER) AS pause_days
FROM sessions
"""

PRICE_OUTLIERS_SQL = LAYERS_CTE + """,
sorted AS (
    SELECT product_id, list(price ORDER BY price) AS p FROM fct WHERE price > 0 AND product_id IS NOT NULL GROUP BY product_id
),
usual AS (
    SELECT product_id, CAST((CAST(p[(len(p) + 1) // 2] AS DECIMAL(14, 3)) + p[len(p) // 2 + 1]) * 0.5 AS DECIMAL(11, 3)) AS usual_price FROM sorted
)
SELECT transaction, order_date, f.product_id, price, usual_price, total_amount
FROM fct f LEFT JOIN usual u ON f.product_id = u.product_id
WHERE price <= 0 OR price * 3 < usual_price OR price > usual_price * 3
"""
