"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete query over the input tables registered as views
under their table names (``raw_orders``, ``source_orders`` ...).  Tests run
them with DuckDB and compare the results with the Spark queries.  The run date
is 2024-12-31, as in :mod:`orderlake.jobs.reports`.
"""

# Silver, gold and the latest descriptions as common table expressions.
LAYERS_CTE = """
WITH kept AS (
    SELECT transaction,
           order_date,
           CAST(customer_id AS VARCHAR) AS customer_id,
           customer_name,
           CASE WHEN country IN ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia')
                THEN country ELSE 'unknown' END AS country,
           CAST(product_id AS VARCHAR) AS product_id,
           product_category,
           CASE WHEN quantity > 0 THEN quantity ELSE 1 END AS quantity,
           price,
           payment_method,
           order_status
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_date <= DATE '2024-12-31'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction
        ORDER BY order_date DESC, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST,
                 country DESC NULLS LAST, product_id DESC NULLS LAST, product_category DESC NULLS LAST,
                 quantity DESC NULLS LAST, price DESC NULLS LAST, payment_method DESC NULLS LAST,
                 order_status DESC NULLS LAST) AS r
    FROM kept
),
silver AS (
    SELECT transaction, order_date, customer_id, customer_name, country, product_id, product_category,
           quantity, price, payment_method, order_status, CAST(1 AS INTEGER) AS rn
    FROM ranked WHERE r = 1
),
fct AS (
    SELECT transaction, order_date, customer_id, product_id, quantity, price,
           CAST(quantity * price AS DECIMAL(21, 2)) AS total_amount, payment_method, order_status
    FROM silver
),
dim_c AS (SELECT DISTINCT customer_id, customer_name, country FROM silver),
dim_p AS (SELECT DISTINCT product_id, product_category FROM silver),
latest_c AS (
    SELECT customer_id, customer_name, country, order_date AS last_order_date FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY order_date DESC, transaction DESC NULLS LAST) AS r
        FROM silver) WHERE r = 1
),
latest_p AS (
    SELECT product_id, product_category, order_date AS last_order_date FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY order_date DESC, transaction DESC NULLS LAST) AS r
        FROM silver WHERE product_id IS NOT NULL) WHERE r = 1
),
star AS (
    SELECT f.*, c.customer_name, c.country, p.product_category
    FROM fct f
    LEFT JOIN latest_c c ON f.customer_id = c.customer_id
    LEFT JOIN latest_p p ON f.product_id = p.product_id
)
"""

# Distinct count that counts NULL as one value.
_ORDERS = "CAST(count(DISTINCT transaction) + max(CASE WHEN transaction IS NULL THEN 1 ELSE 0 END) AS BIGINT)"
_PRODUCTS = "CAST(count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)"
_REVENUE = "CAST(sum(total_amount) AS DECIMAL(31, 2))"
_UNITS = "CAST(sum(quantity) AS BIGINT)"

SILVER_ORDERS_SQL = LAYERS_CTE + "SELECT * FROM silver"
FCT_ORDER_SQL = LAYERS_CTE + "SELECT * FROM fct"
DIM_CUSTOMER_SQL = LAYERS_CTE + "SELECT * FROM dim_c"
DIM_PRODUCT_SQL = LAYERS_CTE + "SELECT * FROM dim_p"
DIM_CUSTOMER_LATEST_SQL = LAYERS_CTE + "SELECT * FROM latest_c"
DIM_PRODUCT_LATEST_SQL = LAYERS_CTE + "SELECT * FROM latest_p"
STAR_LOOKUP_SQL = LAYERS_CTE + "SELECT * FROM star"

CATEGORY_PRICE_BANDS_SQL = LAYERS_CTE + f"""
SELECT product_category,
  CASE WHEN price IS NULL THEN NULL WHEN price < 0 THEN 'negative' WHEN price >= 500 THEN '500+'
       WHEN price >= 100 THEN '100-499.99' WHEN price >= 50 THEN '50-99.99' WHEN price >= 10 THEN '10-49.99'
       ELSE '0-9.99' END AS price_band,
  CAST(sum(quantity) AS BIGINT) AS units, {_REVENUE} AS revenue
FROM star GROUP BY ALL
"""

BRONZE_ORDERS_SQL = "SELECT * FROM raw_orders"

JOIN_CUSTOMER_SQL = LAYERS_CTE + """
SELECT f.transaction, f.customer_id, f.total_amount, d.customer_name, d.country
FROM fct f JOIN dim_c d ON f.customer_id = d.customer_id
"""

JOIN_PRODUCT_SQL = LAYERS_CTE + """
SELECT f.transaction, f.product_id, f.quantity, f.total_amount, d.product_category
FROM fct f JOIN dim_p d ON f.product_id = d.product_id
"""

ORDERS_IN_COUNTRY_SQL = LAYERS_CTE + """
SELECT * FROM fct f
WHERE f.customer_id IN (SELECT customer_id FROM dim_c WHERE country IN ('US', 'Canada'))
"""

DAILY_REVENUE_SQL = LAYERS_CTE + f"""
SELECT order_date, {_REVENUE} AS revenue FROM fct GROUP BY order_date ORDER BY order_date
"""

REVENUE_BY_COUNTRY_SQL = LAYERS_CTE + f"""
SELECT d.country, {_REVENUE} AS revenue
FROM fct f JOIN dim_c d ON f.customer_id = d.customer_id
GROUP BY d.country ORDER BY revenue DESC NULLS LAST, d.country
"""

CATEGORY_VOLUME_SQL = LAYERS_CTE + f"""
SELECT d.product_category, CAST(count(*) AS BIGINT) AS order_count, {_UNITS} AS units
FROM fct f JOIN dim_p d ON f.product_id = d.product_id
GROUP BY d.product_category ORDER BY order_count DESC, d.product_category NULLS LAST
"""

REVENUE_BY_CATEGORY_SQL = LAYERS_CTE + f"""
SELECT d.product_category, {_REVENUE} AS revenue
FROM fct f JOIN dim_p d ON f.product_id = d.product_id
GROUP BY d.product_category
"""

CUSTOMERS_PER_COUNTRY_SQL = LAYERS_CTE + """
SELECT country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers FROM dim_c GROUP BY country
"""

SALES_KPIS_SQL = LAYERS_CTE + f"""
SELECT {_REVENUE} AS total_revenue, {_UNITS} AS total_quantity, {_ORDERS} AS total_orders,
       {_PRODUCTS} AS total_products
FROM fct
"""

PAYMENT_METHOD_SHARE_SQL = LAYERS_CTE + f"""
SELECT payment_method, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share
FROM (SELECT payment_method, {_ORDERS} AS orders FROM fct GROUP BY payment_method)
"""

ORDER_STATUS_SHARE_SQL = LAYERS_CTE + f"""
SELECT order_status, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS share
FROM (SELECT order_status, {_ORDERS} AS orders FROM fct GROUP BY order_status)
"""

REVENUE_BY_WEEKDAY_SQL = LAYERS_CTE + f"""
SELECT dayname(order_date) AS day_of_week, {_REVENUE} AS revenue
FROM fct GROUP BY dayname(order_date), isodow(order_date) ORDER BY isodow(order_date)
"""

REVENUE_DATE_DRILL_SQL = LAYERS_CTE + f"""
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       dayname(order_date) AS day_of_week,
       CAST(grouping(year(order_date), month(order_date), dayname(order_date)) AS INTEGER) AS level,
       {_REVENUE} AS revenue
FROM fct
GROUP BY ROLLUP (year(order_date), month(order_date), dayname(order_date))
"""

REVENUE_BY_STATUS_SQL = LAYERS_CTE + f"""
SELECT order_status, {_REVENUE} AS revenue, {_ORDERS} AS orders FROM fct GROUP BY order_status
"""

DAILY_STATUS_MIX_SQL = LAYERS_CTE + f"""
SELECT order_date, order_status, {_ORDERS} AS orders, {_REVENUE} AS revenue
FROM fct GROUP BY order_date, order_status
"""

CUSTOMER_ORDER_SUMMARY_SQL = LAYERS_CTE + f"""
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       {_ORDERS} AS orders, {_UNITS} AS units, {_REVENUE} AS revenue
FROM fct GROUP BY customer_id
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, revenue, orders
FROM (SELECT customer_id, {_REVENUE} AS revenue, {_ORDERS} AS orders FROM fct GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders, revenue
FROM (SELECT customer_id, {_REVENUE} AS revenue, {_ORDERS} AS orders FROM fct GROUP BY customer_id)
ORDER BY rank LIMIT 10
"""

TOP_CUSTOMER_NAMES_BY_REVENUE_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_name NULLS LAST) AS INTEGER) AS rank,
       customer_name, revenue, orders
FROM (SELECT d.customer_name, {_REVENUE} AS revenue, {_ORDERS} AS orders
      FROM fct f JOIN dim_c d ON f.customer_id = d.customer_id GROUP BY d.customer_name)
ORDER BY rank LIMIT 10
"""

TOP_CATEGORIES_BY_REVENUE_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_category NULLS LAST) AS INTEGER) AS rank,
       product_category, revenue, units
FROM (SELECT d.product_category, {_REVENUE} AS revenue, {_UNITS} AS units
      FROM fct f JOIN dim_p d ON f.product_id = d.product_id GROUP BY d.product_category)
ORDER BY rank LIMIT 3
"""

TOP_CATEGORIES_BY_QUANTITY_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_category NULLS LAST) AS INTEGER) AS rank,
       product_category, units, revenue
FROM (SELECT d.product_category, {_REVENUE} AS revenue, {_UNITS} AS units
      FROM fct f JOIN dim_p d ON f.product_id = d.product_id GROUP BY d.product_category)
ORDER BY rank LIMIT 3
"""

TOP_PRODUCTS_BY_REVENUE_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id NULLS LAST) AS INTEGER) AS rank,
       product_id, revenue
FROM (SELECT product_id, {_REVENUE} AS revenue FROM fct GROUP BY product_id)
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_BY_ORDERS_SQL = LAYERS_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, product_id NULLS LAST) AS INTEGER) AS rank,
       product_id, orders
FROM (SELECT product_id, {_ORDERS} AS orders FROM fct GROUP BY product_id)
ORDER BY rank LIMIT 10
"""

MOST_COMMON_STATUS_SQL = LAYERS_CTE + f"""
SELECT order_status, {_ORDERS} AS orders FROM fct GROUP BY order_status
ORDER BY orders DESC, order_status NULLS LAST LIMIT 1
"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = LAYERS_CTE + f"""
SELECT country, rank, customer_id, revenue, orders FROM (
    SELECT country, customer_id, revenue, orders,
           CAST(row_number() OVER (PARTITION BY country
                                   ORDER BY revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank
    FROM (SELECT country, customer_id, {_REVENUE} AS revenue, {_ORDERS} AS orders
          FROM star GROUP BY country, customer_id))
WHERE rank <= 3
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = LAYERS_CTE + f"""
SELECT product_category, rank, product_id, orders, revenue FROM (
    SELECT product_category, product_id, orders, revenue,
           CAST(row_number() OVER (PARTITION BY product_category
                                   ORDER BY orders DESC, product_id) AS INTEGER) AS rank
    FROM (SELECT product_category, product_id, {_ORDERS} AS orders, {_REVENUE} AS revenue
          FROM star WHERE product_id IS NOT NULL GROUP BY product_category, product_id))
WHERE rank <= 3
"""

PAYMENT_METHOD_BY_COUNTRY_SQL = LAYERS_CTE + f"""
SELECT country, payment_method, orders,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY country) AS share
FROM (SELECT country, payment_method, {_ORDERS} AS orders FROM star GROUP BY country, payment_method)
"""

MONTHLY_REVENUE_BY_COUNTRY_CATEGORY_SQL = LAYERS_CTE + f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, country, product_category,
       {_REVENUE} AS revenue, {_ORDERS} AS orders, {_UNITS} AS units
FROM star GROUP BY ALL
"""

DQ_DUPLICATE_TRANSACTION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS bad_rows
FROM (SELECT transaction FROM raw_orders GROUP BY transaction HAVING count(*) > 1)
"""

DQ_INVALID_COUNTRY_SQL = LAYERS_CTE + """
SELECT CAST(count(*) FILTER (WHERE country NOT IN ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia'))
            AS BIGINT) AS bad_rows
FROM dim_c
"""

DQ_NEGATIVE_QUANTITY_SQL = """
SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS bad_rows FROM raw_orders
"""

QUALITY_GATE_SQL = LAYERS_CTE + """
SELECT check_name, bad_rows, bad_rows = 0 AS passed FROM (
    SELECT 'duplicate_transaction' AS check_name,
           (SELECT CAST(count(*) AS BIGINT) FROM (SELECT transaction FROM fct GROUP BY transaction
                                                  HAVING count(*) > 1)) AS bad_rows
    UNION ALL
    SELECT 'invalid_country',
           (SELECT CAST(count(*) FILTER (WHERE country NOT IN ('US', 'UK', 'Canada', 'France', 'Denmark',
                                                               'Australia')) AS BIGINT) FROM dim_c)
    UNION ALL
    SELECT 'negative_quantity', (SELECT CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) FROM fct))
"""

QUALITY_GATE_WITH_THRESHOLD_SQL = LAYERS_CTE + """
, c AS (
    SELECT count(*) FILTER (WHERE country NOT IN ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia')) AS bad,
           count(*) FILTER (WHERE country NOT IN ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia',
                                                  'unknown')) AS other,
           count(*) FILTER (WHERE country = 'unknown') AS unk,
           count(*) AS total
    FROM dim_c
)
SELECT 'duplicate_transaction' AS check_name, CAST(n AS BIGINT) AS bad_rows, n = 0 AS passed
FROM (SELECT count(*) AS n FROM (SELECT transaction FROM fct GROUP BY transaction HAVING count(*) > 1))
UNION ALL
SELECT 'invalid_country', CAST(bad AS BIGINT), other = 0 AND unk <= 0.05 * total FROM c
UNION ALL
SELECT 'negative_quantity', CAST(n AS BIGINT), n = 0
FROM (SELECT count(*) FILTER (WHERE quantity < 0) AS n FROM fct)
"""

DUPLICATE_SAMPLE_SQL = """
SELECT transaction, CAST(count(*) AS BIGINT) AS row_count FROM raw_orders GROUP BY transaction
HAVING count(*) > 1 ORDER BY transaction NULLS LAST LIMIT 10
"""

LOADED_TRANSACTIONS_SQL = """
SELECT CAST(count(DISTINCT transaction) AS BIGINT) AS n FROM raw_orders
"""

FUTURE_DATED_ORDERS_SQL = """
SELECT * FROM raw_orders WHERE customer_id IS NOT NULL AND order_date > DATE '2024-12-31'
"""

SILVER_DROP_SUMMARY_SQL = LAYERS_CTE + """
, k AS (SELECT count(*) AS n FROM kept)
SELECT 'null_customer' AS reason, CAST(count(*) AS BIGINT) AS rows FROM raw_orders WHERE customer_id IS NULL
UNION ALL
SELECT 'null_date', count(*) FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NULL
UNION ALL
SELECT 'future_date', count(*) FROM raw_orders WHERE customer_id IS NOT NULL AND order_date > DATE '2024-12-31'
UNION ALL
SELECT 'country_repaired', count(*) FROM raw_orders
WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-12-31'
  AND (country IS NULL OR country NOT IN ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia'))
UNION ALL
SELECT 'quantity_repaired', count(*) FROM raw_orders
WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-12-31' AND (quantity IS NULL OR quantity <= 0)
UNION ALL
SELECT 'superseded', (SELECT n FROM k) - (SELECT count(*) FROM silver)
"""

CUSTOMER_DIMENSION_CONFLICTS_SQL = LAYERS_CTE + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS versions,
       CAST(count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS names,
       CAST(count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries
FROM dim_c GROUP BY customer_id HAVING count(*) > 1
"""

COLUMN_CHECKS_SQL = """
WITH texts AS (
    SELECT transaction, CAST(order_date AS VARCHAR) AS order_date,
           CAST(customer_id AS VARCHAR) AS customer_id, customer_name, country,
           CAST(product_id AS VARCHAR) AS product_id, product_category,
           CAST(quantity AS VARCHAR) AS quantity, CAST(price AS VARCHAR) AS price,
           payment_method, order_status
    FROM raw_orders
),
pairs AS (
    SELECT 'transaction' AS column_name, transaction AS value FROM texts
    UNION ALL SELECT 'order_date' AS column_name, order_date AS value FROM texts
    UNION ALL SELECT 'customer_id' AS column_name, customer_id AS value FROM texts
    UNION ALL SELECT 'customer_name' AS column_name, customer_name AS value FROM texts
    UNION ALL SELECT 'country' AS column_name, country AS value FROM texts
    UNION ALL SELECT 'product_id' AS column_name, product_id AS value FROM texts
    UNION ALL SELECT 'product_category' AS column_name, product_category AS value FROM texts
    UNION ALL SELECT 'quantity' AS column_name, quantity AS value FROM texts
    UNION ALL SELECT 'price' AS column_name, price AS value FROM texts
    UNION ALL SELECT 'payment_method' AS column_name, payment_method AS value FROM texts
    UNION ALL SELECT 'order_status' AS column_name, order_status AS value FROM texts
),
counts AS (SELECT column_name, value, count(*) AS n FROM pairs GROUP BY ALL),
per_column AS (
    SELECT column_name,
           CAST(coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS BIGINT) AS not_null,
           CAST(count(*) FILTER (WHERE value IS NOT NULL AND n > 1) AS BIGINT) AS "unique",
           CAST(CASE column_name
               WHEN 'country' THEN coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND value NOT IN
                   ('US', 'UK', 'Canada', 'France', 'Denmark', 'Australia')), 0)
               WHEN 'order_status' THEN coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND value NOT IN
                   ('Processing', 'Shipped', 'Delivered', 'Cancelled')), 0)
               WHEN 'payment_method' THEN coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND value NOT IN
                   ('Credit Card', 'PayPal', 'Bank Transfer', 'Debit Card', 'Gift Card', 'Cash on Delivery')), 0)
           END AS BIGINT) AS accepted
    FROM counts GROUP BY column_name
)
SELECT column_name, 'not_null' AS "check", not_null AS bad_rows, not_null = 0 AS passed FROM per_column
UNION ALL SELECT column_name, 'unique', "unique", "unique" = 0 FROM per_column
UNION ALL SELECT column_name, 'accepted', accepted, accepted = 0 FROM per_column
"""

RECONCILE_SOURCE_TO_RAW_SQL = """
SELECT s.line_no, s.transaction FROM source_orders s
WHERE s.transaction IS NOT NULL AND s.transaction <> ''
  AND NOT EXISTS (SELECT 1 FROM raw_orders r WHERE r.transaction = s.transaction)
"""

# ---- the topic, landed files and the source file ----

_FIELDS = ["transaction", "order_date", "customer_id", "customer_name", "country", "product_id",
           "product_category", "quantity", "price", "payment_method", "order_status"]
_IS_OBJECT = "(json_type(TRY_CAST(value AS JSON)) = 'OBJECT')"

DECODE_ORDER_MESSAGES_SQL = f"""
SELECT msg_id, coalesce({_IS_OBJECT}, false) AS ok,
""" + ",\n".join(
    f"       CASE WHEN {_IS_OBJECT} THEN TRY_CAST(value AS JSON) ->> '{f}' END AS {f}" for f in _FIELDS
) + """
FROM order_messages WHERE error IS NULL
"""

REDELIVERED_MESSAGES_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS copies, min(msg_id) AS first_msg_id, max(msg_id) AS last_msg_id
FROM order_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""

MESSAGE_ARRIVAL_LAG_SQL = f"""
WITH ok AS (
    SELECT broker_ts, TRY_CAST(value AS JSON) ->> 'order_date' AS order_date
    FROM order_messages WHERE error IS NULL AND {_IS_OBJECT}
)
SELECT CAST(date_diff('day', CAST(strptime(order_date, '%Y-%m-%d') AS DATE),
                     CAST(timezone('UTC', broker_ts) AS DATE)) AS INTEGER)
           AS lag_days,
       CAST(count(*) AS BIGINT) AS messages
FROM ok
WHERE regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
GROUP BY 1
"""

LANDING_LAYOUT_SQL = """
WITH f AS (SELECT file_key, timezone('UTC', written_at) AS utc FROM landed_files)
SELECT file_key, CAST(year(utc) AS INTEGER) AS year, CAST(month(utc) AS INTEGER) AS month,
       CAST(day(utc) AS INTEGER) AS day, batch_no,
       strftime(utc, 'year_%Y_month_%m_day_%d_batch_%Y%m%d_%H%M%S_') || lpad(CAST(batch_no AS VARCHAR), 4, '0')
           AS label
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY CAST(utc AS DATE) ORDER BY utc, file_key) - 1
                     AS INTEGER) AS batch_no
      FROM f)
"""

REPLAYED_LANDED_FILES_SQL = """
SELECT f.file_key, first.file_key AS original_key
FROM landed_files f
JOIN (SELECT body, arg_min(file_key, (written_at, file_key)) AS file_key FROM landed_files GROUP BY body) first
  ON f.body = first.body
WHERE f.file_key <> first.file_key
"""

OFFSET_SLICE_SQL = """
SELECT line_no, CAST(16 + count(*) OVER () AS BIGINT) AS next_offset, transaction, order_date, customer_id,
       customer_name, country, product_id, product_category, quantity, price, payment_method, order_status
FROM (SELECT * FROM source_orders ORDER BY line_no LIMIT 8 OFFSET 16)
"""

DRAIN_SOURCE_IN_SLICES_SQL = """
SELECT slice_no, CAST(count(*) AS INTEGER) AS rows, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       max(pos) AS next_offset
FROM (SELECT line_no, row_number() OVER (ORDER BY line_no) AS pos,
             CAST((row_number() OVER (ORDER BY line_no) - 1) // 8 AS BIGINT) AS slice_no
      FROM source_orders)
GROUP BY slice_no
"""

_RULES = {
    "order_date": "regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL",
    "customer_id": "regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL",
    "product_id": "regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL",
    "quantity": "regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL",
    "price": "regexp_full_match(v, '-?[0-9]{0,8}([.][0-9]{0,2})?') AND regexp_matches(v, '[0-9]')",
    "transaction": "octet_length(encode(v)) <= 20",
    "order_status": "octet_length(encode(v)) <= 20",
    "customer_name": "octet_length(encode(v)) <= 100",
    "country": "octet_length(encode(v)) <= 50",
    "product_category": "octet_length(encode(v)) <= 50",
    "payment_method": "octet_length(encode(v)) <= 50",
}

SOURCE_FIELD_ERRORS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS column_name,
       CAST(count(*) FILTER (WHERE v IS NULL OR v = '') AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND NOT coalesce({_RULES[f]}, false)) AS BIGINT)
           AS bad_values
FROM (SELECT {f} AS v FROM source_orders)"""
    for f in _FIELDS
)

# ---- silver maintenance and layer builds ----

_TIE_BREAK = """order_date DESC, customer_id DESC NULLS LAST, customer_name DESC NULLS LAST,
                 country DESC NULLS LAST, product_id DESC NULLS LAST, product_category DESC NULLS LAST,
                 quantity DESC NULLS LAST, price DESC NULLS LAST, payment_method DESC NULLS LAST,
                 order_status DESC NULLS LAST"""

INCREMENTAL_SILVER_UPSERT_SQL = LAYERS_CTE + f"""
, combined AS (
    SELECT transaction, order_date, customer_id, customer_name, country, product_id, product_category,
           quantity, price, payment_method, order_status FROM orders_current
    UNION ALL
    SELECT * FROM kept
)
SELECT transaction, order_date, customer_id, customer_name, country, product_id, product_category,
       quantity, price, payment_method, order_status, CAST(1 AS INTEGER) AS rn
FROM (SELECT *, row_number() OVER (PARTITION BY transaction ORDER BY {_TIE_BREAK}) AS r FROM combined)
WHERE r = 1
"""

INSERT_UNSEEN_TRANSACTIONS_SQL = LAYERS_CTE + """
SELECT * FROM silver s
WHERE NOT EXISTS (SELECT 1 FROM orders_current c WHERE c.transaction IS NOT DISTINCT FROM s.transaction)
"""

WRITE_BUCKETED_GOLD_SQL = FCT_ORDER_SQL

BUILD_LAYERS_SQL = LAYERS_CTE + """
SELECT 'bronze_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_orders
UNION ALL SELECT 'silver_orders', count(*) FROM silver
UNION ALL SELECT 'dim_customer', count(*) FROM dim_c
UNION ALL SELECT 'dim_product', count(*) FROM dim_p
UNION ALL SELECT 'fct_order', count(*) FROM fct
"""

# ---- further reports ----

REVENUE_BY_LATEST_COUNTRY_SQL = LAYERS_CTE + f"""
SELECT country, {_REVENUE} AS revenue, {_ORDERS} AS orders FROM star
GROUP BY country ORDER BY revenue DESC NULLS LAST, country NULLS LAST
"""

MONTHLY_REPEAT_CUSTOMERS_SQL = LAYERS_CTE + f"""
SELECT month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS DOUBLE) / count(*) AS repeat_share
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, {_ORDERS} AS orders
      FROM fct GROUP BY ALL)
GROUP BY month ORDER BY month
"""

CANCELLATION_SPIKES_SQL = LAYERS_CTE + """,
days AS (
    SELECT order_date, count(*) AS n, count(*) FILTER (order_status = 'Cancelled') AS c FROM fct GROUP BY order_date
),
before AS (
    SELECT *, sum(n) OVER w AS bn, sum(c) OVER w AS bc FROM days
    WINDOW w AS (ORDER BY order_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT order_date, n AS orders, c AS cancelled, c / n AS share, CAST(bc AS DOUBLE) / bn AS baseline_share,
       coalesce(c * bn > 2 * bc * n, false) AS spike
FROM before
"""

CUSTOMER_HISTORY_SQL = LAYERS_CTE + """,
days AS (
    SELECT customer_id, order_date, customer_name, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, order_date ORDER BY transaction DESC NULLS LAST) AS r FROM silver)
    WHERE r = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY customer_id, customer_name, country ORDER BY order_date) AS island
    FROM days
),
periods AS (
    SELECT customer_id, customer_name, country, min(order_date) AS valid_from
    FROM numbered GROUP BY customer_id, customer_name, country, island
)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM periods WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)
"""

CUSTOMER_FOLLOW_UP_SQL = LAYERS_CTE + """,
per_customer AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue FROM fct GROUP BY customer_id),
totals AS (SELECT count(*) AS n, sum(orders) AS o, count(revenue) AS rn, sum(revenue) AS r FROM per_customer),
judged AS (
    SELECT customer_id, orders, revenue,
           CASE WHEN orders * n > o AND revenue * rn < r THEN 'upsell'
                WHEN orders = 1 AND revenue * rn > r THEN 'churn_risk' END AS reason
    FROM per_customer, totals
)
SELECT j.customer_id, c.customer_name, reason, orders, CAST(revenue AS DECIMAL(31, 2)) AS revenue
FROM judged j LEFT JOIN latest_c c USING (customer_id) WHERE reason IS NOT NULL
"""

LANDING_BACKLOG_SQL = """
WITH waiting AS (
    SELECT CAST(timezone('UTC', broker_ts) AS DATE) AS day, 1 AS m, 0 AS f FROM order_messages o
    WHERE error IS NULL AND NOT EXISTS (
        SELECT 1 FROM landing_commits c
        WHERE c.committed_at IS NOT NULL AND c.topic_partition = o.topic_partition
          AND o.partition_offset BETWEEN c.first_offset AND c.last_offset)
    UNION ALL
    SELECT CAST(timezone('UTC', written_at) AS DATE), 0, 1 FROM landed_files l
    WHERE NOT EXISTS (SELECT 1 FROM load_manifest m WHERE m.loaded_at IS NOT NULL AND m.file_key = l.file_key)
)
SELECT day, CAST(sum(m) AS BIGINT) AS messages, CAST(sum(f) AS BIGINT) AS files FROM waiting GROUP BY day
"""

_CHANGED = ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
    for c in ("transaction", "order_date", "customer_id", "customer_name", "country", "product_id", "product_category",
              "quantity", "price", "payment_method", "order_status")
)
SILVER_CHANGE_FEED_SQL = f"""
WITH after AS ({INCREMENTAL_SILVER_UPSERT_SQL}),
compared AS (
    SELECT a.*, b.rn IS NULL AS is_new, list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
    FROM after a LEFT JOIN orders_current b ON a.transaction IS NOT DISTINCT FROM b.transaction
)
SELECT CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change, CASE WHEN NOT is_new THEN changed END AS changed_columns,
       transaction, order_date, customer_id, customer_name, country, product_id, product_category, quantity, price,
       payment_method, order_status
FROM compared WHERE is_new OR len(changed) > 0
"""
