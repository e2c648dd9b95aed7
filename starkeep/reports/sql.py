"""Reference DuckDB queries for the exact reports. The tests use them to compute expected results."""

from starkeep.models.sales_sql import (
    CANDIDATES_CTE,
    ROW_HASH_SQL,
    LINES_CTE,
    HASH_PAYLOAD_SQL,
    VERSIONS_CTE,
    compared_members_cte,
    last_name_sql,
    members,
    text,
    total,
)

_UNLOGGED = f"""{CANDIDATES_CTE}, hashed AS (
    SELECT *, {HASH_PAYLOAD_SQL} AS payload, {ROW_HASH_SQL} AS row_hash FROM candidates
), unlogged AS (
    SELECT m.* FROM hashed m ANTI JOIN hash_ledger h
      ON h.dim_id = m.dim_id AND h.business_key = m.business_id AND lower(hex(h.row_hash)) = m.row_hash
)"""

CUSTOMER_HASH_CHANGES = f"""
WITH {_UNLOGGED}
SELECT snapshot_at, business_id AS customer_id, name AS customer_name, category AS customer_category_name,
       payload, row_hash
FROM unlogged WHERE dim_id = 1
"""

SALESPERSON_HASH_CHANGES = f"""
WITH {_UNLOGGED}
SELECT snapshot_at, business_id AS salesperson_id, name AS employee_full_name,
       {last_name_sql('name')} AS employee_last_name, payload, row_hash
FROM unlogged WHERE dim_id = 2
"""

PRODUCT_HASH_CHANGES = f"""
WITH {_UNLOGGED}
SELECT snapshot_at, business_id AS sku_number, name AS product_name, payload, row_hash FROM unlogged WHERE dim_id = 3
"""

DIMENSION_MEMBERS = f"""
WITH {members()}
SELECT dimension, business_id, name AS member_name, category AS category_name, hash AS row_hash FROM latest_members
"""

MEMBER_CHANGE_DETECTION = f"""
WITH {compared_members_cte()}, ids AS (
    SELECT dim_id, business_id FROM compared
    UNION SELECT dim_id, business_id FROM versions
    UNION SELECT dim_id, business_key FROM hash_ledger WHERE dim_id IN (1, 2, 3)
)
SELECT ['customer', 'salesperson', 'product'][dim_id] AS dimension, business_id,
       CASE WHEN hash IS NULL AND surrogate_key IS NOT NULL THEN 'deleted' WHEN hash IS NULL THEN 'absent'
            WHEN NOT logged AND NOT has_version THEN 'new' WHEN NOT logged THEN 'ledger_lost'
            WHEN NOT has_current THEN 'restored' WHEN differs THEN 'changed' ELSE 'unchanged' END AS change_kind
FROM ids LEFT JOIN compared USING (dim_id, business_id) LEFT JOIN current_keys USING (dim_id, business_id)
"""

SNAPSHOT_CHANGE_FEED = f"""
WITH {members()}, earlier AS (
    SELECT m.* REPLACE (t.snapshot_at AS snapshot_at) FROM members m JOIN times t ON t.previous_at = m.snapshot_at
), later AS (
    SELECT m.* FROM members m JOIN times t USING (snapshot_at) WHERE t.number > 1
)
SELECT dimension, business_id, snapshot_at,
       CASE WHEN a.dim_id IS NULL THEN 'insert' WHEN b.dim_id IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       a.name AS old_name, b.name AS new_name, a.category AS old_category, b.category AS new_category,
       coalesce(a.category_id = b.category_id AND a.category IS DISTINCT FROM b.category, false) AS category_renamed
FROM earlier a FULL JOIN later b USING (dimension, business_id, snapshot_at)
WHERE a.name IS DISTINCT FROM b.name OR a.category IS DISTINCT FROM b.category
"""

CURRENT_CUSTOMERS = "SELECT customer_id, customer_name, customer_category_name FROM dim_customer WHERE is_current"

CURRENT_KEY_MAPS = f"""
WITH {VERSIONS_CTE}
SELECT dimension, business_id, max(surrogate_key) AS surrogate_key, count(*) AS current_versions
FROM versions WHERE is_current GROUP BY ALL
"""

CUSTOMER_HISTORY = f"""
SELECT row_number() OVER (ORDER BY c.valid_from, customer_key) AS version_number, customer_key, customer_id,
       customer_name, customer_category_name, {text('c.valid_from')} AS valid_from, {text('c.valid_to')} AS valid_to,
       is_current
FROM dim_customer c WHERE customer_id = 123
"""

VERSION_TRANSITIONS = f"""
WITH {VERSIONS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dim_id, business_id ORDER BY valid_from, valid_to, surrogate_key) AS n
    FROM versions
), linked AS (
    SELECT v.*, b.name AS old_name, b.category AS old_category,
           date_diff('second', date_trunc('second', b.valid_to), date_trunc('second', v.valid_from)) AS gap
    FROM numbered v LEFT JOIN numbered b ON b.dim_id = v.dim_id AND b.business_id = v.business_id AND b.n = v.n - 1
)
SELECT dimension, surrogate_key, business_id, n AS version_number,
       CASE WHEN n = 1 THEN 'first' WHEN gap = 0 THEN 'continued' WHEN gap > 0 THEN 'restored' ELSE 'overlapping' END
           AS transition,
       gap AS gap_seconds, CASE WHEN n > 1 THEN name IS DISTINCT FROM old_name END AS name_changed,
       CASE WHEN n > 1 THEN category IS DISTINCT FROM old_category END AS category_changed
FROM linked
"""

MEMBERS_IN_FORCE_BY_MONTH = f"""
WITH {VERSIONS_CTE}, months AS (
    SELECT DISTINCT unnest(['customer', 'salesperson', 'product']) AS dimension, calendar_date AS month_start
    FROM dim_date WHERE day(calendar_date) = 1
)
SELECT m.dimension, month_start, count(DISTINCT business_id) AS members, count(business_id) AS versions
FROM months m LEFT JOIN versions v ON v.dimension = m.dimension AND valid_from <= month_start AND month_start < valid_to
GROUP BY ALL
"""

ORDER_VERSIONS_AS_OF = """
WITH keyed AS (
    SELECT order_id, order_date,
           (SELECT max(customer_key) FROM dim_customer d WHERE d.customer_id = o.customer_id
              AND valid_from <= order_date AND order_date < valid_to) AS customer_key,
           (SELECT max(salesperson_key) FROM dim_salesperson WHERE salesperson_id = salesperson_person_id
              AND valid_from <= order_date AND order_date < valid_to) AS salesperson_key
    FROM (SELECT DISTINCT * FROM sales_orders) o
)
SELECT order_id, order_date, customer_key, customer_name, customer_category_name, salesperson_key, employee_full_name
FROM keyed LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_salesperson USING (salesperson_key)
"""

FACT_BINDING_DRIFT = f"""
WITH {VERSIONS_CTE}, bindings AS (
    SELECT fact_sales_key, calendar_date, unnest([1, 2, 3]) AS dim_id,
           unnest([customer_key, salesperson_key, product_key]) AS surrogate_key
    FROM fact_sales JOIN dim_date USING (date_key)
), dated AS (
    SELECT *, (SELECT max(v.surrogate_key) FROM versions v WHERE v.dim_id = s.dim_id AND v.business_id = s.business_id
                 AND v.valid_from <= calendar_date AND calendar_date < v.valid_to) AS as_of_key
    FROM bindings JOIN versions s USING (dim_id, surrogate_key)
)
SELECT fact_sales_key, j.dimension, j.business_id, calendar_date, j.surrogate_key AS stored_key, as_of_key,
       j.name <> v.name AS name_differs
FROM dated j LEFT JOIN versions v ON v.dim_id = j.dim_id AND v.surrogate_key = as_of_key
WHERE as_of_key IS DISTINCT FROM j.surrogate_key
"""

SALES_STAR = """
SELECT fact_sales_key, calendar_date, customer_name, employee_full_name, product_name,
       quantity, unit_price, sales_amount
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
JOIN dim_salesperson USING (salesperson_key) JOIN dim_product USING (product_key)
"""

ORDER_LINE_GRAIN = f"""
WITH {LINES_CTE}
SELECT order_line_id, order_id, customer_id, salesperson_person_id AS salesperson_id, stock_item_id AS sku_number,
       date_key, quantity, unit_price, amount AS sales_amount
FROM lines WHERE has_order
"""

SALES_CALENDAR_ROLLUP = f"""
SELECT CASE WHEN month_number IS NOT NULL THEN 'month' WHEN quarter_number IS NOT NULL THEN 'quarter'
            WHEN year_number IS NOT NULL THEN 'year' ELSE 'total' END AS grain,
       year_number, quarter_number, month_number, count(*) AS fact_count, sum(quantity)::BIGINT AS total_quantity,
       {total('sales_amount')} AS total_sales, count(DISTINCT date_key) AS sales_days
FROM fact_sales JOIN dim_date USING (date_key)
GROUP BY ROLLUP (year_number, quarter_number, month_number) HAVING count(*) > 0
"""

_WEEKDAY_TOTALS = ", ".join(
    f"{total('sales_amount', f'weekday_number = {number}')} AS {day}"
    for number, day in enumerate(
        ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"),
        1,
    )
)

WEEKLY_CATEGORY_SALES = f"""
SELECT year_number, week_number, customer_category_name, {_WEEKDAY_TOTALS}, {total('sales_amount')} AS week_sales
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key) GROUP BY ALL
"""

SALES_AS_LOADED_AND_CURRENT = f"""
WITH present AS (
    SELECT * FROM dim_customer WHERE is_current QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
), sales AS (
    SELECT sales_amount, c.is_current, c.customer_category_name AS loaded,
           if(p.customer_id IS NULL, c.customer_category_name, p.customer_category_name) AS restated
    FROM fact_sales JOIN dim_customer c USING (customer_key) LEFT JOIN present p ON p.customer_id = c.customer_id
)
SELECT customer_category_name, {total('sales_amount', 'as_loaded')} AS sales_as_loaded,
       {total('sales_amount', 'NOT as_loaded')} AS sales_restated,
       {total('sales_amount', 'as_loaded AND is_current')} AS sales_current_only
FROM (SELECT *, loaded AS customer_category_name, true AS as_loaded FROM sales
      UNION ALL SELECT *, restated, false FROM sales)
GROUP BY ALL
"""

SALESPERSON_QUARTER_RANKING = f"""
WITH totals AS (
    SELECT year_number, quarter_number, salesperson_id, count(*) AS fact_count, {total('sales_amount')} AS total_sales
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_salesperson USING (salesperson_key) GROUP BY ALL
), names AS (
    SELECT salesperson_id, employee_full_name FROM dim_salesperson
    QUALIFY row_number() OVER (PARTITION BY salesperson_id ORDER BY valid_from DESC, salesperson_key DESC) = 1
)
SELECT year_number, quarter_number, salesperson_id, employee_full_name, fact_count, total_sales,
       rank() OVER (q ORDER BY total_sales DESC) AS sales_rank,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER q, 0)::DOUBLE AS sales_share
FROM totals JOIN names USING (salesperson_id) WINDOW q AS (PARTITION BY year_number, quarter_number)
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH totals AS (
    SELECT year_number, customer_category_name, sku_number, {total('sales_amount')} AS total_sales,
           sum(quantity)::BIGINT AS total_quantity
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
    JOIN dim_product USING (product_key) GROUP BY ALL
)
SELECT year_number, customer_category_name,
       row_number() OVER (PARTITION BY year_number, customer_category_name ORDER BY total_sales DESC, sku_number)::INT
           AS sales_rank,
       sku_number, total_sales, total_quantity
FROM totals QUALIFY sales_rank <= 10
"""

PRODUCT_YEAR_OVER_YEAR = f"""
WITH monthly AS (
    SELECT sku_number, year_number, month_number, {total('sales_amount')} AS total_sales
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key) GROUP BY ALL
)
SELECT m.*, p.total_sales AS prior_year_sales,
       CASE WHEN p.total_sales > 0 THEN (m.total_sales - p.total_sales)::DOUBLE / p.total_sales::DOUBLE END AS growth,
       sum(m.total_sales) OVER (PARTITION BY m.sku_number, m.year_number ORDER BY m.month_number) AS year_to_date_sales
FROM monthly m LEFT JOIN monthly p
  ON p.sku_number = m.sku_number AND p.year_number = m.year_number - 1 AND p.month_number = m.month_number
"""

PRODUCT_SALES_CONCENTRATION = f"""
WITH products AS (
    SELECT sku_number, bool_or(is_current) AS is_listed, count(fact_sales_key) AS fact_count,
           {total('sales_amount')} AS total_sales
    FROM dim_product LEFT JOIN fact_sales USING (product_key) GROUP BY ALL
)
SELECT *, row_number() OVER w AS sales_rank, sum(total_sales) OVER w AS running_sales,
       (sum(total_sales) OVER w)::DOUBLE / nullif(sum(total_sales) OVER (), 0)::DOUBLE AS running_share
FROM products WINDOW w AS (ORDER BY total_sales DESC, sku_number)
"""

PRODUCTS_ORDERED_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS orders
    FROM (SELECT DISTINCT order_id, stock_item_id AS item FROM order_lines
          WHERE order_id IS NOT NULL AND item IS NOT NULL)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM items) / (a.orders::DOUBLE * b.orders) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders HAVING count(*) >= 2
"""

CUSTOMER_TRAILING_SALES = f"""
WITH daily AS (
    SELECT customer_id, calendar_date, {total('sales_amount')} AS day_sales
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key) GROUP BY ALL
)
SELECT *, sum(day_sales) OVER (w RANGE INTERVAL 89 DAYS PRECEDING) AS trailing_sales,
       sum(day_sales) OVER w AS lifetime_sales, (calendar_date - lag(calendar_date) OVER w)::INT AS days_since_previous
FROM daily WINDOW w AS (PARTITION BY customer_id ORDER BY calendar_date)
"""

CUSTOMER_COHORT_RETENTION = """
WITH purchases AS (
    SELECT customer_id, calendar_date,
           date_trunc('month', min(calendar_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_customer USING (customer_key)
), active AS (
    SELECT cohort_month, date_diff('month', cohort_month, calendar_date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM purchases GROUP BY ALL
)
SELECT a.*, z.active_customers AS cohort_size, a.active_customers / z.active_customers AS retention
FROM active a JOIN active z ON z.cohort_month = a.cohort_month AND z.months_since = 0
"""

CUSTOMER_ALIAS_GROUPS = """
WITH RECURSIVE names AS (
    SELECT customer_id, trim(customer_name, ' ') AS name FROM dim_customer
    UNION SELECT customer_id, trim(customer_name, ' ') FROM customers
), anchored AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY name) AS b FROM names WHERE name <> ''
), links AS (
    SELECT a, b FROM anchored UNION SELECT b, a FROM anchored
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM names
    UNION SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b
), grouped AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""
