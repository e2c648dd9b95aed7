"""DuckDB reference queries that the tests use to compute each audit's expected results."""

from starkeep.models.sales_sql import (
    CALENDAR_COLUMNS,
    END,
    ROW_HASH_SQL,
    LATEST_SNAPSHOT_SQL,
    LINES_CTE,
    SNAPSHOT_TABLES,
    UNLOADED_PREDICATE,
    VERSIONS_CTE,
    text,
    times,
    total,
    utf16_length_sql,
)

AUDIT_DUPLICATE_CURRENT = f"""
WITH {VERSIONS_CTE}
SELECT dimension, business_id, 51009 + dim_id AS code, count(*) AS current_versions,
       min(surrogate_key) AS lowest_key, max(surrogate_key) AS highest_key
FROM versions WHERE is_current GROUP BY ALL HAVING count(*) > 1
"""

AUDIT_DUPLICATE_FACTS = f"""
SELECT order_line_id, count(*) AS fact_count, min(fact_sales_key) AS first_key,
       {total('sales_amount', 'place > 1')} AS excess_sales
FROM (SELECT *, row_number() OVER (PARTITION BY order_line_id ORDER BY fact_sales_key) AS place FROM fact_sales)
GROUP BY ALL HAVING count(*) > 1
"""

AUDIT_DUPLICATE_LEDGER = """
SELECT dim_id, business_key, count(*) AS row_count, count(DISTINCT row_hash) AS distinct_hashes
FROM hash_ledger GROUP BY ALL HAVING count(*) > 1
"""

AUDIT_INVALID_INTERVALS = f"""
WITH {VERSIONS_CTE}
SELECT dimension, surrogate_key, business_id, 51019 + dim_id AS code, {text('v.valid_from')} AS valid_from,
       {text('v.valid_to')} AS valid_to, v.valid_from > v.valid_to AS is_reversed,
       is_current AND v.valid_to <> {END} AS current_but_ended
FROM versions v WHERE is_reversed OR current_but_ended
"""

AUDIT_OVERLAPS = f"""
WITH {VERSIONS_CTE}
SELECT dimension, a.surrogate_key AS lower_key, b.surrogate_key AS higher_key, business_id, 51022 + a.dim_id AS code
FROM versions a JOIN versions b USING (dimension, business_id)
WHERE a.surrogate_key < b.surrogate_key AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to
"""

AUDIT_ORPHANS = "\nUNION ALL\n".join(
    f"""SELECT fact_sales_key, '{name}_key' AS key_column, {code} AS code, {name}_key AS key_value, order_line_id
    FROM fact_sales WHERE {name}_key NOT IN (SELECT {name}_key FROM dim_{name})"""
    for code, name in enumerate(("customer", "salesperson", "product", "date"), 51030)
)

_INELIGIBLE_SALESPEOPLE_SQL = f"""
SELECT salesperson_key, salesperson_id, employee_full_name,
       CASE WHEN salesperson_id IN (SELECT person_id FROM people WHERE snapshot_at = {LATEST_SNAPSHOT_SQL})
            THEN 'not_salesperson' ELSE 'missing' END AS reason
FROM dim_salesperson
WHERE is_current
  AND salesperson_id NOT IN (SELECT person_id FROM people WHERE snapshot_at = {LATEST_SNAPSHOT_SQL} AND is_salesperson)
"""

AUDIT_ELIGIBILITY = f"WITH {times('people')} {_INELIGIBLE_SALESPEOPLE_SQL}"

_UNCOVERED_MEMBERS_SQL = f"""
SELECT 'customer' AS dimension, customer_id AS business_id, 51041 AS code, customer_name AS source_name,
       customer_id IN (SELECT customer_id FROM dim_customer) AS has_history
FROM customers
WHERE snapshot_at = {LATEST_SNAPSHOT_SQL} AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE is_current)
UNION
SELECT 'product', stock_item_id, 51042, stock_item_name, stock_item_id IN (SELECT sku_number FROM dim_product)
FROM stock_items
WHERE snapshot_at = {LATEST_SNAPSHOT_SQL} AND stock_item_id NOT IN (SELECT sku_number FROM dim_product WHERE is_current)
"""

AUDIT_COVERAGE = f"WITH {times('customers', 'stock_items')} {_UNCOVERED_MEMBERS_SQL}"

VALIDATION_SUITE = f"""
WITH {times('customers', 'people', 'stock_items')}, findings AS (
    SELECT code FROM ({AUDIT_DUPLICATE_CURRENT})
    UNION ALL SELECT 51013 FROM ({AUDIT_DUPLICATE_FACTS})
    UNION ALL SELECT 51014 FROM ({AUDIT_DUPLICATE_LEDGER})
    UNION ALL SELECT code FROM ({AUDIT_INVALID_INTERVALS})
    UNION ALL SELECT code FROM ({AUDIT_OVERLAPS})
    UNION ALL SELECT code FROM ({AUDIT_ORPHANS})
    UNION ALL SELECT 51040 FROM ({_INELIGIBLE_SALESPEOPLE_SQL})
    UNION ALL SELECT code FROM ({_UNCOVERED_MEMBERS_SQL})
), codes AS (
    SELECT unnest([51001, 51010, 51011, 51012, 51013, 51014, 51020, 51021, 51022, 51023, 51024, 51025,
                   51030, 51031, 51032, 51033, 51040, 51041, 51042]) AS code
)
SELECT c.code, count(f.code) AS violations, count(f.code) = 0 AS passed,
       c.code IS NOT DISTINCT FROM (SELECT min(code) FROM findings) AS first_failure
FROM codes c LEFT JOIN findings f ON f.code = c.code GROUP BY c.code
"""

_COLUMN_LENGTH_LIMITS = (
    ("dim_customer", "customer_key", "customer_name", 100),
    ("dim_customer", "customer_key", "customer_category_name", 50),
    ("dim_salesperson", "salesperson_key", "employee_last_name", 50),
    ("dim_salesperson", "salesperson_key", "employee_full_name", 50),
    ("dim_product", "product_key", "product_name", 255),
    ("dim_date", "date_key", "month_name", 10),
    ("dim_date", "date_key", "weekday_name", 10),
    ("dim_date", "date_key", "quarter_name", 2),
)
_PRIMARY_KEY_BY_TABLE = {table: key for table, key, _, _ in _COLUMN_LENGTH_LIMITS} | {
    "hash_ledger": "ledger_key",
    "fact_sales": "fact_sales_key",
}

WAREHOUSE_VALUE_CHECK = "\nUNION ALL\n".join(
    [
        """SELECT 'fact_sales' AS table_name, fact_sales_key AS row_key, 'sales_amount' AS column_name,
        'amount' AS rule_name FROM fact_sales WHERE sales_amount <> quantity * unit_price::DECIMAL(28,2)""",
        "SELECT 'hash_ledger', ledger_key, 'dim_id', 'domain' FROM hash_ledger WHERE dim_id NOT IN (1, 2, 3)",
        "SELECT 'hash_ledger', ledger_key, 'row_hash', 'max_length' FROM hash_ledger WHERE octet_length(row_hash) > 32",
        *(
            f"SELECT '{table}', {key}, '{column}', 'max_length' FROM {table} WHERE {utf16_length_sql(column)} > {limit}"
            for table, key, column, limit in _COLUMN_LENGTH_LIMITS
        ),
        *(
            f"""SELECT '{table}', row_key, name, 'not_null'
            FROM (UNPIVOT (SELECT {key} AS row_key, COLUMNS(*) IS NULL FROM {table}) ON COLUMNS(* EXCLUDE row_key))
            WHERE value AND name NOT IN ('customer_category_name', 'employee_last_name')"""
            for table, key in _PRIMARY_KEY_BY_TABLE.items()
        ),
    ]
)

LEDGER_DRIFT = f"""
WITH {VERSIONS_CTE}, stored AS (
    SELECT dim_id, business_id, count(*) AS versions, arg_max({ROW_HASH_SQL}, surrogate_key) FILTER (is_current) AS hash
    FROM versions GROUP BY dim_id, business_id
), logged AS (
    SELECT dim_id, business_key AS business_id, count(*) AS ledger_rows, list(DISTINCT lower(hex(row_hash))) AS hashes
    FROM hash_ledger WHERE dim_id IN (1, 2, 3) GROUP BY ALL
)
SELECT ['customer', 'salesperson', 'product'][dim_id] AS dimension, business_id,
       CASE WHEN l.ledger_rows IS NULL THEN 'not_logged' WHEN s.versions IS NULL THEN 'no_version'
            WHEN hash IS NOT NULL AND hashes <> [hash] THEN 'hash_mismatch' END AS problem,
       coalesce(s.versions, 0) AS versions, coalesce(l.ledger_rows, 0) AS ledger_rows
FROM stored s FULL JOIN logged l USING (dim_id, business_id) WHERE problem IS NOT NULL
"""

CALENDAR_CHECK = f"""
WITH days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS day FROM dim_date
), wrong AS (
    SELECT * FROM dim_date EXCEPT SELECT {CALENDAR_COLUMNS} FROM days
)
SELECT day AS calendar_date,
       CASE count(date_key) WHEN 0 THEN 'missing' WHEN 1 THEN 'wrong' ELSE 'repeated' END AS problem
FROM days LEFT JOIN dim_date d ON d.calendar_date = day
GROUP BY day HAVING count(date_key) <> 1 OR day IN (SELECT calendar_date FROM wrong)
"""

TABLE_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in _PRIMARY_KEY_BY_TABLE
)

SOURCE_COLUMN_CHECK = f"""
WITH names(table_name, row_id, snapshot_at, column_name, value, longest, required) AS (
    SELECT 'customers', customer_id, snapshot_at, 'customer_name', customer_name, 100, true FROM customers
    UNION SELECT 'customer_categories', customer_category_id, snapshot_at, 'customer_category_name',
                 customer_category_name, 50, false FROM customer_categories
    UNION SELECT 'people', person_id, snapshot_at, 'full_name', full_name, 50, true FROM people WHERE is_salesperson
    UNION SELECT 'stock_items', stock_item_id, snapshot_at, 'stock_item_name', stock_item_name, 255, true
          FROM stock_items
)
SELECT table_name, row_id, snapshot_at, column_name, 'max_length' AS rule_name, {utf16_length_sql('value')} AS observed_length
FROM names WHERE observed_length > longest
UNION SELECT table_name, row_id, snapshot_at, column_name, 'not_null', NULL FROM names WHERE required AND value IS NULL
UNION SELECT 'sales_orders', order_id, NULL, 'order_date', 'not_null', NULL FROM sales_orders WHERE order_date IS NULL
UNION SELECT 'order_lines', order_line_id, NULL, 'quantity', 'not_null', NULL FROM order_lines WHERE quantity IS NULL
UNION SELECT 'order_lines', order_line_id, NULL, 'unit_price', 'not_null', NULL FROM order_lines
      WHERE unit_price IS NULL
UNION SELECT 'order_lines', order_line_id, NULL, 'amount', 'overflow', NULL FROM order_lines
      WHERE abs(quantity * unit_price::DECIMAL(28,2)) >= 10000000000000000
"""

SOURCE_KEY_CHECK = f"""
WITH {times(*SNAPSHOT_TABLES)}, ids(table_name, column_name, snapshot_at, key_value) AS (
    SELECT 'customers', 'customer_id', snapshot_at, customer_id FROM customers
    UNION ALL SELECT 'customer_categories', 'customer_category_id', snapshot_at, customer_category_id
              FROM customer_categories
    UNION ALL SELECT 'people', 'person_id', snapshot_at, person_id FROM people
    UNION ALL SELECT 'stock_items', 'stock_item_id', snapshot_at, stock_item_id FROM stock_items
    UNION ALL SELECT 'sales_orders', 'order_id', NULL, order_id FROM sales_orders
    UNION ALL SELECT 'order_lines', 'order_line_id', NULL, order_line_id FROM order_lines
), pointers(table_name, row_id, column_name, snapshot_at, key_value, parent, sought_at) AS (
    SELECT 'customers', customer_id, 'customer_category_id', snapshot_at, customer_category_id,
           'customer_categories', snapshot_at FROM customers
    UNION SELECT 'sales_orders', order_id, 'customer_id', NULL, customer_id, 'customers', {LATEST_SNAPSHOT_SQL} FROM sales_orders
    UNION SELECT 'sales_orders', order_id, 'salesperson_person_id', NULL, salesperson_person_id, 'people', {LATEST_SNAPSHOT_SQL}
          FROM sales_orders
    UNION SELECT 'order_lines', order_line_id, 'order_id', NULL, order_id, 'sales_orders', NULL FROM order_lines
    UNION SELECT 'order_lines', order_line_id, 'stock_item_id', NULL, stock_item_id, 'stock_items', {LATEST_SNAPSHOT_SQL}
          FROM order_lines
)
SELECT table_name, column_name, 'repeated' AS problem, snapshot_at, key_value, count(*) AS row_count
FROM ids GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT p.table_name, p.column_name, if(p.key_value IS NULL, 'missing', 'unknown'), p.snapshot_at, p.key_value, count(*)
FROM pointers p ANTI JOIN ids i
  ON i.table_name = p.parent AND i.key_value = p.key_value AND i.snapshot_at IS NOT DISTINCT FROM p.sought_at
GROUP BY ALL
"""

UNLOADED_LINE_REASONS = f"""
WITH {LINES_CTE}, {VERSIONS_CTE}
SELECT order_line_id,
       CASE WHEN NOT has_order THEN 'no_order' WHEN c.dim_id IS NULL THEN 'no_customer'
            WHEN s.dim_id IS NULL THEN 'no_salesperson' WHEN p.dim_id IS NULL THEN 'no_product'
            WHEN order_date IS NULL THEN 'no_date' WHEN amount IS NULL THEN 'bad_amount' ELSE 'ready' END AS reason,
       order_date, amount
FROM lines l
LEFT JOIN current_keys c ON c.dim_id = 1 AND c.business_id = l.customer_id
LEFT JOIN current_keys s ON s.dim_id = 2 AND s.business_id = l.salesperson_person_id
LEFT JOIN current_keys p ON p.dim_id = 3 AND p.business_id = l.stock_item_id
WHERE {UNLOADED_PREDICATE}
"""

FACT_SOURCE_RECONCILIATION = """
SELECT fact_sales_key, f.order_line_id, if(l.order_line_id IS NULL, 'deleted', 'edited') AS problem,
       f.quantity AS fact_quantity, l.quantity AS source_quantity,
       f.unit_price AS fact_unit_price, l.unit_price AS source_unit_price,
       (if(l.order_line_id IS NULL, 0, l.quantity * l.unit_price::DECIMAL(28,2)) - sales_amount)::DECIMAL(38,2)
           AS sales_difference
FROM fact_sales f LEFT JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_line_id = f.order_line_id
WHERE f.quantity IS DISTINCT FROM l.quantity OR f.unit_price IS DISTINCT FROM l.unit_price
"""

MONTHLY_CONTROL_TOTALS = f"""
WITH {LINES_CTE}, source AS (
    SELECT (date_key // 100)::INT AS month_key, count(*) AS n, sum(amount) AS sales FROM sound_lines GROUP BY ALL
), stored AS (
    SELECT coalesce(strftime(calendar_date, '%Y%m')::INT, 0) AS month_key, count(*) AS n, sum(sales_amount) AS sales
    FROM fact_sales LEFT JOIN dim_date USING (date_key) GROUP BY ALL
)
SELECT month_key, coalesce(s.n, 0) AS source_lines, coalesce(s.sales, 0) AS source_sales,
       coalesce(w.n, 0) AS fact_count, coalesce(w.sales, 0) AS warehouse_sales,
       source_sales - warehouse_sales AS sales_gap, source_lines = fact_count AND sales_gap = 0 AS balanced
FROM source s FULL JOIN stored w USING (month_key)
"""
