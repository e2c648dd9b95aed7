"""DuckDB reference queries that the tests use as the expected output of each trial run.

Newly generated surrogate keys are non-deterministic, so the queries omit those columns.
"""

from starkeep.audits.sql import VALIDATION_SUITE
from starkeep.models.sales_sql import (
    CALENDAR_COLUMNS,
    END,
    ROW_HASH_SQL,
    LATEST_SNAPSHOT_SQL,
    LINES_CTE,
    UNLOADED_PREDICATE,
    VERSIONS_CTE,
    dimension_joins_sql,
    compared_members_cte,
    last_name_sql,
    members,
    text,
    total,
    utf16_length_sql,
)

_MISSING_DAYS = """missing_days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date) + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE AS day
    FROM sales_orders
    EXCEPT SELECT calendar_date FROM dim_date
)"""

_REOPENS = "logged AND (differs OR NOT has_current)"

_HISTORY = """history AS (
    SELECT dimension, dim_id, business_id, name, category, min(snapshot_at) AS valid_from, max(next_at) AS valid_to
    FROM (SELECT *, number - row_number() OVER (PARTITION BY dim_id, business_id, name, category ORDER BY number) AS run
          FROM members JOIN times USING (snapshot_at))
    GROUP BY dimension, dim_id, business_id, name, category, run
)"""

_SCHEDULED_FACTS = f"""scheduled AS (
    SELECT l.*, t.snapshot_at,
           c.valid_from AS customer_from, s.valid_from AS salesperson_from, p.valid_from AS product_from
    FROM sound_lines l JOIN times t ON greatest(l.entered_at, l.order_entered_at) <= t.snapshot_at
    {dimension_joins_sql('history', '{d}.valid_from <= t.snapshot_at AND t.snapshot_at < {d}.valid_to')}
    QUALIFY row_number() OVER (PARTITION BY order_line_id ORDER BY t.snapshot_at) = 1
)"""


def _scd2_merge_cte(insert_condition: str, *tables: str) -> str:
    """Build the `merged` CTE: all versions after expiring stale ones and adding those matching `insert_condition`."""
    return f"""{compared_members_cte(*tables)}, closing AS (
    SELECT v.*, is_current AND (m.hash IS NULL OR differs) AS closes
    FROM versions v LEFT JOIN compared m USING (dim_id, business_id)
), merged AS (
    SELECT dimension, dim_id, surrogate_key, business_id, name, category, valid_from,
           if(closes, {LATEST_SNAPSHOT_SQL}, valid_to) AS valid_to, is_current AND NOT closes AS is_current,
           if(closes, 'closed', 'kept') AS row_state
    FROM closing
    UNION ALL
    SELECT dimension, dim_id, NULL, business_id, name, category, snapshot_at, {END}, true, 'opened'
    FROM compared WHERE {insert_condition}
)"""


_BOTH_PHASES = f"NOT has_version OR ({_REOPENS})"
_STATE = f"{text('valid_from')} AS valid_from, {text('valid_to')} AS valid_to, is_current, row_state"

WAREHOUSE_FIRST_LOAD = f"""
WITH {members()}, {LINES_CTE}
SELECT order_line_id, order_date AS calendar_date, c.name AS customer_name, c.category AS customer_category_name,
       s.name AS employee_full_name, {last_name_sql('s.name')} AS employee_last_name, p.name AS product_name,
       quantity, unit_price, amount AS sales_amount
FROM sound_lines l {dimension_joins_sql('latest_members')}
"""

WAREHOUSE_REFRESH = f"""
WITH {_scd2_merge_cte(_BOTH_PHASES)}, {LINES_CTE}, bound AS (
    SELECT * FROM merged WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY dim_id, business_id ORDER BY surrogate_key DESC) = 1
)
SELECT order_line_id, order_date AS calendar_date, amount AS sales_amount,
       c.name AS customer_name, {text('c.valid_from')} AS customer_from,
       s.name AS employee_full_name, {text('s.valid_from')} AS salesperson_from,
       p.name AS product_name, {text('p.valid_from')} AS product_from
FROM sound_lines l {dimension_joins_sql('bound')} WHERE {UNLOADED_PREDICATE}
"""

UPDATE_PHASE = f"""
WITH {_scd2_merge_cte(_REOPENS)}
SELECT dimension, business_id, name AS member_name, category AS category_name, {_STATE} FROM merged
"""

CUSTOMER_SCD2_MERGE = f"""
WITH {_scd2_merge_cte(_BOTH_PHASES, 'customers', 'customer_categories')}
SELECT business_id AS customer_id, name AS customer_name, category AS customer_category_name, {_STATE}
FROM merged WHERE dim_id = 1
"""

SALESPERSON_SCD2_MERGE = f"""
WITH {_scd2_merge_cte(_BOTH_PHASES, 'people')}
SELECT business_id AS salesperson_id,
       if(row_state = 'opened', {last_name_sql('name')},
          (SELECT employee_last_name FROM dim_salesperson WHERE salesperson_key = surrogate_key)) AS employee_last_name,
       name AS employee_full_name, {_STATE}
FROM merged WHERE dim_id = 2
"""

PRODUCT_SCD2_MERGE = f"""
WITH {_scd2_merge_cte(_BOTH_PHASES, 'stock_items')}
SELECT business_id AS sku_number, name AS product_name, {_STATE} FROM merged WHERE dim_id = 3
"""

LEDGER_UPSERT = f"""
WITH {compared_members_cte()}
SELECT h.dim_id, business_key, coalesce(hash, lower(hex(h.row_hash))) AS row_hash,
       if(hash <> lower(hex(h.row_hash)), snapshot_at, logged_at) AS logged_at,
       if(hash <> lower(hex(h.row_hash)), 'updated', 'kept') AS row_state
FROM hash_ledger h LEFT JOIN compared m ON m.dim_id = h.dim_id AND business_id = business_key
UNION ALL
SELECT dim_id::TINYINT, business_id, hash, snapshot_at, 'inserted' FROM compared WHERE NOT logged
"""

POPULATE_PHASE = f"""
WITH {compared_members_cte()}, {LINES_CTE}, {_MISSING_DAYS}, current_ids AS (
    SELECT dim_id, business_id FROM current_keys UNION SELECT dim_id, business_id FROM compared WHERE NOT has_version
)
SELECT 'dim_' || dimension AS table_name, 0::TINYINT AS dim_id, business_id AS natural_id, name AS detail
FROM compared WHERE NOT has_version
UNION ALL SELECT 'hash_ledger', dim_id::TINYINT, business_id, hash FROM compared WHERE NOT logged
UNION ALL SELECT 'dim_date', 0::TINYINT, strftime(day, '%Y%m%d')::BIGINT, day::VARCHAR FROM missing_days
UNION ALL SELECT 'fact_sales', 0::TINYINT, order_line_id, amount::VARCHAR
          FROM sound_lines l {dimension_joins_sql('current_ids')} WHERE {UNLOADED_PREDICATE}
"""

REFRESH_LOAD_METRICS = f"""
WITH {compared_members_cte()}, {LINES_CTE}, {_MISSING_DAYS}, current_ids AS (
    SELECT * FROM compared WHERE logged OR has_current OR NOT has_version
), counts AS (
    SELECT 'dim_' || dimension AS table_name, count(*) FILTER ({_REOPENS}) AS updated,
           count(*) FILTER (NOT logged AND NOT has_version) AS inserted
    FROM (SELECT unnest(['customer', 'salesperson', 'product']) AS dimension) LEFT JOIN compared USING (dimension)
    GROUP BY ALL
)
SELECT 'update' AS phase, table_name, updated AS row_count FROM counts
UNION ALL SELECT 'populate', table_name, inserted FROM counts
UNION ALL SELECT 'populate', 'dim_date', count(*) FROM missing_days
UNION ALL SELECT 'populate', 'fact_sales', count(*) FROM sound_lines l {dimension_joins_sql('current_ids')} WHERE {UNLOADED_PREDICATE}
"""

REFRESH_RERUN_CHECK = f"""
WITH {compared_members_cte()}, {LINES_CTE}, ready AS (
    SELECT *, if(has_version AND NOT has_current AND NOT logged, 2, 1) AS pass FROM compared
), added(table_name, pass) AS (
    SELECT 'dim_' || dimension, 0 FROM versions
    UNION ALL SELECT 'fact_sales', 0 FROM fact_sales
    UNION ALL SELECT 'dim_' || dimension, pass FROM ready WHERE differs OR NOT has_current
    UNION ALL SELECT 'fact_sales', greatest(c.pass, s.pass, p.pass)
              FROM sound_lines l {dimension_joins_sql('ready')} WHERE {UNLOADED_PREDICATE}
), cells AS (
    SELECT *, unnest(['fact_sales', 'dim_customer', 'dim_salesperson', 'dim_product']) AS table_name
    FROM (SELECT unnest([1, 2, 3]) AS pass_number)
)
SELECT pass_number, table_name, count(*) FILTER (pass < pass_number) AS rows_before,
       count(*) FILTER (pass <= pass_number) AS rows_after, rows_before = rows_after AS stable
FROM cells LEFT JOIN added USING (table_name) GROUP BY pass_number, table_name
"""

SCHEDULED_REFRESHES = f"""
WITH {members()}, {LINES_CTE}, {_HISTORY}, {_SCHEDULED_FACTS}
SELECT order_line_id, {text('snapshot_at')} AS loaded_at, date_key, amount AS sales_amount,
       {text('customer_from')} AS customer_from, {text('salesperson_from')} AS salesperson_from,
       {text('product_from')} AS product_from
FROM scheduled
"""

REFRESH_RESTART = f"""
WITH {members()}, {LINES_CTE}, {_HISTORY}, {_SCHEDULED_FACTS}
SELECT t.snapshot_at, (SELECT count(*) FROM history WHERE valid_from = t.snapshot_at) AS opened,
       (SELECT count(*) FROM history WHERE valid_to = t.snapshot_at) AS closed,
       count(amount) AS facts_added, {total('amount')} AS sales_added
FROM times t LEFT JOIN scheduled s ON s.snapshot_at = t.snapshot_at GROUP BY t.snapshot_at
"""

HISTORY_BACKFILL = f"""
WITH {members()}, {_HISTORY}
SELECT dimension, business_id, {text('h.valid_from')} AS valid_from, {text('h.valid_to')} AS valid_to,
       h.valid_to = {END} AS is_current, name AS member_name, category AS category_name
FROM history h
"""

WAREHOUSE_SETUP = """
WITH stored(table_name, size) AS (
    SELECT 'dim_customer', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_salesperson', count(*) FROM dim_salesperson
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'hash_ledger', count(*) FROM hash_ledger
    UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
)
SELECT 'absent' AS scenario, table_name, 'created' AS outcome, true AS present, 0::BIGINT AS row_count FROM stored
UNION ALL SELECT 'partial', table_name, 'refused', table_name <> 'hash_ledger',
                 if(table_name <> 'hash_ledger', size, NULL) FROM stored
UNION ALL SELECT 'complete', table_name, 'kept', true, size FROM stored
"""

_REJECTED = {
    "customers": f"customer_name IS NULL OR {utf16_length_sql('customer_name')} > 100",
    "customer_categories": f"{utf16_length_sql('customer_category_name')} > 50",
    "people": f"is_salesperson AND (full_name IS NULL OR {utf16_length_sql('full_name')} > 50)",
    "stock_items": f"stock_item_name IS NULL OR {utf16_length_sql('stock_item_name')} > 255",
    "sales_orders": "order_date IS NULL",
    "order_lines": "try_cast(quantity * unit_price::DECIMAL(28,2) AS DECIMAL(18,2)) IS NULL",
}

SOURCE_STAGING = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
    (SELECT count(*) FROM {table}) - count(*) AS repeats, count(*) FILTER ({reject_condition}) AS rejected,
    count(*) - count(*) FILTER ({reject_condition}) AS staged FROM (SELECT DISTINCT * FROM {table})"""
    for table, reject_condition in _REJECTED.items()
)

SURROGATE_KEY_ASSIGNMENT = f"""
SELECT order_line_id,
       (SELECT coalesce(max(fact_sales_key), 0) FROM fact_sales) + row_number() OVER (ORDER BY order_line_id)
           AS fact_sales_key
FROM (SELECT DISTINCT order_line_id FROM order_lines WHERE {UNLOADED_PREDICATE})
"""

CALENDAR_EXTEND = f"""
WITH {_MISSING_DAYS}
SELECT {CALENDAR_COLUMNS} FROM missing_days
"""

FACT_INCREMENTAL_LOAD = f"""
WITH {VERSIONS_CTE}, {LINES_CTE}
SELECT order_line_id, c.surrogate_key AS customer_key, s.surrogate_key AS salesperson_key,
       p.surrogate_key AS product_key, date_key, quantity, unit_price, amount AS sales_amount
FROM sound_lines l {dimension_joins_sql('current_keys')} WHERE {UNLOADED_PREDICATE}
"""

_REPAIRED_TIMELINES = f"""{VERSIONS_CTE}, upright AS (
    SELECT *, least(valid_from, valid_to) AS new_from, greatest(valid_from, valid_to) AS own_end FROM versions
), mended AS (
    SELECT *, lead(new_from) OVER (PARTITION BY dim_id, business_id ORDER BY new_from, own_end, surrogate_key) AS next,
           CASE WHEN next < own_end THEN next WHEN next IS NULL AND is_current THEN {END} ELSE own_end END AS new_to,
           next IS NULL AND is_current AS new_flag
    FROM upright
)"""

DIMENSION_TIMELINE_REPAIR = f"""
WITH {_REPAIRED_TIMELINES}
SELECT dimension, surrogate_key, business_id, {text('new_from')} AS valid_from, {text('new_to')} AS valid_to,
       new_flag AS is_current, new_from <> m.valid_from OR new_to <> m.valid_to OR new_flag <> m.is_current AS repaired
FROM mended m
"""

FACT_TABLE_REPAIR = """
SELECT f.* FROM fact_sales f JOIN dim_customer USING (customer_key) JOIN dim_salesperson USING (salesperson_key)
JOIN dim_product USING (product_key) JOIN dim_date USING (date_key)
QUALIFY fact_sales_key = min(fact_sales_key) OVER (PARTITION BY order_line_id)
"""

LEDGER_REBUILD = f"""
WITH {VERSIONS_CTE}
SELECT dim_id::TINYINT AS dim_id, business_id AS business_key, {ROW_HASH_SQL} AS row_hash, valid_from AS logged_at
FROM versions LEFT JOIN (SELECT dim_id, surrogate_key, true AS is_bound FROM current_keys) USING (dim_id, surrogate_key)
QUALIFY row_number() OVER (
    PARTITION BY dim_id, business_id ORDER BY is_bound, valid_from DESC, valid_to DESC, surrogate_key DESC) = 1
"""

SALES_SUMMARY_UPSERT = f"""
WITH {VERSIONS_CTE}, {LINES_CTE}, sales AS (
    SELECT calendar_date, sku_number, quantity, sales_amount, false AS is_new
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    UNION ALL
    SELECT order_date, stock_item_id, quantity, amount, true
    FROM sound_lines l {dimension_joins_sql('current_keys')} WHERE {UNLOADED_PREDICATE}
)
SELECT strftime(calendar_date, '%Y%m')::INT AS month_key, sku_number, count(*) AS fact_count,
       sum(quantity)::BIGINT AS total_quantity, {total('sales_amount')} AS total_sales,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS row_state
FROM sales GROUP BY month_key, sku_number
"""

CONFIGURED_STAR_LOAD = """
SELECT l_orderkey, l_partkey, l_suppkey, o_orderdate::DATE AS calendar_date, c_name, n_name, s_name, p_name,
       count(*) AS line_count, sum(l_quantity) AS total_quantity
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey JOIN supplier ON s_suppkey = l_suppkey JOIN part ON p_partkey = l_partkey
WHERE o_orderdate IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_LINE_MATCH = f"""
WITH {LINES_CTE}
SELECT order_line_id, order_id, customer_id, salesperson_person_id, order_date, stock_item_id, quantity, unit_price,
       greatest(entered_at, order_entered_at) AS complete_at, entered_at < order_entered_at AS line_first
FROM lines WHERE has_order
"""

STREAM_SNAPSHOT_HISTORY = f"""
WITH {members('stock_items')}, {_HISTORY}
SELECT business_id AS sku_number, {text('h.valid_from')} AS valid_from, {text('h.valid_to')} AS valid_to,
       h.valid_to = {END} AS is_current, name AS product_name
FROM history h WHERE dim_id = 3
"""

STREAM_DAILY_PRODUCT_SALES = f"""
WITH {LINES_CTE}
SELECT order_date, stock_item_id, count(*) AS line_count, sum(quantity)::BIGINT AS total_quantity,
       {total('amount')} AS total_sales, count(*) FILTER (entered_at::DATE > order_date) AS late_lines
FROM sound_lines WHERE stock_item_id IS NOT NULL GROUP BY ALL
"""

FACT_RESTATEMENT = """
WITH today AS (
    SELECT DISTINCT order_line_id, quantity AS count, unit_price AS price,
           try_cast(quantity * unit_price::DECIMAL(28,2) AS DECIMAL(18,2)) AS amount
    FROM order_lines
)
SELECT f.* REPLACE (if(amount IS NULL, f.quantity, count) AS quantity,
                    if(amount IS NULL, f.unit_price, price) AS unit_price,
                    coalesce(amount, f.sales_amount) AS sales_amount),
       CASE WHEN amount IS NULL THEN 'held'
            WHEN count = f.quantity AND price = f.unit_price AND amount = f.sales_amount THEN 'kept'
            ELSE 'corrected' END AS row_state
FROM fact_sales f JOIN today USING (order_line_id)
"""

FACT_MONTH_LAYOUT = f"""
WITH placed AS (
    SELECT *, date_key BETWEEN 10101 AND 99991231
              AND try_strptime(lpad(date_key::VARCHAR, 8, '0'), '%Y%m%d') IS NOT NULL AS is_real,
           date_key BETWEEN 20221115 AND 20230214 AND date_key IN (SELECT date_key FROM dim_date)
           AND customer_key IN (SELECT customer_key FROM dim_customer)
           AND salesperson_key IN (SELECT salesperson_key FROM dim_salesperson)
           AND product_key IN (SELECT product_key FROM dim_product) AS in_range
    FROM fact_sales
)
SELECT if(is_real, date_key // 100, 0)::INT AS month_key, count(*) AS fact_count,
       {total('sales_amount')} AS total_sales, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       count(*) FILTER (in_range) AS range_facts, {total('sales_amount', 'in_range')} AS range_sales
FROM placed GROUP BY 1
"""

DIMENSION_HISTORY_COMPACTION = f"""
WITH {VERSIONS_CTE}, described AS (
    SELECT v.*, [name, category, employee_last_name] AS texts
    FROM versions v LEFT JOIN dim_salesperson ON dim_id = 2 AND salesperson_key = surrogate_key
), linked AS (
    SELECT *, NOT lag(is_current) OVER w AND lag(valid_to) OVER w = valid_from AND valid_from <= valid_to
              AND lag(valid_from <= valid_to) OVER w AND lag(texts) OVER w IS NOT DISTINCT FROM texts AS continues,
           row_number() OVER w AS place
    FROM described WINDOW w AS (PARTITION BY dim_id, business_id ORDER BY valid_from, valid_to, surrogate_key)
), chained AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY dim_id, business_id ORDER BY place) AS chain
    FROM linked
), bindings AS (
    SELECT unnest([1, 2, 3]) AS dim_id, unnest([customer_key, salesperson_key, product_key]) AS surrogate_key,
           sales_amount
    FROM fact_sales
)
SELECT dimension, arg_max(surrogate_key, place) AS surrogate_key, business_id, {text('min(valid_from)')} AS valid_from,
       {text('arg_max(valid_to, place)')} AS valid_to, arg_max(is_current, place) AS is_current,
       count(DISTINCT place) AS merged_versions, count(sales_amount) AS fact_count,
       {total('sales_amount')} AS total_sales
FROM chained LEFT JOIN bindings USING (dim_id, surrogate_key) GROUP BY dimension, business_id, chain
"""


def _classified_lines_sql(versions: str, *columns: str) -> str:
    """Build a query for each unloaded line's first rejection reason, if any, given the current `versions`."""
    return f"""SELECT {', '.join(['order_line_id', *columns])},
           CASE WHEN NOT has_order THEN 'no_order' WHEN c.dim_id IS NULL THEN 'no_customer'
                WHEN s.dim_id IS NULL THEN 'no_salesperson' WHEN p.dim_id IS NULL THEN 'no_product'
                WHEN order_date IS NULL THEN 'no_date' WHEN amount IS NULL THEN 'bad_amount' END AS reason
    FROM lines l {dimension_joins_sql(versions).replace('JOIN', 'LEFT JOIN')} WHERE {UNLOADED_PREDICATE}"""


WAITING_LINE_RETRY = f"""
WITH {_scd2_merge_cte(_BOTH_PHASES)}, {LINES_CTE}, bound AS (
    SELECT * FROM merged WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY dim_id, business_id ORDER BY surrogate_key DESC) = 1
), streamed AS (
    {_classified_lines_sql('current_keys')}
), retried AS (
    {_classified_lines_sql('bound', 'date_key', 'amount', '[c.valid_from, s.valid_from, p.valid_from] AS starts')}
)
SELECT order_line_id, streamed.reason AS reason_before, retried.reason AS reason_after, f.date_key,
       f.amount AS sales_amount, {text('f.starts[1]')} AS customer_from, {text('f.starts[2]')} AS salesperson_from,
       {text('f.starts[3]')} AS product_from
FROM streamed JOIN retried USING (order_line_id) LEFT JOIN (FROM retried WHERE reason IS NULL) f USING (order_line_id)
WHERE streamed.reason IS NOT NULL
"""


def _parity_sql(table: str, stored_sql: str, rebuilt_sql: str, columns: str) -> str:
    """Build a query that diffs two relations, each consisting of a natural key followed by `columns`."""
    column_names = columns.split()

    def deduplicate_with_count(query: str) -> str:
        aliased_sql = f"({query}) t(natural_id, {', '.join(column_names)})"
        return f"(SELECT DISTINCT ON (natural_id) *, count(*) OVER (PARTITION BY natural_id) AS n FROM {aliased_sql})"

    diff_exprs = ", ".join(
        f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
        for name in sorted(column_names)
    )
    return f"""SELECT '{table}' AS table_name, natural_id,
       CASE WHEN b.n IS NULL THEN 'only_stored' WHEN a.n IS NULL THEN 'only_rebuilt' WHEN a.n > 1 THEN 'repeated'
            WHEN concat_ws(',', {diff_exprs}) <> '' THEN 'changed' END AS difference,
       coalesce(a.n, 0) AS stored_rows, coalesce(b.n, 0) AS rebuilt_rows,
       if(difference = 'changed', concat_ws(',', {diff_exprs}), NULL) AS changed_columns
FROM {deduplicate_with_count(stored_sql)} a FULL JOIN {deduplicate_with_count(rebuilt_sql)} b USING (natural_id) WHERE difference IS NOT NULL"""


def _member_parity_sql(
    dim_id: int, dim_name: str, rebuilt_exprs: str, columns: str
) -> str:
    stored_sql = f"SELECT * EXCLUDE ({dim_name}_key, valid_from, valid_to, is_current) FROM dim_{dim_name} WHERE is_current"
    return _parity_sql(
        f"dim_{dim_name}",
        stored_sql,
        f"SELECT {rebuilt_exprs} FROM latest_members WHERE dim_id = {dim_id}",
        columns,
    )


WAREHOUSE_PARITY_CHECK = f"WITH {members()}, {LINES_CTE}\n" + "\nUNION ALL\n".join(
    [
        _member_parity_sql(
            1,
            "customer",
            "business_id, name, category",
            "customer_name customer_category_name",
        ),
        _member_parity_sql(
            2,
            "salesperson",
            f"business_id, {last_name_sql('name')}, name",
            "employee_last_name employee_full_name",
        ),
        _member_parity_sql(3, "product", "business_id, name", "product_name"),
        _parity_sql(
            "dim_date",
            "FROM dim_date",
            f"""SELECT {CALENDAR_COLUMNS} FROM (
                SELECT unnest(generate_series(min(order_date), max(order_date) + INTERVAL 1 YEAR, INTERVAL 1 DAY))::DATE
                FROM sales_orders) days(day)""",
            "calendar_date year_number month_number month_name weekday_number weekday_name week_number day_number "
            "quarter_number quarter_name",
        ),
        _parity_sql(
            "fact_sales",
            """SELECT order_line_id, date_key, quantity, unit_price, sales_amount,
                      customer_id, salesperson_id, sku_number
               FROM fact_sales LEFT JOIN dim_customer USING (customer_key)
               LEFT JOIN dim_salesperson USING (salesperson_key) LEFT JOIN dim_product USING (product_key)""",
            f"""SELECT order_line_id, date_key, quantity, unit_price, amount,
                       customer_id, salesperson_person_id, stock_item_id
                FROM sound_lines l {dimension_joins_sql('latest_members')}""",
            "date_key quantity unit_price sales_amount customer_id salesperson_id sku_number",
        ),
    ]
)


def _with_warehouse_state(
    cte_prefix: str, query: str, versions: str, **tables: str
) -> str:
    """Wrap `query` in CTEs that shadow the warehouse tables with the given dimension versions and tables."""
    columns_by_dim = {
        "customer": "business_id AS customer_id, name AS customer_name, category AS customer_category_name",
        "salesperson": "business_id AS salesperson_id, name AS employee_full_name",
        "product": "business_id AS sku_number, name AS product_name",
    }
    materialized_ctes = [
        f"{cte_prefix}_{name} AS MATERIALIZED ({sql})"
        for name, sql in {"versions": versions, **tables}.items()
    ]
    override_ctes = [f"{name} AS (FROM {cte_prefix}_{name})" for name in tables] + [
        f"""dim_{name} AS (SELECT surrogate_key AS {name}_key, {dim_columns}, valid_from, valid_to, is_current
                           FROM {cte_prefix}_versions WHERE dimension = '{name}')"""
        for name, dim_columns in columns_by_dim.items()
    ]
    return f"WITH {', '.join(materialized_ctes)} FROM (WITH {', '.join(override_ctes)} FROM ({query}))"


def _stage_audit_sql(stage: str) -> str:
    return f"""SELECT '{stage}' AS stage, code, violations, passed,
       (WITH {VERSIONS_CTE} SELECT count(*) FROM versions) AS versions, (SELECT count(*) FROM hash_ledger) AS ledger_rows,
       (SELECT count(*) FROM fact_sales) AS facts, (SELECT {total('sales_amount')} FROM fact_sales) AS total_sales
FROM ({VALIDATION_SUITE})"""


_KEYED = f"""{_scd2_merge_cte(_BOTH_PHASES)}, keyed AS MATERIALIZED (
    SELECT * REPLACE (coalesce(surrogate_key, coalesce(max(surrogate_key) OVER (), 0)::HUGEINT
                                              + rank() OVER (ORDER BY business_id)) AS surrogate_key)
    FROM merged
)"""

_REFRESHED = _with_warehouse_state(
    "refreshed",
    _stage_audit_sql("refreshed"),
    versions=f"WITH {_KEYED} FROM keyed",
    hash_ledger=LEDGER_UPSERT,
    dim_date=f"FROM dim_date UNION ALL FROM ({CALENDAR_EXTEND})",
    fact_sales=f"""WITH {_KEYED}, {LINES_CTE} FROM fact_sales UNION ALL
        SELECT 0, max(c.surrogate_key), max(s.surrogate_key), max(p.surrogate_key), date_key, order_line_id,
               quantity, unit_price, amount
        FROM sound_lines l {dimension_joins_sql('keyed', '{d}.is_current')} WHERE {UNLOADED_PREDICATE} GROUP BY ALL""",
)

_REPAIRED = _with_warehouse_state(
    "repaired",
    f"{_stage_audit_sql('repaired')} UNION ALL FROM ({_REFRESHED})",
    versions=f"""WITH {_REPAIRED_TIMELINES}
        SELECT * REPLACE (new_from AS valid_from, new_to AS valid_to, new_flag AS is_current) FROM mended""",
    hash_ledger=f"""WITH {_REPAIRED_TIMELINES}
        SELECT dim_id, business_id AS business_key, unhex({ROW_HASH_SQL}) AS row_hash, new_from AS logged_at
        FROM mended WHERE next IS NULL""",
    fact_sales=FACT_TABLE_REPAIR,
)

WAREHOUSE_RECOVERY = f"{_stage_audit_sql('before')} UNION ALL FROM ({_REPAIRED})"

FACT_REBINDING = f"""
WITH {VERSIONS_CTE}, bindings AS (
    SELECT fact_sales_key, calendar_date, unnest([1, 2, 3]) AS dim_id,
           unnest([customer_key, salesperson_key, product_key]) AS surrogate_key
    FROM fact_sales JOIN dim_date USING (date_key)
), in_force AS (
    SELECT fact_sales_key, max(v.surrogate_key) FILTER (v.dim_id = 1) AS customer,
           max(v.surrogate_key) FILTER (v.dim_id = 2) AS salesperson,
           max(v.surrogate_key) FILTER (v.dim_id = 3) AS product
    FROM bindings JOIN versions s USING (dim_id, surrogate_key)
    JOIN versions v ON v.dim_id = s.dim_id AND v.business_id = s.business_id
    WHERE v.valid_from <= calendar_date AND calendar_date < v.valid_to GROUP BY ALL
)
SELECT f.* REPLACE (coalesce(customer, f.customer_key) AS customer_key,
                    coalesce(salesperson, f.salesperson_key) AS salesperson_key,
                    coalesce(product, f.product_key) AS product_key),
       (customer <> f.customer_key OR salesperson <> f.salesperson_key OR product <> f.product_key) IS TRUE AS moved
FROM fact_sales f LEFT JOIN in_force USING (fact_sales_key)
"""
