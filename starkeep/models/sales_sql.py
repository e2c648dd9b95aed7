"""Shared DuckDB SQL fragments for the sales star schema.

The `sql` modules next to the jobs use these fragments to build reference queries that favor
simplicity over scalability. Tests compare the job output against them. Nothing here runs on Spark.
"""

END = "TIMESTAMP '9999-12-31 00:00:00'"
SNAPSHOT_TABLES = ("customers", "customer_categories", "people", "stock_items")


def utf16_length_sql(value: str) -> str:
    """Return SQL for the length in UTF-16 code units. Characters outside the Basic Multilingual Plane count twice."""
    return f"(length({value}) + length(regexp_replace({value}, '[\\x{{0}}-\\x{{FFFF}}]', '', 'g')))"


def text(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S')"


def last_name_sql(name: str) -> str:
    return f"CASE WHEN contains({name}, ' ') THEN string_split({name}, ' ')[-1] END"


def total(amount: str, where: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::DECIMAL(38,2)"


def _payload_field_sql(value: str) -> str:
    trimmed = f"rtrim({value}, ' ')"
    return f"concat('|', {utf16_length_sql(trimmed)}, ':', {value})"


def _code_unit_hex_sql(code_unit: str) -> str:
    return f"printf('%02x%02x', ({code_unit}) % 256, ({code_unit}) // 256)"


HASH_PAYLOAD_SQL = f"concat(business_id, {_payload_field_sql('name')}, CASE WHEN dim_id = 1 THEN {_payload_field_sql('category')} END)"

ROW_HASH_SQL = f"""sha256(unhex(array_to_string(list_transform(regexp_extract_all({HASH_PAYLOAD_SQL}, '(?s).'), lambda c:
    CASE WHEN unicode(c) < 65536 THEN {_code_unit_hex_sql('unicode(c)')}
         ELSE {_code_unit_hex_sql('55296 + (unicode(c) - 65536) // 1024')} || {_code_unit_hex_sql('56320 + unicode(c) % 1024')} END), '')))"""

VERSIONS_CTE = """versions AS (
    SELECT 'customer' AS dimension, 1 AS dim_id, customer_key AS surrogate_key, customer_id AS business_id,
           customer_name AS name, customer_category_name AS category, valid_from, valid_to, is_current
    FROM dim_customer
    UNION ALL
    SELECT 'salesperson', 2, salesperson_key, salesperson_id, employee_full_name, NULL, valid_from, valid_to, is_current
    FROM dim_salesperson
    UNION ALL
    SELECT 'product', 3, product_key, sku_number, product_name, NULL, valid_from, valid_to, is_current FROM dim_product
), current_keys AS (
    SELECT dim_id, business_id, max(surrogate_key) AS surrogate_key FROM versions WHERE is_current GROUP BY ALL
)"""

CANDIDATES_CTE = """candidates AS (
    SELECT 'customer' AS dimension, 1 AS dim_id, customer_id AS business_id, snapshot_at, customer_name AS name,
           customer_category_name AS category, customer_category_id AS category_id, 100 AS name_limit
    FROM customers JOIN customer_categories USING (customer_category_id, snapshot_at)
    UNION
    SELECT 'salesperson', 2, person_id, snapshot_at, full_name, NULL, NULL, 50 FROM people WHERE is_salesperson
    UNION
    SELECT 'product', 3, stock_item_id, snapshot_at, stock_item_name, NULL, NULL, 255 FROM stock_items
)"""

LINES_CTE = """lines AS (
    SELECT l.*, o.order_id IS NOT NULL AS has_order, o.customer_id, o.salesperson_person_id, o.order_date,
           o.entered_at AS order_entered_at, strftime(o.order_date, '%Y%m%d')::BIGINT AS date_key,
           try_cast(l.quantity * l.unit_price::DECIMAL(28,2) AS DECIMAL(18,2)) AS amount
    FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN (SELECT DISTINCT * FROM sales_orders) o USING (order_id)
), sound_lines AS (
    SELECT * FROM lines WHERE order_date IS NOT NULL AND amount IS NOT NULL
)"""

# Date dimension columns derived from `day`, with Swedish month and weekday names.
CALENDAR_COLUMNS = """strftime(day, '%Y%m%d')::BIGINT AS date_key, day AS calendar_date,
       year(day)::SMALLINT AS year_number, month(day)::TINYINT AS month_number,
       ['januari', 'februari', 'mars', 'april', 'maj', 'juni', 'juli', 'augusti', 'september', 'oktober', 'november',
        'december'][month(day)] AS month_name,
       isodow(day)::TINYINT AS weekday_number,
       ['måndag', 'tisdag', 'onsdag', 'torsdag', 'fredag', 'lördag', 'söndag'][isodow(day)] AS weekday_name,
       (1 + date_diff('day', date_trunc('week', date_trunc('year', day)), day) // 7)::TINYINT AS week_number,
       day(day)::TINYINT AS day_number, quarter(day)::TINYINT AS quarter_number, 'Q' || quarter(day) AS quarter_name"""

UNLOADED_PREDICATE = "order_line_id NOT IN (SELECT order_line_id FROM fact_sales)"
LATEST_SNAPSHOT_SQL = "(SELECT max(snapshot_at) FROM times)"


def times(*tables: str) -> str:
    """Build the `times` CTE: each snapshot of the given tables with its row number and previous and next timestamps."""
    union_sql = " UNION ".join(
        f"SELECT DISTINCT snapshot_at FROM {table}" for table in tables
    )
    return f"""times AS (
    SELECT snapshot_at, row_number() OVER w AS number, lag(snapshot_at) OVER w AS previous_at,
           coalesce(lead(snapshot_at) OVER w, {END}) AS next_at
    FROM ({union_sql}) WINDOW w AS (ORDER BY snapshot_at)
)"""


def members(*tables: str) -> str:
    """Build the `members` (all snapshots) and `latest_members` (hashed) CTEs. `tables` supply the snapshot times."""
    return f"""{times(*(tables or SNAPSHOT_TABLES))}, {CANDIDATES_CTE}, members AS (
    SELECT * FROM candidates WHERE {utf16_length_sql('name')} <= name_limit AND coalesce({utf16_length_sql('category')}, 0) <= 50
), latest_members AS (
    SELECT *, {ROW_HASH_SQL} AS hash FROM members WHERE snapshot_at = {LATEST_SNAPSHOT_SQL}
)"""


def compared_members_cte(*tables: str) -> str:
    """Build the `compared` CTE, which checks the latest members against the hash ledger and dimension versions."""
    ledger_query = "SELECT 1 FROM hash_ledger h WHERE h.dim_id = m.dim_id AND h.business_key = m.business_id"
    version_query = "SELECT 1 FROM versions v WHERE v.dim_id = m.dim_id AND v.business_id = m.business_id"
    return f"""{VERSIONS_CTE}, {members(*tables)}, compared AS (
    SELECT m.*, EXISTS ({ledger_query}) AS logged, EXISTS ({ledger_query} AND lower(hex(h.row_hash)) <> m.hash) AS differs,
           EXISTS ({version_query}) AS has_version, EXISTS ({version_query} AND v.is_current) AS has_current
    FROM latest_members m
)"""


def dimension_joins_sql(relation: str, condition: str = "true") -> str:
    """Build joins from line `l` to customer `c`, salesperson `s` and product `p`. `{d}` in `condition` is the alias."""
    join_keys = {"c": "customer_id", "s": "salesperson_person_id", "p": "stock_item_id"}
    return "\n".join(
        f"JOIN {relation} {alias} ON {alias}.dim_id = {dim_id} AND {alias}.business_id = l.{column} AND {condition.format(d=alias)}"
        for dim_id, (alias, column) in enumerate(join_keys.items(), 1)
    )
