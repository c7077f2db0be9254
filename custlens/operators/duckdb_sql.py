"""DuckDB statements that state, independently of Spark, what each job returns.

They run over the three raw exports registered as views ``crm_customers``, ``billing_orders`` and
``support_tickets`` and spell out every rule (missing tokens, Unicode trimming, plain-decimal
numbers, the four date forms, title case, keep-first deduplication) in plain SQL. The test suite
compares each job with its statement on the test tables.
"""

from __future__ import annotations

from custlens.operators.categories import CATEGORY_FIELDS

# Texts that mean "no value" (exact match, case matters).
_MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A')"
# Unicode White_Space, RE2 syntax.
_WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _nm(x: str) -> str:
    return f"(CASE WHEN {x} IN {_MISSING} THEN NULL ELSE {x} END)"


def _is_missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN {_MISSING})"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _num_text(x: str) -> str:
    t = _trim(_nm(x))
    return rf"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\.[0-9]+)?') THEN {t} END)"


def _dec(x: str, t: str) -> str:
    return f"TRY_CAST({_num_text(x)} AS {t})"


def _dbl(x: str) -> str:
    return f"TRY_CAST({_num_text(x)} AS DOUBLE)"


def _date(x: str) -> str:
    v = _nm(x)
    return (
        f"(CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({v}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({v}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({v}, '%m/%d/%Y') END)"
    )


def _title(x: str) -> str:
    v = _nm(x)
    return (
        rf"array_to_string(list_transform(regexp_extract_all({v}, '\p{{L}}+|\P{{L}}+'), "
        rf"lambda r: CASE WHEN regexp_matches(r, '^\p{{L}}') "
        r"THEN (CASE WHEN r[1] = 'ß' THEN r[1] ELSE upper(r[1]) END) || lower(r[2:]) ELSE r END), '')"
    )


_AMOUNT = _dec("order_amount", "DECIMAL(18,6)")
_PCT = f"coalesce({_dec('discount_pct', 'DECIMAL(10,4)')}, 0)"

_TYPED_ORDERS = f"""typed_orders AS (
  SELECT source_row, {_nm('order_id')} AS order_id, {_trim(_nm('customer_id'))} AS customer_id,
         {_date('order_date')} AS order_date, {_AMOUNT} AS order_amount, {_nm('currency')} AS currency,
         {_nm('product_category')} AS product_category, {_dbl('quantity')} AS quantity, {_PCT} AS discount_pct,
         {_nm('sales_channel')} AS sales_channel, {_nm('payment_status')} AS payment_status,
         {_nm('delivery_status')} AS delivery_status, {_nm('sales_rep')} AS sales_rep,
         {_nm('source_system')} AS source_system,
         {_AMOUNT} * (100 - {_PCT}) * 0.01 AS net_revenue
  FROM billing_orders)"""

_DEDUP_ORDERS = """dedup_orders AS (
  SELECT * FROM typed_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1)"""

_CLEAN_CUSTOMERS = f"""clean_customers AS (
  SELECT source_row, {_nm('customer_id')} AS customer_id, {_title('customer_name')} AS customer_name,
         {_date('signup_date')} AS signup_date, {_nm('region')} AS region, {_nm('segment')} AS segment,
         {_nm('industry')} AS industry, {_nm('account_owner')} AS account_owner,
         {_nm('contract_tier')} AS contract_tier, {_nm('employee_count')} AS employee_count,
         {_nm('country')} AS country, {_nm('active_flag')} AS active_flag
  FROM crm_customers)"""

_CLEAN_TICKETS = f"""clean_tickets AS (
  SELECT source_row, {_nm('ticket_id')} AS ticket_id, {_nm('customer_id')} AS customer_id,
         {_date('created_date')} AS created_date, {_date('resolved_date')} AS resolved_date,
         {_nm('severity')} AS severity, {_nm('status')} AS status, {_nm('ticket_type')} AS ticket_type,
         {_nm('product_area')} AS product_area, {_nm('assigned_team')} AS assigned_team,
         {_dbl('satisfaction_score')} AS satisfaction_score, {_nm('reopened_flag')} AS reopened_flag,
         {_nm('sla_hours')} AS sla_hours,
         CAST(floor(date_diff('microsecond', {_date('created_date')}, {_date('resolved_date')}) / 86400000000.0)
              AS BIGINT) AS resolution_days
  FROM support_tickets)"""

_ORDER_SUMMARY = """order_summary AS (
  SELECT customer_id, count(order_id) AS order_count, sum(net_revenue) AS revenue_sum,
         count(net_revenue) AS revenue_n, max(order_date) AS last_order_date
  FROM dedup_orders WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

_TICKET_SUMMARY = """ticket_summary AS (
  SELECT customer_id, count(ticket_id) AS ticket_count, avg(resolution_days) AS avg_resolution_days,
         avg(satisfaction_score) AS avg_satisfaction_score
  FROM clean_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

_INACTIVE = (f"coalesce(lower({_trim('c.active_flag')}) IN ('false', '0', 'n', 'no'), false)")

_PROFILES = f"""profiles AS (
  SELECT c.source_row, c.customer_id, c.customer_name, c.signup_date, c.region, c.segment, c.industry,
         c.account_owner, c.contract_tier, c.employee_count, c.country, c.active_flag,
         CAST(coalesce(o.order_count, 0) AS BIGINT) AS order_count,
         coalesce(CAST(o.revenue_sum AS DOUBLE), 0) AS total_net_revenue,
         coalesce(CAST(o.revenue_sum AS DOUBLE) / nullif(o.revenue_n, 0), 0) AS average_order_value,
         o.last_order_date,
         CAST(coalesce(t.ticket_count, 0) AS BIGINT) AS ticket_count,
         t.avg_resolution_days, t.avg_satisfaction_score,
         CASE WHEN coalesce(CAST(o.revenue_sum AS DOUBLE), 0) >= 10000 THEN 'High'
              WHEN coalesce(CAST(o.revenue_sum AS DOUBLE), 0) >= 1000 THEN 'Medium' ELSE 'Low' END AS value_tier,
         (coalesce(t.avg_satisfaction_score < 3, false) OR coalesce(t.avg_resolution_days > 7, false)
          OR {_INACTIVE}) AS risk_flag
  FROM clean_customers c
  LEFT JOIN order_summary o ON c.customer_id = o.customer_id
  LEFT JOIN ticket_summary t ON c.customer_id = t.customer_id)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_PROFILE_CTES = (_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS, _CLEAN_TICKETS, _ORDER_SUMMARY, _TICKET_SUMMARY,
                 _PROFILES)

CLEAN_ORDERS = _with(_TYPED_ORDERS, _DEDUP_ORDERS) + """SELECT source_row, order_id, customer_id, order_date,
  CAST(order_amount AS DOUBLE) AS order_amount, currency, product_category, quantity,
  CAST(discount_pct AS DOUBLE) AS discount_pct, sales_channel, payment_status, delivery_status, sales_rep,
  source_system, CAST(net_revenue AS DOUBLE) AS net_revenue FROM dedup_orders"""

CLEAN_CUSTOMERS = _with(_CLEAN_CUSTOMERS) + "SELECT * FROM clean_customers"

CLEAN_TICKETS = _with(_CLEAN_TICKETS) + "SELECT * FROM clean_tickets"

COERCE_ORDER_NUMERICS = _with(_TYPED_ORDERS) + """SELECT source_row, CAST(order_amount AS DOUBLE) AS order_amount,
  CAST(discount_pct AS DOUBLE) AS discount_pct, quantity FROM typed_orders"""

PARSE_SOURCE_DATES = f"""SELECT 'crm_customers' AS dataset, 'signup_date' AS field, source_row, {_date('signup_date')} AS parsed
FROM crm_customers
UNION ALL SELECT 'billing_orders', 'order_date', source_row, {_date('order_date')} FROM billing_orders
UNION ALL SELECT 'support_tickets', 'created_date', source_row, {_date('created_date')} FROM support_tickets
UNION ALL SELECT 'support_tickets', 'resolved_date', source_row, {_date('resolved_date')} FROM support_tickets"""

TITLE_CASE_NAMES = f"SELECT source_row, {_title('customer_name')} AS customer_name FROM crm_customers"

TRIM_ORDER_CUSTOMER_KEY = f"SELECT source_row, {_trim(_nm('customer_id'))} AS customer_id FROM billing_orders"

ORDER_NET_REVENUE = _with(_TYPED_ORDERS) + "SELECT source_row, CAST(net_revenue AS DOUBLE) AS net_revenue FROM typed_orders"

TICKET_RESOLUTION_DAYS = _with(_CLEAN_TICKETS) + "SELECT source_row, resolution_days FROM clean_tickets"

DEDUPE_ORDERS_KEEP_FIRST = f"""SELECT {_nm('order_id')} AS order_id, min(source_row) AS source_row
FROM billing_orders GROUP BY 1"""

ORDER_SUMMARY = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _ORDER_SUMMARY) + """SELECT customer_id,
  CAST(order_count AS BIGINT) AS order_count, coalesce(CAST(revenue_sum AS DOUBLE), 0) AS total_net_revenue,
  CAST(revenue_sum AS DOUBLE) / nullif(revenue_n, 0) AS average_order_value, last_order_date FROM order_summary"""

TICKET_SUMMARY = _with(_CLEAN_TICKETS, _TICKET_SUMMARY) + """SELECT customer_id,
  CAST(ticket_count AS BIGINT) AS ticket_count, avg_resolution_days, avg_satisfaction_score FROM ticket_summary"""

CUSTOMER_PROFILES = _with(*_PROFILE_CTES) + "SELECT * FROM profiles"

DATA_QUALITY_REPORT = f"""SELECT 'orders' AS dataset, 'total_rows' AS "check", count(*) AS "count" FROM billing_orders
UNION ALL SELECT 'orders', 'duplicate_order_id', count(*) - count(DISTINCT {{'k': {_nm('order_id')}}}) FROM billing_orders
UNION ALL SELECT 'orders', 'missing_customer_id', count(*) FILTER (WHERE {_is_missing('customer_id')}) FROM billing_orders
UNION ALL SELECT 'orders', 'invalid_order_amounts',
  count(*) FILTER (WHERE {_dbl('order_amount')} IS NULL OR {_dbl('order_amount')} < 0) FROM billing_orders
UNION ALL SELECT 'customers', 'total_rows', count(*) FROM crm_customers
UNION ALL SELECT 'customers', 'duplicate_customer_id', count(*) - count(DISTINCT {{'k': {_nm('customer_id')}}})
  FROM crm_customers
UNION ALL SELECT 'customers', 'missing_customer_id', count(*) FILTER (WHERE {_is_missing('customer_id')})
  FROM crm_customers
UNION ALL SELECT 'tickets', 'total_rows', count(*) FROM support_tickets
UNION ALL SELECT 'tickets', 'missing_resolved_date', count(*) FILTER (WHERE {_is_missing('resolved_date')})
  FROM support_tickets
UNION ALL SELECT 'tickets', 'invalid_satisfaction_score', count(*) FILTER (WHERE {_dbl('satisfaction_score')} IS NULL)
  FROM support_tickets"""

_KPI_SELECT = """SELECT 'customers' AS metric, CAST(count(DISTINCT customer_id) AS DOUBLE) AS value FROM {src}
UNION ALL SELECT 'total_net_revenue', {r}coalesce(sum(total_net_revenue), 0){r2} FROM {src}
UNION ALL SELECT 'average_order_value', {r}avg(average_order_value){r2} FROM {src}
UNION ALL SELECT 'average_satisfaction_score', {r}avg(avg_satisfaction_score){r2} FROM {src}"""

KPI_SUMMARY = _with(*_PROFILE_CTES) + _KPI_SELECT.format(src="profiles", r="", r2="")

REGION_REVENUE = _with(*_PROFILE_CTES) + """SELECT region, sum(total_net_revenue) AS total_net_revenue,
  count(*) AS customers FROM profiles WHERE region IS NOT NULL GROUP BY region"""

CATEGORY_REVENUE = _with(_TYPED_ORDERS, _DEDUP_ORDERS) + """SELECT product_category,
  coalesce(CAST(sum(net_revenue) AS DOUBLE), 0) AS total_net_revenue, count(order_id) AS orders
FROM dedup_orders WHERE product_category IS NOT NULL GROUP BY product_category"""

DASHBOARD_OUTPUTS = _with(*_PROFILE_CTES) + """SELECT 'kpi_summary' AS output, 'customers' AS name,
  CAST(count(DISTINCT customer_id) AS DOUBLE) AS value, CAST(NULL AS BIGINT) AS "count" FROM profiles
UNION ALL SELECT 'kpi_summary', 'total_net_revenue', coalesce(sum(total_net_revenue), 0), NULL FROM profiles
UNION ALL SELECT 'kpi_summary', 'average_order_value', avg(average_order_value), NULL FROM profiles
UNION ALL SELECT 'kpi_summary', 'average_satisfaction_score', avg(avg_satisfaction_score), NULL FROM profiles
UNION ALL SELECT 'region_revenue', region, sum(total_net_revenue), count(*) FROM profiles
  WHERE region IS NOT NULL GROUP BY region
UNION ALL SELECT 'category_revenue', product_category, coalesce(CAST(sum(net_revenue) AS DOUBLE), 0),
  count(order_id) FROM dedup_orders WHERE product_category IS NOT NULL GROUP BY product_category"""

FILTER_CUSTOMERS = CUSTOMER_PROFILES
SEGMENT_INDUSTRY_FILTER = CUSTOMER_PROFILES
EXPORT_FILTERED_CUSTOMERS = CUSTOMER_PROFILES
READ_PUBLISHED_RESULT = CUSTOMER_PROFILES
CUSTOMER_PROFILES_BATCH_RUN = CUSTOMER_PROFILES

AT_RISK_HIGH_VALUE_EXPORT = _with(*_PROFILE_CTES) + "SELECT * FROM profiles WHERE value_tier = 'High' AND risk_flag"

FILTER_OPTIONS = _with(*_PROFILE_CTES) + """SELECT DISTINCT 'region' AS "column", region AS value FROM profiles
WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'value_tier', value_tier FROM profiles"""

FILTERED_KPIS = _with(*_PROFILE_CTES) + _KPI_SELECT.format(src="profiles", r="round_even(", r2=", 2)")

DASHBOARD_DEFAULT_KPIS = _with(*_PROFILE_CTES, """shown AS (SELECT * FROM profiles
  WHERE region IS NOT NULL OR NOT EXISTS (SELECT 1 FROM profiles WHERE region IS NOT NULL))""") + _KPI_SELECT.format(
    src="shown", r="round_even(", r2=", 2)")

FILTERED_REGION_REVENUE = _with(*_PROFILE_CTES) + """SELECT region, sum(total_net_revenue) AS total_net_revenue
FROM profiles WHERE region IS NOT NULL GROUP BY region"""

ORDERS_OF_FILTERED_CUSTOMERS = _with(*_PROFILE_CTES) + """SELECT * FROM billing_orders
WHERE customer_id IN (SELECT customer_id FROM profiles WHERE customer_id IS NOT NULL)"""

_RAW_REVENUE = f"""raw_revenue AS (
  SELECT customer_id, {_nm('product_category')} AS product_category,
         {_AMOUNT} * (100 - {_PCT}) * 0.01 AS net_revenue
  FROM billing_orders)"""

FILTERED_CATEGORY_REVENUE = _with(*_PROFILE_CTES, _RAW_REVENUE) + """SELECT product_category,
  coalesce(CAST(sum(net_revenue) AS DOUBLE), 0) AS total_net_revenue FROM raw_revenue
WHERE product_category IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM profiles WHERE customer_id IS NOT NULL)
GROUP BY product_category"""

RISK_CUSTOMER_COUNT = _with(*_PROFILE_CTES) + "SELECT count(*) FILTER (WHERE risk_flag) AS risk_customers FROM profiles"

DASHBOARD_VIEW = _with(*_PROFILE_CTES, _RAW_REVENUE) + """SELECT 'kpi' AS panel, 'customers' AS name,
  CAST(count(DISTINCT customer_id) AS DOUBLE) AS value FROM profiles
UNION ALL SELECT 'kpi', 'total_net_revenue', round_even(coalesce(sum(total_net_revenue), 0), 2) FROM profiles
UNION ALL SELECT 'kpi', 'average_order_value', round_even(avg(average_order_value), 2) FROM profiles
UNION ALL SELECT 'kpi', 'average_satisfaction_score', round_even(avg(avg_satisfaction_score), 2) FROM profiles
UNION ALL SELECT 'region', region, sum(total_net_revenue) FROM profiles WHERE region IS NOT NULL GROUP BY region
UNION ALL SELECT 'category', product_category, coalesce(CAST(sum(net_revenue) AS DOUBLE), 0) FROM raw_revenue
  WHERE product_category IS NOT NULL
    AND customer_id IN (SELECT customer_id FROM profiles WHERE customer_id IS NOT NULL) GROUP BY product_category
UNION ALL SELECT 'risk', 'risk_customers', CAST(count(*) FILTER (WHERE risk_flag) AS DOUBLE) FROM profiles"""

VALUE_TIER_COUNTS = _with(*_PROFILE_CTES) + """SELECT value_tier, count(*) AS customers,
  sum(total_net_revenue) AS total_net_revenue FROM profiles GROUP BY value_tier"""

REGION_TIER_COUNTS = _with(*_PROFILE_CTES) + """SELECT region, value_tier, count(*) AS customers,
  sum(total_net_revenue) AS total_net_revenue, count(*) FILTER (WHERE risk_flag) AS at_risk
FROM profiles WHERE region IS NOT NULL GROUP BY region, value_tier"""

RISK_REASON_BREAKDOWN = _with(*_PROFILE_CTES) + f"""SELECT 'low_satisfaction' AS reason,
  count(*) FILTER (WHERE avg_satisfaction_score < 3) AS customers FROM profiles
UNION ALL SELECT 'slow_resolution', count(*) FILTER (WHERE avg_resolution_days > 7) FROM profiles
UNION ALL SELECT 'inactive', count(*) FILTER (WHERE {_INACTIVE}) FROM profiles c
UNION ALL SELECT 'any', count(*) FILTER (WHERE risk_flag) FROM profiles"""

REGION_KPIS = _with(*_PROFILE_CTES) + """SELECT region, count(DISTINCT customer_id) AS customers,
  sum(total_net_revenue) AS total_net_revenue, avg(average_order_value) AS average_order_value,
  avg(avg_satisfaction_score) AS average_satisfaction_score
FROM profiles WHERE region IS NOT NULL GROUP BY region"""

CATEGORY_REVENUE_BY_REGION = _with(*_PROFILE_CTES, _RAW_REVENUE, """pairs AS (
  SELECT DISTINCT region, customer_id FROM profiles WHERE region IS NOT NULL AND customer_id IS NOT NULL)""") + """
SELECT p.region, r.product_category, coalesce(CAST(sum(r.net_revenue) AS DOUBLE), 0) AS total_net_revenue
FROM raw_revenue r JOIN pairs p ON r.customer_id = p.customer_id
WHERE r.product_category IS NOT NULL GROUP BY p.region, r.product_category"""

_UNATTRIBUTED = """unattributed AS (
  SELECT CASE WHEN o.customer_id IS NULL THEN 'missing_customer_id' ELSE 'unknown_customer' END AS cause,
         o.net_revenue
  FROM dedup_orders o
  WHERE o.customer_id IS NULL
     OR o.customer_id NOT IN (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL))"""

UNATTRIBUTED_ORDERS = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS, _UNATTRIBUTED) + """
SELECT c.cause, count(u.cause) AS orders, coalesce(CAST(sum(u.net_revenue) AS DOUBLE), 0) AS total_net_revenue
FROM (VALUES ('missing_customer_id'), ('unknown_customer')) c(cause)
LEFT JOIN unattributed u ON u.cause = c.cause GROUP BY c.cause"""

REVENUE_RECONCILIATION = _with(*_PROFILE_CTES, _UNATTRIBUTED) + """
SELECT 'kpi_total' AS measure, coalesce(sum(total_net_revenue), 0) AS value FROM profiles
UNION ALL SELECT 'region_total', coalesce(sum(total_net_revenue) FILTER (WHERE region IS NOT NULL), 0) FROM profiles
UNION ALL SELECT 'no_region_total', coalesce(sum(total_net_revenue) FILTER (WHERE region IS NULL), 0) FROM profiles
UNION ALL SELECT 'category_total',
  coalesce(CAST(sum(net_revenue) FILTER (WHERE product_category IS NOT NULL) AS DOUBLE), 0) FROM dedup_orders
UNION ALL SELECT 'no_category_total',
  coalesce(CAST(sum(net_revenue) FILTER (WHERE product_category IS NULL) AS DOUBLE), 0) FROM dedup_orders
UNION ALL SELECT 'unattributed_total', coalesce(CAST(sum(net_revenue) AS DOUBLE), 0) FROM unattributed
UNION ALL SELECT 'repeat_customer_total', coalesce(sum(total_net_revenue), 0) FROM (
  SELECT total_net_revenue FROM profiles WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY source_row) > 1)"""


def _versions(table: str, key: str, columns: tuple[str, ...]) -> str:
    fields = ", ".join(f"'{c}': {_nm(c)}" for c in columns if c != key)
    return f"count(DISTINCT {{{fields}}})"


_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "order_amount", "currency", "product_category",
                  "quantity", "discount_pct", "sales_channel", "payment_status", "delivery_status", "sales_rep",
                  "source_system")
_CUSTOMER_COLUMNS = ("customer_id", "customer_name", "signup_date", "region", "segment", "industry",
                     "account_owner", "contract_tier", "employee_count", "country", "active_flag")

DUPLICATE_ORDER_IDS = f"""SELECT order_id, count(*) AS rows, {_versions('billing_orders', 'order_id', _ORDER_COLUMNS)}
  AS versions, min(source_row) AS first_source_row
FROM billing_orders WHERE NOT {_is_missing('order_id')} GROUP BY order_id HAVING count(*) >= 2"""

DUPLICATE_CUSTOMER_IDS = f"""SELECT customer_id, count(*) AS rows,
  {_versions('crm_customers', 'customer_id', _CUSTOMER_COLUMNS)} AS versions,
  count(DISTINCT {_nm('region')}) AS regions
FROM crm_customers WHERE NOT {_is_missing('customer_id')} GROUP BY customer_id HAVING count(*) >= 2"""

EXTENDED_QUALITY_COUNTS = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS, _UNATTRIBUTED) + f"""
SELECT 'orders' AS dataset, 'invalid_order_date' AS "check",
  count(*) FILTER (WHERE NOT {_is_missing('order_date')} AND {_date('order_date')} IS NULL) AS "count"
  FROM billing_orders
UNION ALL SELECT 'orders', 'invalid_quantity', count(*) FILTER (WHERE {_dbl('quantity')} IS NULL
  OR {_dbl('quantity')} <= 0 OR {_dbl('quantity')} <> floor({_dbl('quantity')})) FROM billing_orders
UNION ALL SELECT 'orders', 'invalid_discount', count(*) FILTER (WHERE NOT {_is_missing('discount_pct')}
  AND ({_dbl('discount_pct')} IS NULL OR {_dbl('discount_pct')} < 0 OR {_dbl('discount_pct')} > 100))
  FROM billing_orders
UNION ALL SELECT 'orders', 'excluded_duplicate_rows', (SELECT count(*) FROM billing_orders)
  - (SELECT count(*) FROM dedup_orders)
UNION ALL SELECT 'orders', 'unattributed_orders', count(*) FROM unattributed
UNION ALL SELECT 'customers', 'invalid_signup_date',
  count(*) FILTER (WHERE NOT {_is_missing('signup_date')} AND {_date('signup_date')} IS NULL) FROM crm_customers
UNION ALL SELECT 'tickets', 'invalid_created_date',
  count(*) FILTER (WHERE NOT {_is_missing('created_date')} AND {_date('created_date')} IS NULL) FROM support_tickets
UNION ALL SELECT 'tickets', 'invalid_resolved_date',
  count(*) FILTER (WHERE NOT {_is_missing('resolved_date')} AND {_date('resolved_date')} IS NULL) FROM support_tickets
UNION ALL SELECT 'tickets', 'resolved_before_created',
  count(*) FILTER (WHERE {_date('resolved_date')} < {_date('created_date')}) FROM support_tickets"""

QUARANTINE_INVALID_ORDERS = f"""WITH o AS (
  SELECT source_row, {_nm('order_id')} AS k, {_trim(_nm('customer_id'))} AS ck, {_dbl('order_amount')} AS amt,
         {_date('order_date')} AS d,
         min(source_row) OVER (PARTITION BY {_nm('order_id')}) AS first_row
  FROM billing_orders),
known AS (SELECT DISTINCT {_nm('customer_id')} AS customer_id FROM crm_customers WHERE NOT {_is_missing('customer_id')}),
r AS (
  SELECT source_row, list_filter([
    CASE WHEN k IS NULL THEN 'missing_order_id' END,
    CASE WHEN source_row <> first_row THEN 'duplicate_order_id' END,
    CASE WHEN ck IS NULL THEN 'missing_customer_id' END,
    CASE WHEN ck IS NOT NULL AND ck NOT IN (SELECT customer_id FROM known) THEN 'unknown_customer' END,
    CASE WHEN amt IS NULL OR amt < 0 THEN 'invalid_order_amount' END,
    CASE WHEN d IS NULL THEN 'invalid_order_date' END], lambda x: x IS NOT NULL) AS reasons
  FROM o)
SELECT source_row, reasons FROM r WHERE len(reasons) > 0"""

QUARANTINE_INVALID_TICKETS = f"""WITH t AS (
  SELECT source_row, {_nm('ticket_id')} AS k, {_nm('customer_id')} AS ck,
         {_date('created_date')} AS c, {_date('resolved_date')} AS r,
         {_is_missing('resolved_date')} AS r_missing, {_is_missing('satisfaction_score')} AS s_missing,
         {_dbl('satisfaction_score')} AS s,
         min(source_row) OVER (PARTITION BY {_nm('ticket_id')}) AS first_row
  FROM support_tickets),
known AS (SELECT DISTINCT {_nm('customer_id')} AS customer_id FROM crm_customers WHERE NOT {_is_missing('customer_id')}),
q AS (
  SELECT source_row, list_filter([
    CASE WHEN k IS NULL THEN 'missing_ticket_id' END,
    CASE WHEN k IS NOT NULL AND source_row <> first_row THEN 'repeated_ticket_id' END,
    CASE WHEN ck IS NULL THEN 'missing_customer_id' END,
    CASE WHEN ck IS NOT NULL AND ck NOT IN (SELECT customer_id FROM known) THEN 'unknown_customer' END,
    CASE WHEN c IS NULL THEN 'invalid_created_date' END,
    CASE WHEN NOT r_missing AND r IS NULL THEN 'invalid_resolved_date' END,
    CASE WHEN r < c THEN 'resolved_before_created' END,
    CASE WHEN NOT s_missing AND s IS NULL THEN 'invalid_satisfaction_score' END], lambda x: x IS NOT NULL) AS reasons
  FROM t)
SELECT source_row, reasons FROM q WHERE len(reasons) > 0"""

WRITE_QUALITY_REPORT = DATA_QUALITY_REPORT

QUARANTINE_REASON_COUNTS = f"""WITH o AS ({QUARANTINE_INVALID_ORDERS}), t AS ({QUARANTINE_INVALID_TICKETS})
SELECT 'orders' AS dataset, reason, count(*) AS rows FROM (SELECT unnest(reasons) AS reason FROM o) GROUP BY reason
UNION ALL
SELECT 'tickets', reason, count(*) FROM (SELECT unnest(reasons) AS reason FROM t) GROUP BY reason"""

CUSTOMER_MONTHLY_ACTIVITY = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_TICKETS, """o AS (
  SELECT customer_id, date_trunc('month', order_date) AS month, count(order_id) AS orders,
         sum(net_revenue) AS revenue
  FROM dedup_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2)""", """t AS (
  SELECT customer_id, date_trunc('month', created_date) AS month, count(ticket_id) AS tickets
  FROM clean_tickets WHERE customer_id IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2)""") + """
SELECT coalesce(o.customer_id, t.customer_id) AS customer_id, CAST(coalesce(o.month, t.month) AS DATE) AS month,
  coalesce(o.orders, 0) AS orders, coalesce(CAST(o.revenue AS DOUBLE), 0) AS total_net_revenue,
  coalesce(t.tickets, 0) AS tickets
FROM o FULL OUTER JOIN t ON o.customer_id = t.customer_id AND o.month = t.month"""

WRITE_RESULT_TABLES = _with(*_PROFILE_CTES) + """SELECT 'customer_profiles' AS output, count(*) AS row_count
FROM profiles
UNION ALL SELECT 'kpi_summary', 4
UNION ALL SELECT 'region_revenue', count(DISTINCT region) FROM profiles
UNION ALL SELECT 'category_revenue', count(DISTINCT product_category) FROM dedup_orders"""

QUARANTINE_BY_SOURCE_SYSTEM = f"""WITH q AS ({QUARANTINE_INVALID_ORDERS})
SELECT reason, {_nm('source_system')} AS source_system, count(*) AS order_rows
FROM (SELECT source_row, unnest(reasons) AS reason FROM q) JOIN billing_orders USING (source_row) GROUP BY 1, 2"""

TICKET_SLA_BREACHES = f"""SELECT {_nm('assigned_team')} AS assigned_team, {_nm('severity')} AS severity, count(*) AS measured_tickets,
  count(*) FILTER (WHERE date_diff('second', {_date('created_date')}, {_date('resolved_date')}) > 3600 * {_dec('sla_hours', 'DECIMAL(18,6)')})
    AS breached_tickets
FROM support_tickets
WHERE {_date('created_date')} IS NOT NULL AND {_date('resolved_date')} IS NOT NULL AND {_num_text('sla_hours')} IS NOT NULL GROUP BY 1, 2"""

SIGNUP_COHORT_RETENTION = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS) + """, signup AS (
  SELECT customer_id, date_trunc('month', min(signup_date)) AS m FROM clean_customers
  WHERE customer_id IS NOT NULL GROUP BY 1 HAVING min(signup_date) IS NOT NULL)
SELECT CAST(m AS DATE) AS signup_month, date_diff('month', m, date_trunc('month', order_date)) AS months_since,
  (SELECT count(*) FROM signup s WHERE s.m = signup.m) AS cohort_customers, count(DISTINCT customer_id) AS active_customers
FROM signup JOIN dedup_orders USING (customer_id) WHERE date_trunc('month', order_date) >= m GROUP BY 1, 2, m"""

TICKETS_AFTER_ORDERS = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_TICKETS) + """SELECT t.source_row, o.source_row AS order_source_row, o.order_id,
  CAST(floor(date_diff('second', o.order_date, t.created_date) / 86400) AS BIGINT) AS days_since_order
FROM clean_tickets t LEFT JOIN dedup_orders o
  ON o.customer_id = t.customer_id AND o.product_category = t.product_area AND o.order_date <= t.created_date
QUALIFY row_number() OVER (PARTITION BY t.source_row ORDER BY o.order_date DESC NULLS LAST, o.source_row DESC) = 1"""


def _lost_links(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS dataset, source_row, x.customer_id AS exported_id, ids.customer_id
FROM {table} x JOIN ids ON lower({_trim('x.customer_id')}) = ids.plain AND ids.n = 1
WHERE NOT {_is_missing('x.customer_id')} AND {key} NOT IN (SELECT customer_id FROM known)"""


REPAIR_CUSTOMER_LINKS = f"""WITH known AS (SELECT DISTINCT customer_id FROM crm_customers WHERE NOT {_is_missing('customer_id')}),
ids AS (SELECT lower({_trim('customer_id')}) AS plain, count(*) AS n, min(customer_id) AS customer_id FROM known GROUP BY 1)
{_lost_links('billing_orders', _trim('x.customer_id'))}
UNION ALL {_lost_links('support_tickets', 'x.customer_id')}"""


def _spellings(table: str, field: str) -> str:
    return f"""SELECT '{table}' AS dataset, '{field}' AS field, {field} AS exported,
  first({_trim(field)}) AS t, count(*) AS "rows" FROM {table} WHERE NOT {_is_missing(field)} GROUP BY {field}"""


NORMALISE_CATEGORIES = "WITH texts AS (" + "\nUNION ALL ".join(
    _spellings(table, field) for table, fields in CATEGORY_FIELDS.items() for field in fields) + """),
trimmed AS (SELECT dataset, field, t, sum("rows") AS n FROM texts GROUP BY ALL),
best AS (SELECT dataset, field, lower(t) AS g, t AS standard FROM trimmed
  QUALIFY row_number() OVER (PARTITION BY dataset, field, lower(t) ORDER BY n DESC, t) = 1)
SELECT dataset, field, exported, standard, "rows" FROM texts JOIN best USING (dataset, field) WHERE lower(t) = g"""

CUSTOMER_TIMELINE = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS, _CLEAN_TICKETS) + """, events AS (
  SELECT customer_id, signup_date AS event_time, 'signup' AS event, source_row FROM clean_customers
  UNION ALL SELECT customer_id, order_date, 'order', source_row FROM dedup_orders
  UNION ALL SELECT customer_id, created_date, 'ticket_opened', source_row FROM clean_tickets
  UNION ALL SELECT customer_id, resolved_date, 'ticket_resolved', source_row FROM clean_tickets)
SELECT customer_id, event_time, event, source_row,
  coalesce((SELECT CAST(sum(net_revenue) AS DOUBLE) FROM dedup_orders o
    WHERE o.customer_id = e.customer_id AND o.order_date <= e.event_time), 0) AS revenue_to_date,
  (SELECT count(*) FROM clean_tickets t WHERE t.customer_id = e.customer_id AND t.created_date <= e.event_time
    AND (t.resolved_date IS NULL OR t.resolved_date > e.event_time)) AS open_tickets
FROM events e WHERE customer_id IS NOT NULL AND event_time IS NOT NULL"""

_MERGED = ("customer_name", "signup_date", "region", "segment", "industry", "account_owner", "contract_tier", "employee_count", "country",
           "active_flag")
CUSTOMER_MASTER_MERGE = _with(_CLEAN_CUSTOMERS) + f"""SELECT min(source_row) AS source_row, customer_id,
  {", ".join(f"first({c} ORDER BY source_row) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MERGED)}, count(*) AS records,
  list_filter([{", ".join(f"CASE WHEN count(DISTINCT {c}) > 1 THEN '{c}' END" for c in _MERGED)}], lambda c: c IS NOT NULL) AS conflicts
FROM clean_customers WHERE customer_id IS NOT NULL GROUP BY customer_id"""

_COMPARED = ("customer_id", "order_date", "order_amount", "currency", "product_category", "quantity", "discount_pct", "sales_channel",
             "payment_status", "delivery_status", "sales_rep", "source_system")
ORDER_CORRECTIONS = _with(_TYPED_ORDERS) + f""", kept AS (
  SELECT * FROM billing_orders WHERE NOT {_is_missing('order_id')} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY source_row) = 1),
compared AS (
  SELECT x.source_row, x.order_id, k.source_row AS kept_source_row, list_filter([{", ".join(
    f"CASE WHEN {_nm(f'x.{c}')} IS DISTINCT FROM {_nm(f'k.{c}')} THEN '{c}' END" for c in _COMPARED)}], lambda c: c IS NOT NULL) AS changed_fields
  FROM billing_orders x JOIN kept k ON x.order_id = k.order_id AND x.source_row > k.source_row)
SELECT c.*, CAST(k.net_revenue AS DOUBLE) AS kept_net_revenue, CAST(x.net_revenue AS DOUBLE) AS net_revenue
FROM compared c JOIN typed_orders k ON k.source_row = kept_source_row JOIN typed_orders x ON x.source_row = c.source_row
WHERE len(changed_fields) > 0"""

CUSTOMER_RFM_SCORES = _with(_TYPED_ORDERS, _DEDUP_ORDERS, _CLEAN_CUSTOMERS, _ORDER_SUMMARY) + """, known AS (
  SELECT customer_id, last_order_date, order_count, coalesce(revenue_sum, 0) AS revenue FROM order_summary
  WHERE last_order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM clean_customers))
SELECT customer_id, 1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score FROM known"""

STATEMENTS: dict[str, str] = {
    "customer_timeline": CUSTOMER_TIMELINE,
    "customer_master_merge": CUSTOMER_MASTER_MERGE,
    "order_corrections": ORDER_CORRECTIONS,
    "customer_rfm_scores": CUSTOMER_RFM_SCORES,
    "quarantine_by_source_system": QUARANTINE_BY_SOURCE_SYSTEM,
    "ticket_sla_breaches": TICKET_SLA_BREACHES,
    "signup_cohort_retention": SIGNUP_COHORT_RETENTION,
    "tickets_after_orders": TICKETS_AFTER_ORDERS,
    "repair_customer_links": REPAIR_CUSTOMER_LINKS,
    "normalise_categories": NORMALISE_CATEGORIES,
    "customer_profiles": CUSTOMER_PROFILES,
    "clean_orders": CLEAN_ORDERS,
    "clean_customers": CLEAN_CUSTOMERS,
    "clean_tickets": CLEAN_TICKETS,
    "coerce_order_numerics": COERCE_ORDER_NUMERICS,
    "parse_source_dates": PARSE_SOURCE_DATES,
    "title_case_names": TITLE_CASE_NAMES,
    "trim_order_customer_key": TRIM_ORDER_CUSTOMER_KEY,
    "order_net_revenue": ORDER_NET_REVENUE,
    "ticket_resolution_days": TICKET_RESOLUTION_DAYS,
    "dedupe_orders_keep_first": DEDUPE_ORDERS_KEEP_FIRST,
    "order_summary": ORDER_SUMMARY,
    "ticket_summary": TICKET_SUMMARY,
    "data_quality_report": DATA_QUALITY_REPORT,
    "kpi_summary": KPI_SUMMARY,
    "region_revenue": REGION_REVENUE,
    "category_revenue": CATEGORY_REVENUE,
    "dashboard_outputs": DASHBOARD_OUTPUTS,
    "filter_customers": FILTER_CUSTOMERS,
    "filter_options": FILTER_OPTIONS,
    "filtered_kpis": FILTERED_KPIS,
    "filtered_region_revenue": FILTERED_REGION_REVENUE,
    "orders_of_filtered_customers": ORDERS_OF_FILTERED_CUSTOMERS,
    "filtered_category_revenue": FILTERED_CATEGORY_REVENUE,
    "risk_customer_count": RISK_CUSTOMER_COUNT,
    "dashboard_default_kpis": DASHBOARD_DEFAULT_KPIS,
    "segment_industry_filter": SEGMENT_INDUSTRY_FILTER,
    "dashboard_view": DASHBOARD_VIEW,
    "export_filtered_customers": EXPORT_FILTERED_CUSTOMERS,
    "at_risk_high_value_export": AT_RISK_HIGH_VALUE_EXPORT,
    "value_tier_counts": VALUE_TIER_COUNTS,
    "region_tier_counts": REGION_TIER_COUNTS,
    "risk_reason_breakdown": RISK_REASON_BREAKDOWN,
    "region_kpis": REGION_KPIS,
    "category_revenue_by_region": CATEGORY_REVENUE_BY_REGION,
    "unattributed_orders": UNATTRIBUTED_ORDERS,
    "revenue_reconciliation": REVENUE_RECONCILIATION,
    "duplicate_order_ids": DUPLICATE_ORDER_IDS,
    "duplicate_customer_ids": DUPLICATE_CUSTOMER_IDS,
    "extended_quality_counts": EXTENDED_QUALITY_COUNTS,
    "quarantine_invalid_orders": QUARANTINE_INVALID_ORDERS,
    "quarantine_invalid_tickets": QUARANTINE_INVALID_TICKETS,
    "customer_profiles_batch_run": CUSTOMER_PROFILES_BATCH_RUN,
    "write_result_tables": WRITE_RESULT_TABLES,
    "write_quality_report": WRITE_QUALITY_REPORT,
    "read_published_result": READ_PUBLISHED_RESULT,
    "quarantine_reason_counts": QUARANTINE_REASON_COUNTS,
    "customer_monthly_activity": CUSTOMER_MONTHLY_ACTIVITY,
}
