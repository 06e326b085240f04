"""Reference SQL (DuckDB dialect) stating what some queries return.

These are brute-force restatements of the rules, written independently of the
Spark plans (``NOT EXISTS`` instead of windows over batches, "newest version
not after the order" instead of interval bookkeeping), over views named like
the staged tables.  The test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

# Customer versions: a staged write becomes a version iff no write of the same
# customer in an earlier batch is at least as new.
CUSTOMER_HISTORY_SQL = """
WITH c AS (
  SELECT * FROM staged_customers WHERE customer_id IS NOT NULL AND last_updated IS NOT NULL
), cand AS (
  SELECT customer_id, first_name, last_name, email, address, membership_tier, load_date,
         epoch_ms(last_updated) AS effective_date,
         row_number() OVER (PARTITION BY customer_id, load_date, last_updated
           ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
                    address DESC NULLS LAST, membership_tier DESC NULLS LAST) AS pick
  FROM c
), ver AS (
  SELECT * FROM cand x WHERE pick = 1 AND NOT EXISTS (
    SELECT 1 FROM c y WHERE y.customer_id = x.customer_id AND y.load_date < x.load_date
      AND epoch_ms(y.last_updated) >= x.effective_date)
)
SELECT CAST(row_number() OVER (ORDER BY load_date, customer_id, effective_date) AS BIGINT) AS surrogate_key,
       customer_id, first_name, last_name, email, address, membership_tier, effective_date,
       CAST(coalesce(lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date),
                     253402214400000) AS BIGINT) AS expiry_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) IS NULL AS is_active,
       load_date
FROM ver
"""

PRODUCT_HISTORY_SQL = """
WITH c AS (
  SELECT * FROM staged_products WHERE product_id IS NOT NULL AND last_updated IS NOT NULL
), cand AS (
  SELECT product_id, product_name, category, price, load_date,
         epoch_ms(last_updated) AS effective_date,
         row_number() OVER (PARTITION BY product_id, load_date, last_updated
           ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS pick
  FROM c
), ver AS (
  SELECT * FROM cand x WHERE pick = 1 AND NOT EXISTS (
    SELECT 1 FROM c y WHERE y.product_id = x.product_id AND y.load_date < x.load_date
      AND epoch_ms(y.last_updated) >= x.effective_date)
)
SELECT CAST(row_number() OVER (ORDER BY load_date, product_id, effective_date) AS BIGINT) AS surrogate_key,
       product_id, product_name, category, price, effective_date,
       CAST(coalesce(lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date),
                     253402214400000) AS BIGINT) AS expiry_date,
       lead(effective_date) OVER (PARTITION BY product_id ORDER BY effective_date) IS NULL AS is_active,
       load_date
FROM ver
"""

# Both histories and each distinct line with the newest header landed up to its first batch.
LINES_WITH_HEADERS = f"""
WITH cust AS ({CUSTOMER_HISTORY_SQL}), prod AS ({PRODUCT_HISTORY_SQL}),
lines AS (
  SELECT order_id, product_id, quantity, unit_price, min(load_date) AS load_date,
         row_number() OVER () AS line_no
  FROM staged_order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id, quantity, unit_price
), heads AS (
  SELECT order_id, customer_id, order_date, total_amount, min(load_date) AS first_load
  FROM staged_orders WHERE order_id IS NOT NULL
  GROUP BY order_id, customer_id, order_date, total_amount
), lh AS (
  SELECT l.*, h.customer_id, epoch_ms(h.order_date) AS order_ms, h.total_amount,
         row_number() OVER (PARTITION BY l.line_no ORDER BY h.first_load DESC, h.total_amount DESC NULLS LAST,
                            h.customer_id DESC NULLS LAST, h.order_date DESC NULLS LAST) AS pick
  FROM lines l JOIN heads h ON h.order_id = l.order_id AND h.first_load <= l.load_date
)"""

# Every load's fact: a line (first batch L) sees the newest header landed up to
# L, and the newest customer / product version created up to L that starts no
# later than the order.
BOUND_FACT_SQL = f"""{LINES_WITH_HEADERS}, lc AS (
  SELECT lh.*, cv.surrogate_key AS csk, cv.customer_id AS cid, cv.membership_tier,
         row_number() OVER (PARTITION BY lh.line_no ORDER BY cv.effective_date DESC) AS pick_c
  FROM lh JOIN cust cv ON cv.customer_id = lh.customer_id AND cv.load_date <= lh.load_date
                      AND cv.effective_date <= lh.order_ms
  WHERE lh.pick = 1
), lp AS (
  SELECT lc.*, pv.surrogate_key AS psk, pv.product_id AS pid, pv.category, pv.price AS list_price,
         row_number() OVER (PARTITION BY lc.line_no ORDER BY pv.effective_date DESC) AS pick_p
  FROM lc JOIN prod pv ON pv.product_id = lc.product_id AND pv.load_date <= lc.load_date
                      AND pv.effective_date <= lc.order_ms
  WHERE lc.pick_c = 1
)
SELECT order_id, csk AS customer_surrogate_key, psk AS product_surrogate_key, order_ms AS order_date,
       quantity, unit_price, total_amount,
       lpad(CAST(year(make_timestamp(order_ms * 1000)) AS VARCHAR), 4, '0') AS order_year, load_date,
       cid AS customer_id, membership_tier, pid AS product_id, category, list_price
FROM lp WHERE pick_p = 1
"""

SALES_BY_TIER_AT_SALE_SQL = f"""
WITH f AS ({BOUND_FACT_SQL})
SELECT order_year, lower(trim(membership_tier)) AS tier,
       CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(*) AS lines
FROM f GROUP BY 1, 2
"""

# ---- dimension queries ------------------------------------------------------

CUSTOMERS_CURRENT_SQL = f"""
SELECT customer_id, surrogate_key, first_name, last_name, email, address, membership_tier,
       lower(trim(membership_tier)) AS membership_tier_label, effective_date
FROM ({CUSTOMER_HISTORY_SQL}) d WHERE is_active
"""

PRODUCTS_CURRENT_SQL = f"""
SELECT product_id, surrogate_key, product_name, lower(trim(category)) AS category_label, price, effective_date
FROM ({PRODUCT_HISTORY_SQL}) d WHERE is_active
"""

TIER_CHANGES_SQL = f"""
WITH v AS (
  SELECT customer_id, surrogate_key, effective_date, lower(trim(membership_tier)) AS t,
         lag(lower(trim(membership_tier))) OVER (PARTITION BY customer_id ORDER BY effective_date) AS prev_t,
         row_number() OVER (PARTITION BY customer_id ORDER BY effective_date) AS n
  FROM ({CUSTOMER_HISTORY_SQL}) d
)
SELECT customer_id, effective_date AS changed_at, prev_t AS old_tier, t AS new_tier, surrogate_key
FROM v WHERE n > 1 AND prev_t IS DISTINCT FROM t
"""

ADDRESS_CHANGES_SQL = f"""
WITH v AS (
  SELECT customer_id, effective_date, address,
         lag(address) OVER (PARTITION BY customer_id ORDER BY effective_date) AS prev_a,
         row_number() OVER (PARTITION BY customer_id ORDER BY effective_date) AS n
  FROM ({CUSTOMER_HISTORY_SQL}) d
)
SELECT customer_id, effective_date AS changed_at, prev_a AS old_address, address AS new_address
FROM v WHERE n > 1 AND prev_a IS DISTINCT FROM address
"""

PRICE_CHANGES_SQL = f"""
WITH v AS (
  SELECT product_id, effective_date, price,
         lag(price) OVER (PARTITION BY product_id ORDER BY effective_date) AS prev_p,
         row_number() OVER (PARTITION BY product_id ORDER BY effective_date) AS n
  FROM ({PRODUCT_HISTORY_SQL}) d
)
SELECT product_id, effective_date AS changed_at, prev_p AS old_price, price AS new_price,
       CASE WHEN prev_p IS NULL OR price IS NULL OR prev_p = 0 THEN NULL
            ELSE CAST(price - prev_p AS DOUBLE) / CAST(prev_p AS DOUBLE) END AS pct_change
FROM v WHERE n > 1 AND prev_p IS DISTINCT FROM price
"""

# 2024-06-30 12:00:00 as epoch milliseconds
AS_OF_MS = 1719748800000

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, surrogate_key, first_name, last_name, email, address, membership_tier,
       effective_date, expiry_date
FROM ({CUSTOMER_HISTORY_SQL}) d WHERE effective_date <= {AS_OF_MS} AND {AS_OF_MS} < expiry_date
"""

PRODUCTS_AS_OF_SQL = f"""
SELECT product_id, surrogate_key, product_name, category, price, effective_date, expiry_date
FROM ({PRODUCT_HISTORY_SQL}) d WHERE effective_date <= {AS_OF_MS} AND {AS_OF_MS} < expiry_date
"""

# 2025-07-01 00:00:00 as epoch milliseconds
NOW_MS = 1751328000000

TIER_TENURE_SQL = f"""
SELECT customer_id, lower(trim(membership_tier)) AS tier,
       CAST(floor(sum(greatest(least(expiry_date, {NOW_MS}) - effective_date, 0)) / 86400000) AS BIGINT) AS days,
       count(*) AS versions
FROM ({CUSTOMER_HISTORY_SQL}) d GROUP BY 1, 2
"""

TIER_MIGRATION_MATRIX_SQL = f"""
SELECT lpad(CAST(year(make_timestamp(changed_at * 1000)) AS VARCHAR), 4, '0') AS change_year,
       old_tier, new_tier, count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM ({TIER_CHANGES_SQL}) c GROUP BY 1, 2, 3
"""

CUSTOMERS_BY_TIER_MONTHLY_SQL = f"""
WITH months AS (
  SELECT strftime(m, '%Y-%m') AS month, epoch_ms(m + INTERVAL 1 MONTH) AS t
  FROM generate_series(TIMESTAMP '2021-06-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) g(m)
)
SELECT month, lower(trim(membership_tier)) AS tier, count(*) AS customers
FROM months JOIN ({CUSTOMER_HISTORY_SQL}) d ON d.effective_date <= t AND t < d.expiry_date
GROUP BY 1, 2
"""

SOURCE_SNAPSHOT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_updated DESC,
           first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST,
           address DESC NULLS LAST, membership_tier DESC NULLS LAST, load_date) AS pick
  FROM staged_customers WHERE last_updated IS NOT NULL
)
SELECT customer_id, first_name, last_name, email, address, membership_tier,
       epoch_ms(last_updated) AS last_updated, load_date AS source_load_date
FROM r WHERE pick = 1
"""

READ_STAGING_TYPED_SQL = """
SELECT product_id, product_name, category, price, epoch_ms(last_updated) AS last_updated, load_date
FROM staged_products
"""

LOOKUP_IMPORT_MARK_SQL = """
WITH t(table_name, dflt) AS (VALUES ('customers', '1970-01-01 00:00:00'), ('products', '1970-01-01 00:00:00'),
                                     ('orders', '1970-01-01 00:00:00'), ('order_details', '0')),
s AS (SELECT table_name, max(last_value) AS v FROM import_tracking WHERE last_value IS NOT NULL GROUP BY 1)
SELECT t.table_name, coalesce(s.v, t.dflt) AS last_value, s.v IS NULL AS is_default
FROM t LEFT JOIN s USING (table_name)
"""

# ---- sales queries ----------------------------------------------------------

FACT_COLUMNS_SQL = ("order_id, customer_surrogate_key, product_surrogate_key, order_date, quantity, unit_price, "
                    "total_amount, order_year, load_date")

FACT_SALES_INITIAL_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM ({BOUND_FACT_SQL}) f WHERE load_date = '2024-01-01'
"""

REVENUE = "CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2))"
UNITS = "CAST(coalesce(sum(quantity), 0) AS BIGINT)"

CURRENT_TIER = f"""(SELECT customer_id AS cid, lower(trim(membership_tier)) AS tier_now
                    FROM ({CUSTOMER_HISTORY_SQL}) d WHERE is_active)"""

SALES_BY_TIER_CURRENT_SQL = f"""
SELECT order_year, tier_now AS tier, {REVENUE} AS revenue, {UNITS} AS units, count(*) AS lines
FROM ({BOUND_FACT_SQL}) f LEFT JOIN {CURRENT_TIER} c ON c.cid = f.customer_id GROUP BY 1, 2
"""

SALES_BY_CATEGORY_AT_SALE_SQL = f"""
SELECT order_year, lower(trim(category)) AS category, {REVENUE} AS revenue, {UNITS} AS units, count(*) AS lines
FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2
"""

SALES_BY_PRICE_VERSION_SQL = f"""
SELECT f.product_surrogate_key, p.product_id, p.price, p.effective_date, p.expiry_date,
       {UNITS} AS units, {REVENUE} AS revenue, count(*) AS lines
FROM ({BOUND_FACT_SQL}) f JOIN ({PRODUCT_HISTORY_SQL}) p ON p.surrogate_key = f.product_surrogate_key
GROUP BY 1, 2, 3, 4, 5
"""

TIER_ATTRIBUTION_SHIFT_SQL = f"""
SELECT order_year, lower(trim(membership_tier)) AS tier_at_sale, tier_now, {REVENUE} AS revenue, count(*) AS lines
FROM ({BOUND_FACT_SQL}) f LEFT JOIN {CURRENT_TIER} c ON c.cid = f.customer_id GROUP BY 1, 2, 3
"""

MONTHLY_REVENUE_BY_CATEGORY_SQL = f"""
SELECT strftime(make_timestamp(order_date * 1000), '%Y-%m') AS month, lower(trim(category)) AS category,
       {REVENUE} AS revenue, count(DISTINCT order_id) AS orders, {UNITS} AS units
FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT order_year, product_id, {REVENUE} AS revenue FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC, product_id) AS INTEGER) AS rank
  FROM per
)
SELECT order_year, rank, r.product_id, p.product_name, revenue
FROM r LEFT JOIN ({PRODUCT_HISTORY_SQL}) p ON p.product_id = r.product_id AND p.is_active
WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT customer_id, {REVENUE} AS revenue, count(DISTINCT order_id) AS orders
  FROM ({BOUND_FACT_SQL}) f GROUP BY 1
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank FROM per
)
SELECT rank, customer_id, tier_now AS tier, revenue, orders
FROM r LEFT JOIN {CURRENT_TIER} c ON c.cid = r.customer_id WHERE rank <= 100
"""

ORDER_REVENUE = f"""(SELECT order_year, lower(trim(membership_tier)) AS tier, order_id,
                      CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS order_revenue
                     FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2, 3)"""

AVERAGE_ORDER_VALUE_BY_TIER_SQL = f"""
SELECT order_year, tier, count(*) AS orders, CAST(sum(order_revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(order_revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM {ORDER_REVENUE} o GROUP BY 1, 2
"""

FACT_PARTITION_COUNTS_SQL = f"""
SELECT order_year, load_date, count(*) AS rows, {REVENUE} AS revenue FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2
"""

PRODUCTS_NEVER_SOLD_SQL = f"""
WITH d AS ({PRODUCT_HISTORY_SQL})
SELECT product_id, product_name, lower(trim(category)) AS category_label, price,
       (SELECT min(effective_date) FROM d d2 WHERE d2.product_id = d.product_id) AS first_seen
FROM d WHERE is_active AND product_id NOT IN (SELECT product_id FROM ({BOUND_FACT_SQL}) f)
"""

DORMANT_CUSTOMERS_BY_TIER_SQL = f"""
WITH last AS (
  SELECT customer_id AS cid, max(order_date) AS last_order FROM ({BOUND_FACT_SQL}) f
  WHERE order_date <= {NOW_MS} GROUP BY 1
)
SELECT lower(trim(membership_tier)) AS tier, count(*) AS customers,
       count(*) FILTER (WHERE last_order IS NULL OR last_order < {NOW_MS} - CAST(180 AS BIGINT) * 86400000) AS dormant,
       count(*) FILTER (WHERE last_order IS NULL) AS never_ordered
FROM ({CUSTOMER_HISTORY_SQL}) d LEFT JOIN last ON last.cid = d.customer_id
WHERE is_active GROUP BY 1
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH f AS ({BOUND_FACT_SQL}), per AS (
  SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
         count(DISTINCT order_id) AS orders, {REVENUE} AS revenue,
         (list(lower(trim(membership_tier)) ORDER BY order_date, order_id, customer_surrogate_key))[1] AS first_tier
  FROM f GROUP BY 1
)
SELECT per.customer_id, first_order, last_order, orders, revenue, first_tier, tier_now
FROM per LEFT JOIN {CURRENT_TIER} c ON c.cid = per.customer_id
"""

CATEGORY_MIX_BY_TIER_SQL = f"""
WITH per AS (
  SELECT order_year, lower(trim(membership_tier)) AS tier, lower(trim(category)) AS category, {REVENUE} AS revenue
  FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2, 3
)
SELECT order_year, tier, category, revenue,
       CASE WHEN sum(revenue) OVER w = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER w AS DOUBLE) END AS share
FROM per WINDOW w AS (PARTITION BY order_year, tier)
"""

# ---- every line with the reason it could not be bound (null when bound) ------

LINE_OUTCOMES_SQL = f"""
WITH cust AS ({CUSTOMER_HISTORY_SQL}), prod AS ({PRODUCT_HISTORY_SQL}),
lines AS (
  SELECT order_id, product_id, quantity, unit_price, min(load_date) AS load_date,
         row_number() OVER () AS line_no
  FROM staged_order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id, quantity, unit_price
), heads AS (
  SELECT order_id, customer_id, order_date, total_amount, min(load_date) AS first_load
  FROM staged_orders WHERE order_id IS NOT NULL
  GROUP BY order_id, customer_id, order_date, total_amount
), hdr AS (
  SELECT l.line_no, h.customer_id, epoch_ms(h.order_date) AS order_ms,
         row_number() OVER (PARTITION BY l.line_no ORDER BY h.first_load DESC, h.total_amount DESC NULLS LAST,
                            h.customer_id DESC NULLS LAST, h.order_date DESC NULLS LAST) AS pick
  FROM lines l JOIN heads h ON h.order_id = l.order_id AND h.first_load <= l.load_date
), x AS (
  SELECT l.*, hdr.line_no IS NOT NULL AS has_header, hdr.customer_id, hdr.order_ms
  FROM lines l LEFT JOIN hdr ON hdr.line_no = l.line_no AND hdr.pick = 1
), y AS (
  SELECT x.*,
    EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = x.customer_id AND c.load_date <= x.load_date) AS cust_known,
    EXISTS (SELECT 1 FROM cust c WHERE c.customer_id = x.customer_id AND c.load_date <= x.load_date
                                   AND c.effective_date <= x.order_ms) AS cust_ok,
    EXISTS (SELECT 1 FROM prod p WHERE p.product_id = x.product_id AND p.load_date <= x.load_date) AS prod_known,
    EXISTS (SELECT 1 FROM prod p WHERE p.product_id = x.product_id AND p.load_date <= x.load_date
                                   AND p.effective_date <= x.order_ms) AS prod_ok
  FROM x
)
SELECT order_id, product_id, quantity, unit_price, load_date,
       CASE WHEN NOT has_header THEN 'no_header'
            WHEN customer_id IS NULL OR NOT cust_known THEN 'no_customer'
            WHEN NOT cust_ok THEN 'customer_not_yet_valid'
            WHEN NOT prod_known THEN 'no_product'
            WHEN NOT prod_ok THEN 'product_not_yet_valid' END AS reason
FROM y
"""

UNMATCHED_LINES_SQL = f"""
SELECT order_id, product_id, quantity, unit_price, load_date, reason FROM ({LINE_OUTCOMES_SQL}) o
WHERE reason IS NOT NULL
"""

LOAD_RECONCILIATION_SQL = f"""
WITH raw AS (SELECT load_date, count(*) AS staged_rows FROM staged_order_details GROUP BY 1),
o AS (SELECT load_date, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS fact_rows,
             count(*) FILTER (WHERE reason IS NOT NULL) AS unmatched
      FROM ({LINE_OUTCOMES_SQL}) x GROUP BY 1)
SELECT raw.load_date, staged_rows, coalesce(lines, 0) AS lines, coalesce(fact_rows, 0) AS fact_rows,
       coalesce(unmatched, 0) AS unmatched
FROM raw LEFT JOIN o USING (load_date)
"""

# ---- staged-data audits -----------------------------------------------------

KEY_VIOLATIONS_SQL = """
WITH h AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount FROM staged_orders),
l AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM staged_order_details)
SELECT 'duplicate_order' AS kind, CAST(order_id AS VARCHAR) AS key_text, count(*) AS occurrences
FROM h GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_line', CAST(order_id AS VARCHAR) || '/' || CAST(product_id AS VARCHAR), count(*)
FROM l GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan_customer', CAST(customer_id AS VARCHAR), count(*) FROM h
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM staged_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'orphan_order', CAST(order_id AS VARCHAR), count(*) FROM l
WHERE order_id NOT IN (SELECT order_id FROM staged_orders WHERE order_id IS NOT NULL)
GROUP BY order_id
UNION ALL
SELECT 'orphan_product', CAST(product_id AS VARCHAR), count(*) FROM l
WHERE product_id NOT IN (SELECT product_id FROM staged_products WHERE product_id IS NOT NULL)
GROUP BY product_id
"""


def _duplicates_sql(table: str, content: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, load_date, CAST(sum(copies - 1) AS BIGINT) AS retry_copies,
           count(*) FILTER (WHERE first_load < load_date) AS replayed_rows
    FROM (SELECT *, min(load_date) OVER (PARTITION BY {content}) AS first_load
          FROM (SELECT {content}, load_date, count(*) AS copies FROM {table} GROUP BY ALL) g) f
    GROUP BY load_date HAVING sum(copies - 1) > 0 OR count(*) FILTER (WHERE first_load < load_date) > 0
    """


DUPLICATE_STAGED_ROWS_SQL = " UNION ALL ".join([
    _duplicates_sql("staged_customers",
                    "customer_id, first_name, last_name, email, address, membership_tier, last_updated"),
    _duplicates_sql("staged_products", "product_id, product_name, category, price, last_updated"),
    _duplicates_sql("staged_orders", "order_id, customer_id, order_date, total_amount"),
    _duplicates_sql("staged_order_details", "order_id, product_id, quantity, unit_price"),
])

LATEST_HEADER_SQL = """
SELECT order_id, customer_id, order_date, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY first_load DESC, total_amount DESC NULLS LAST,
                               customer_id DESC NULLS LAST, order_date DESC NULLS LAST) AS pick
  FROM (SELECT order_id, customer_id, order_date, total_amount, min(load_date) AS first_load
        FROM staged_orders WHERE order_id IS NOT NULL GROUP BY 1, 2, 3, 4) d) r
WHERE pick = 1
"""

ORDER_LINE_TOTALS_SQL = """
SELECT order_id, CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS computed, count(*) AS n
FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM staged_order_details
      WHERE order_id IS NOT NULL) l GROUP BY 1
"""

ORDER_TOTAL_MISMATCH_SQL = f"""
WITH h AS ({LATEST_HEADER_SQL}), t AS ({ORDER_LINE_TOTALS_SQL})
SELECT h.order_id, h.total_amount AS stored_total,
       coalesce(t.computed, CAST(0 AS DECIMAL(38,2))) AS computed_total,
       CAST(h.total_amount - coalesce(t.computed, 0) AS DECIMAL(38,2)) AS difference,
       coalesce(t.n, 0) AS lines
FROM h LEFT JOIN t USING (order_id)
WHERE h.total_amount IS NULL OR h.total_amount <> coalesce(t.computed, 0)
"""

REFRESH_ORDER_TOTALS_SQL = f"""
WITH h AS ({LATEST_HEADER_SQL}), t AS ({ORDER_LINE_TOTALS_SQL})
SELECT h.order_id, h.customer_id, epoch_ms(h.order_date) AS order_date,
       CASE WHEN t.order_id IS NOT NULL THEN CAST(t.computed AS DECIMAL(10,2)) ELSE h.total_amount END AS total_amount
FROM h LEFT JOIN t USING (order_id)
"""

QUARANTINE_INVALID_ROWS_SQL = """
SELECT table_name, load_date, rule, count(*) AS rows FROM (
  SELECT 'staged_customers' AS table_name, load_date,
         CASE WHEN last_updated IS NULL THEN 'null_timestamp' WHEN customer_id IS NULL THEN 'null_key' END AS rule
  FROM staged_customers
  UNION ALL
  SELECT 'staged_products', load_date,
         CASE WHEN last_updated IS NULL THEN 'null_timestamp' WHEN product_id IS NULL THEN 'null_key' END
  FROM staged_products
  UNION ALL
  SELECT 'staged_orders', load_date,
         CASE WHEN customer_id IS NULL THEN 'null_customer' WHEN order_date IS NULL THEN 'null_order_date'
              WHEN order_id IS NULL THEN 'null_key' END
  FROM staged_orders
  UNION ALL
  SELECT 'staged_order_details', load_date,
         CASE WHEN order_id IS NULL OR product_id IS NULL THEN 'null_key' END
  FROM staged_order_details) r
WHERE rule IS NOT NULL GROUP BY 1, 2, 3
"""


def _late_sql(table: str, entity: str, key: str, attrs: str) -> str:
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in [key, *attrs.split(", "), "last_updated"])
    return f"""
    SELECT '{entity}' AS entity, {key} AS key_id, epoch_ms(last_updated) AS last_updated, load_date,
           epoch_ms(newest_before) AS newest_before, kind
    FROM (
      SELECT r.*,
        (SELECT max(s.last_updated) FROM {table} s WHERE s.{key} = r.{key} AND s.load_date < r.load_date
           AND s.last_updated IS NOT NULL) AS newest_before,
        CASE WHEN EXISTS (SELECT 1 FROM {table} s WHERE s.load_date < r.load_date AND {same})
             THEN 'replay' ELSE 'late' END AS kind
      FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL AND last_updated IS NOT NULL) r) p
    WHERE last_updated <= newest_before
    """


LATE_DIMENSION_WRITES_SQL = (
    _late_sql("staged_customers", "customer", "customer_id",
              "first_name, last_name, email, address, membership_tier")
    + " UNION ALL " + _late_sql("staged_products", "product", "product_id", "product_name, category, price"))

BACKDATED_ORDERS_SQL = """
WITH h AS (
  SELECT order_id, customer_id, order_date, total_amount, min(load_date) AS load_date
  FROM staged_orders GROUP BY 1, 2, 3, 4
), pb AS (SELECT load_date AS ld, max(order_date) AS bmax FROM staged_orders GROUP BY 1),
o AS (
  SELECT h.*, (SELECT max(bmax) FROM pb WHERE pb.ld < h.load_date) AS mark,
         date_diff('day', CAST(order_date AS DATE), CAST(load_date AS DATE)) AS lag
  FROM h WHERE load_date > '2024-01-01'
)
SELECT order_id, epoch_ms(order_date) AS order_date, load_date, CAST(lag AS INTEGER) AS lag_days,
       coalesce(order_date <= mark, false) AS missed_by_date_mark
FROM o WHERE lag > 1
"""

CUSTOMER_VERSION_AT_ORDER_SQL = f"""
WITH h AS ({LATEST_HEADER_SQL}), c AS ({CUSTOMER_HISTORY_SQL})
SELECT h.order_id, h.customer_id, epoch_ms(h.order_date) AS order_date, c.surrogate_key, c.membership_tier
FROM h LEFT JOIN c ON c.customer_id = h.customer_id AND c.effective_date <= epoch_ms(h.order_date)
                  AND epoch_ms(h.order_date) < c.expiry_date
"""

LINE_PRICE_VS_LIST_SQL = f"""
WITH h AS ({LATEST_HEADER_SQL}), p AS ({PRODUCT_HISTORY_SQL}),
l AS (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM staged_order_details WHERE order_id IS NOT NULL)
SELECT l.order_id, l.product_id, l.quantity, l.unit_price, p.price AS list_price,
       CAST(p.price - l.unit_price AS DECIMAL(11,2)) AS discount
FROM l JOIN h ON h.order_id = l.order_id
LEFT JOIN p ON p.product_id = l.product_id AND p.effective_date <= epoch_ms(h.order_date)
           AND epoch_ms(h.order_date) < p.expiry_date
"""

LATEST_LOAD_SQL = """(SELECT max(load_date) FROM (
  SELECT load_date FROM staged_customers UNION ALL SELECT load_date FROM staged_products
  UNION ALL SELECT load_date FROM staged_orders UNION ALL SELECT load_date FROM staged_order_details) a)"""

FACT_SALES_INCREMENTAL_SQL = f"""
SELECT {FACT_COLUMNS_SQL} FROM ({BOUND_FACT_SQL}) f WHERE load_date = {LATEST_LOAD_SQL}
"""

FACT_SALES_CURRENT_ONLY_SQL = f"""
WITH cust AS ({CUSTOMER_HISTORY_SQL}), prod AS ({PRODUCT_HISTORY_SQL}),
lines AS (
  SELECT order_id, product_id, quantity, unit_price, min(load_date) AS load_date, row_number() OVER () AS line_no
  FROM staged_order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  GROUP BY order_id, product_id, quantity, unit_price
), heads AS (
  SELECT order_id, customer_id, order_date, total_amount, min(load_date) AS first_load
  FROM staged_orders WHERE order_id IS NOT NULL GROUP BY 1, 2, 3, 4
), lh AS (
  SELECT l.*, h.customer_id, epoch_ms(h.order_date) AS order_ms, h.total_amount,
         row_number() OVER (PARTITION BY l.line_no ORDER BY h.first_load DESC, h.total_amount DESC NULLS LAST,
                            h.customer_id DESC NULLS LAST, h.order_date DESC NULLS LAST) AS pick
  FROM lines l JOIN heads h ON h.order_id = l.order_id AND h.first_load <= l.load_date
)
SELECT lh.order_id, c.surrogate_key AS customer_surrogate_key, p.surrogate_key AS product_surrogate_key,
       order_ms AS order_date, quantity, unit_price, total_amount,
       lpad(CAST(year(make_timestamp(order_ms * 1000)) AS VARCHAR), 4, '0') AS order_year, lh.load_date
FROM lh JOIN cust c ON c.customer_id = lh.customer_id AND c.is_active AND c.effective_date <= order_ms
                    AND order_ms < c.expiry_date
        JOIN prod p ON p.product_id = lh.product_id AND p.is_active AND p.effective_date <= order_ms
                    AND order_ms < p.expiry_date
WHERE pick = 1
"""

REVENUE_AROUND_TIER_CHANGE_SQL = f"""
WITH ch AS ({TIER_CHANGES_SQL}),
po AS (SELECT customer_id, order_id, order_date, sum(coalesce(quantity * unit_price, 0)) AS rev
       FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2, 3)
SELECT ch.customer_id, ch.changed_at, ch.old_tier, ch.new_tier,
  CAST(coalesce(sum(rev) FILTER (WHERE order_date < changed_at), 0) AS DECIMAL(38,2)) AS revenue_before,
  CAST(coalesce(sum(rev) FILTER (WHERE order_date >= changed_at), 0) AS DECIMAL(38,2)) AS revenue_after,
  count(DISTINCT order_id) FILTER (WHERE order_date < changed_at) AS orders_before,
  count(DISTINCT order_id) FILTER (WHERE order_date >= changed_at) AS orders_after
FROM ch LEFT JOIN po ON po.customer_id = ch.customer_id
  AND po.order_date >= ch.changed_at - CAST(90 AS BIGINT) * 86400000
  AND po.order_date < ch.changed_at + CAST(90 AS BIGINT) * 86400000
GROUP BY 1, 2, 3, 4
"""

PRICE_CHANGE_UNITS_EFFECT_SQL = f"""
WITH ch AS ({PRICE_CHANGES_SQL}), f AS ({BOUND_FACT_SQL})
SELECT ch.product_id, ch.changed_at, ch.old_price, ch.new_price,
  CAST(coalesce(sum(quantity) FILTER (WHERE order_date < changed_at), 0) AS BIGINT) AS units_before,
  CAST(coalesce(sum(quantity) FILTER (WHERE order_date >= changed_at), 0) AS BIGINT) AS units_after
FROM ch LEFT JOIN f ON f.product_id = ch.product_id
  AND f.order_date >= ch.changed_at - CAST(30 AS BIGINT) * 86400000
  AND f.order_date < ch.changed_at + CAST(30 AS BIGINT) * 86400000
GROUP BY 1, 2, 3, 4
"""

# The stored fact of every load, as the backfill and the streaming append leave it.
FACT_SQL = f"SELECT {FACT_COLUMNS_SQL} FROM ({BOUND_FACT_SQL}) f"

DAILY_REVENUE_BY_TIER_SQL = f"""
SELECT strftime(make_timestamp(order_date * 1000), '%Y-%m-%d') AS order_day,
       lower(trim(membership_tier)) AS tier, {REVENUE} AS revenue, count(*) AS lines
FROM ({BOUND_FACT_SQL}) f GROUP BY 1, 2
"""


def _initial_history_sql(table: str, key: str, attrs: str) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs.split(", "))
    return f"""
    WITH c AS (SELECT *, row_number() OVER (PARTITION BY {key}, last_updated ORDER BY {order}) AS pick
               FROM {table} WHERE load_date = '2024-01-01' AND {key} IS NOT NULL AND last_updated IS NOT NULL)
    SELECT CAST(row_number() OVER (ORDER BY {key}, last_updated) AS BIGINT) AS surrogate_key, {key}, {attrs},
           epoch_ms(last_updated) AS effective_date,
           CAST(coalesce(epoch_ms(lead(last_updated) OVER (PARTITION BY {key} ORDER BY last_updated)),
                         253402214400000) AS BIGINT) AS expiry_date,
           lead(last_updated) OVER (PARTITION BY {key} ORDER BY last_updated) IS NULL AS is_active,
           load_date
    FROM c WHERE pick = 1
    """


SCD2_INITIAL_CUSTOMERS_SQL = _initial_history_sql(
    "staged_customers", "customer_id", "first_name, last_name, email, address, membership_tier")
SCD2_INITIAL_PRODUCTS_SQL = _initial_history_sql("staged_products", "product_id", "product_name, category, price")


def _growth_sql(history_sql: str, entity: str, key: str) -> str:
    return f"""
    WITH h AS (SELECT *, lead(load_date) OVER (PARTITION BY {key} ORDER BY effective_date) AS next_load
               FROM ({history_sql}) d),
    o AS (SELECT load_date, count(*) AS n FROM h GROUP BY 1),
    f AS (SELECT load_date, count(*) AS n FROM (SELECT {key}, min(load_date) AS load_date FROM h GROUP BY 1) x GROUP BY 1),
    c AS (SELECT next_load AS load_date, count(*) AS n FROM h WHERE next_load IS NOT NULL GROUP BY 1),
    d AS (SELECT load_date FROM o UNION SELECT load_date FROM f UNION SELECT load_date FROM c)
    SELECT '{entity}' AS entity, d.load_date, coalesce(o.n, 0) AS versions_opened,
           coalesce(f.n, 0) AS keys_first_seen, coalesce(c.n, 0) AS versions_closed
    FROM d LEFT JOIN o USING (load_date) LEFT JOIN f USING (load_date) LEFT JOIN c USING (load_date)
    """


DIMENSION_GROWTH_SQL = (f"SELECT * FROM ({_growth_sql(CUSTOMER_HISTORY_SQL, 'customer', 'customer_id')}) a "
                        f"UNION ALL SELECT * FROM ({_growth_sql(PRODUCT_HISTORY_SQL, 'product', 'product_id')}) b")

# ---- corrections and exports -------------------------------------------------

CUSTOMER_HISTORY_WITHOUT_REWRITES_SQL = f"""
WITH v AS (
  SELECT *, lag((first_name, last_name, email, address, membership_tier)) OVER w
              IS DISTINCT FROM (first_name, last_name, email, address, membership_tier) AS changed,
         row_number() OVER w AS n
  FROM ({CUSTOMER_HISTORY_SQL}) d WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)
), k AS (SELECT * FROM v WHERE changed OR n = 1)
SELECT row_number() OVER (ORDER BY load_date, customer_id, effective_date) AS surrogate_key, customer_id,
       first_name, last_name, email, address, membership_tier, effective_date,
       coalesce(lead(effective_date) OVER w, 253402214400000) AS expiry_date,
       lead(effective_date) OVER w IS NULL AS is_active, load_date
FROM k WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date)
"""


def _deletions_sql(history: str, entity: str) -> str:
    key = f"{entity}_id"
    return f"""
SELECT '{entity}' AS entity, surrogate_key, key_id, effective_date, coalesce(d, expiry_date) AS expiry_date,
       is_active AND d IS NULL AS is_active, d IS NOT NULL AS closed_by_deletion
FROM (SELECT h.*, h.{key} AS key_id,
             (SELECT min(epoch_ms(x.deleted_at)) FROM staged_{entity}_deletes x
              WHERE x.{key} = h.{key} AND epoch_ms(x.deleted_at) > h.effective_date
                AND epoch_ms(x.deleted_at) < h.expiry_date) AS d
      FROM ({history}) h) q"""


SOURCE_DELETIONS_SQL = (_deletions_sql(CUSTOMER_HISTORY_SQL, "customer") + " UNION ALL "
                        + _deletions_sql(PRODUCT_HISTORY_SQL, "product"))

ERASED_CUSTOMERS_SQL = f"""
WITH gone AS (
  SELECT customer_id FROM staged_customer_deletes d WHERE deleted_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM staged_customers c WHERE c.customer_id = d.customer_id AND c.last_updated >= d.deleted_at)
), h AS (SELECT *, customer_id IN (SELECT customer_id FROM gone) AS erased FROM ({CUSTOMER_HISTORY_SQL}) d)
SELECT surrogate_key, customer_id, CASE WHEN NOT erased THEN first_name END AS first_name,
       CASE WHEN NOT erased THEN last_name END AS last_name, CASE WHEN NOT erased THEN email END AS email,
       CASE WHEN NOT erased THEN address END AS address, membership_tier, effective_date, expiry_date,
       is_active, load_date, erased
FROM h
"""

RESTATED_LINES_SQL = f"""
SELECT * FROM ({LINES_WITH_HEADERS}
SELECT order_id, product_id, quantity, unit_price, load_date, order_ms AS order_date,
  (SELECT max(v.effective_date) FROM cust v WHERE v.customer_id = lh.customer_id AND v.load_date <= lh.load_date
     AND v.effective_date <= lh.order_ms) AS customer_from,
  (SELECT max(epoch_ms(c.last_updated)) FROM staged_customers c WHERE c.customer_id = lh.customer_id
     AND epoch_ms(c.last_updated) <= lh.order_ms) AS new_customer_from,
  (SELECT max(v.effective_date) FROM prod v WHERE v.product_id = lh.product_id AND v.load_date <= lh.load_date
     AND v.effective_date <= lh.order_ms) AS product_from,
  (SELECT max(epoch_ms(p.last_updated)) FROM staged_products p WHERE p.product_id = lh.product_id
     AND epoch_ms(p.last_updated) <= lh.order_ms) AS new_product_from
FROM lh WHERE pick = 1) x
WHERE customer_from IS DISTINCT FROM new_customer_from OR product_from IS DISTINCT FROM new_product_from
"""

UNMATCHED_LINES_BY_REASON_SQL = f"""
SELECT load_date, reason, count(*) AS lines,
       CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS revenue
FROM ({UNMATCHED_LINES_SQL}) u GROUP BY 1, 2
"""

SALES_FLAT_SQL = f"""
SELECT order_id, make_timestamp(order_date * 1000) AS ordered_at, f.customer_id,
       lower(trim(membership_tier)) AS tier_at_sale, tier_now, f.product_id, p.product_name,
       lower(trim(f.category)) AS category, list_price, quantity, unit_price,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS amount, order_year, f.load_date
FROM ({BOUND_FACT_SQL}) f JOIN ({PRODUCT_HISTORY_SQL}) p ON p.surrogate_key = f.product_surrogate_key
LEFT JOIN {CURRENT_TIER} c ON c.cid = f.customer_id
"""

PUBLISHED_TABLES_SQL = f"""
SELECT 'dim_customers' AS table_name, load_date, count(*) AS rows, count(*) FILTER (is_active) AS active_rows
FROM ({CUSTOMER_HISTORY_SQL}) d GROUP BY load_date
UNION ALL SELECT 'dim_products', load_date, count(*), count(*) FILTER (is_active)
FROM ({PRODUCT_HISTORY_SQL}) d GROUP BY load_date
UNION ALL SELECT 'fact_sales', load_date, count(*), NULL FROM ({BOUND_FACT_SQL}) f GROUP BY load_date
"""

# Dropped lines tried again with the newest header of their order and every version there is.
RECOVERED_LINES_SQL = f"""
WITH cust AS ({CUSTOMER_HISTORY_SQL}), prod AS ({PRODUCT_HISTORY_SQL}), waiting AS ({UNMATCHED_LINES_SQL}),
heads AS ({LATEST_HEADER_SQL})
SELECT w.order_id, c.surrogate_key AS customer_surrogate_key, p.surrogate_key AS product_surrogate_key,
       epoch_ms(h.order_date) AS order_date, quantity, unit_price, h.total_amount,
       lpad(CAST(year(h.order_date) AS VARCHAR), 4, '0') AS order_year, w.load_date, reason
FROM waiting w JOIN heads h ON h.order_id = w.order_id
JOIN cust c ON c.customer_id = h.customer_id AND c.effective_date <= epoch_ms(h.order_date)
           AND epoch_ms(h.order_date) < c.expiry_date
JOIN prod p ON p.product_id = w.product_id AND p.effective_date <= epoch_ms(h.order_date)
           AND epoch_ms(h.order_date) < p.expiry_date
"""


def _without_batch(sql: str, load: str) -> str:
    """``sql`` as if one batch had never landed in any staged table."""
    tables = ("staged_customers", "staged_products", "staged_orders", "staged_order_details")
    for table in tables:
        sql = sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE load_date <> '{load}')")
    return sql


# The whole fact without one batch, each version named by its key and start.
WITHDRAWN_LOAD_SQL = _without_batch(f"""
SELECT order_id, f.customer_id, c.effective_date AS customer_from, f.product_id, p.effective_date AS product_from,
       order_date, quantity, unit_price, total_amount, order_year, f.load_date
FROM ({BOUND_FACT_SQL}) f JOIN ({CUSTOMER_HISTORY_SQL}) c ON c.surrogate_key = f.customer_surrogate_key
JOIN ({PRODUCT_HISTORY_SQL}) p ON p.surrogate_key = f.product_surrogate_key
""", "2025-06-01")

# Every customer and month: the version valid at the month's end, and the fact rows up to there.
CUSTOMER_MONTHS_SQL = f"""
WITH f AS (SELECT customer_id, order_id, order_date, coalesce(quantity * unit_price, 0) AS amount FROM ({BOUND_FACT_SQL}) x),
ends AS (SELECT strftime(m, '%Y-%m') AS month, epoch_ms(m) AS a, epoch_ms(m + INTERVAL 1 MONTH) AS t
         FROM generate_series(TIMESTAMP '2021-06-01', TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) s(m)),
held AS (SELECT month, a, t, customer_id, lower(trim(membership_tier)) AS tier FROM ends
         JOIN ({CUSTOMER_HISTORY_SQL}) c ON c.effective_date <= t AND t < c.expiry_date)
SELECT month, held.customer_id, any_value(tier) AS tier, count(DISTINCT order_id) FILTER (order_date >= a) AS orders,
       CAST(coalesce(sum(amount) FILTER (order_date >= a), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS revenue_to_date, max(order_date) AS last_order
FROM held LEFT JOIN f ON f.customer_id = held.customer_id AND f.order_date < t
GROUP BY month, held.customer_id
"""


def _newest_write_sql(table: str, key: str, attributes: str) -> str:
    """For each line: attributes of the newest write, whichever batch delivered it, that is no later than the order."""
    order = ", ".join(f"w.{a} DESC NULLS LAST" for a in attributes.split(", "))
    return (f"SELECT line_no, w.*, row_number() OVER (PARTITION BY line_no ORDER BY w.last_updated DESC, {order}) AS pick "
            f"FROM l JOIN {table} w ON w.{key} = l.{key} AND epoch_ms(w.last_updated) <= l.order_ms")


TOTALS_BY_MONTH = """SELECT strftime(make_timestamp(order_ms * 1000), '%Y-%m') AS order_month, lower(trim(membership_tier)) AS tier,
  lower(trim(category)) AS category, count(*) AS lines, CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(38,2)) AS revenue"""

RESTATED_TOTALS_SQL = f"""
WITH l AS (
  SELECT d.*, h.customer_id, epoch_ms(h.order_date) AS order_ms, row_number() OVER () AS line_no
  FROM (SELECT DISTINCT order_id, product_id, quantity, unit_price FROM staged_order_details) d
  JOIN ({LATEST_HEADER_SQL}) h USING (order_id)
), c AS ({_newest_write_sql("staged_customers", "customer_id", "first_name, last_name, email, address, membership_tier")}),
p AS ({_newest_write_sql("staged_products", "product_id", "product_name, category, price")}),
a AS ({TOTALS_BY_MONTH} FROM (SELECT *, order_date AS order_ms FROM ({BOUND_FACT_SQL}) b) f GROUP BY 1, 2, 3),
b AS ({TOTALS_BY_MONTH} FROM l JOIN (SELECT line_no, membership_tier FROM c WHERE pick = 1) USING (line_no)
      JOIN (SELECT line_no, category FROM p WHERE pick = 1) USING (line_no) GROUP BY 1, 2, 3)
SELECT coalesce(a.order_month, b.order_month) AS order_month, coalesce(a.tier, b.tier) AS tier,
       coalesce(a.category, b.category) AS category, coalesce(a.lines, 0) AS lines_loaded, coalesce(b.lines, 0) AS lines_corrected,
       coalesce(a.revenue, 0) AS revenue_loaded, coalesce(b.revenue, 0) AS revenue_corrected
FROM a FULL JOIN b ON a.order_month = b.order_month AND a.tier IS NOT DISTINCT FROM b.tier AND a.category IS NOT DISTINCT FROM b.category
"""

# Every month's window: three months before it to three after it.
TIER_CHANGE_EFFECT_SQL = f"""
WITH f AS (SELECT customer_id, order_date, coalesce(quantity * unit_price, 0) AS amount FROM ({BOUND_FACT_SQL}) x),
ch AS (SELECT customer_id, changed_at, old_tier, new_tier FROM ({TIER_CHANGES_SQL}) t),
v AS (SELECT customer_id, effective_date, expiry_date, lower(trim(membership_tier)) AS tier FROM ({CUSTOMER_HISTORY_SQL}) c),
w AS (SELECT strftime(m, '%Y-%m') AS month, epoch_ms(m - INTERVAL 3 MONTH) AS a, epoch_ms(m) AS b, epoch_ms(m + INTERVAL 1 MONTH) AS c,
             epoch_ms(m + INTERVAL 4 MONTH) AS d FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH) s(m)),
g AS (SELECT month, a, b, c, d, customer_id, tier,
        (SELECT count(*) FROM ch WHERE ch.customer_id = v.customer_id AND changed_at >= a AND changed_at < d) AS n,
        coalesce((SELECT sum(CASE WHEN order_date >= c THEN amount WHEN order_date < b THEN -amount ELSE 0 END) FROM f
                  WHERE f.customer_id = v.customer_id AND order_date >= a AND order_date < d), 0) AS gain
      FROM w JOIN v ON effective_date < a AND a <= expiry_date),
mv AS (SELECT month, old_tier, new_tier, count(*) AS movers, CAST(sum(gain) AS DOUBLE) / count(*) AS mover_gain
       FROM g JOIN ch ON ch.customer_id = g.customer_id AND changed_at >= b AND changed_at < c WHERE n = 1 GROUP BY ALL),
pr AS (SELECT month, tier, count(*) AS peers, CAST(sum(gain) AS DOUBLE) / count(*) AS peer_gain FROM g WHERE n = 0 GROUP BY ALL)
SELECT mv.month, old_tier, new_tier, movers, coalesce(peers, 0) AS peers, mover_gain, peer_gain, mover_gain - peer_gain AS effect
FROM mv LEFT JOIN pr ON pr.month = mv.month AND pr.tier IS NOT DISTINCT FROM mv.old_tier
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM staged_order_details WHERE quantity > 0),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_both, any_value(p.orders) AS orders_a,
       any_value(q.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (any_value(p.orders) * any_value(q.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n p ON p.product_id = x.product_id JOIN n q ON q.product_id = y.product_id GROUP BY 1, 2
"""
