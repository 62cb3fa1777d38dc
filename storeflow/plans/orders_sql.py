"""Reference SQL (DuckDB dialect) for the landed-order queries.

Pages are parsed with DuckDB's JSON functions: a body that is not valid JSON
or has no ``orders`` array gives no orders.
"""

# One row per landed order occurrence, with its JSON and position.
ORDERS_CTE = """
pages AS (
    SELECT landing_id, landed_at, http_status, TRY_CAST(json_extract(body, '$.has_next_item') AS BOOLEAN) AS hni,
           json_extract(body, '$.orders[*]') AS arr
    FROM pos_landing
    WHERE endpoint = 'orders' AND json_valid(body) AND json_type(body, '$.orders') = 'ARRAY'
), orders AS (
    SELECT landing_id, landed_at, http_status, hni, unnest(arr) AS o, unnest(range(len(arr))) AS order_pos
    FROM pages
)"""

# One row per order line with its position.
LINES_CTE = ORDERS_CTE + """, lines AS (
    SELECT landing_id, order_pos, landed_at, http_status, o,
           unnest(json_extract(o, '$.order_details[*]')) AS d,
           unnest(range(len(json_extract(o, '$.order_details[*]')))) AS line_pos
    FROM orders WHERE json_type(o, '$.order_details') = 'ARRAY'
)"""


def _dec(expr: str, t: str = "DECIMAL(18, 6)") -> str:
    return f"CAST({expr} AS {t})"


TENDER = """coalesce(list_sum(list_transform(list_filter(json_extract(o, '$.transactions[*]'),
                  lambda t: t ->> 'gateway' = '{gw}'), lambda t: coalesce(CAST(t ->> 'amount' AS DECIMAL(18, 6)), 0))), 0)"""
ELIGIBLE = """coalesce(len(list_filter(json_extract(o, '$.order_details[*]'),
                  lambda x: CAST(x ->> 'base_price' AS DECIMAL(18, 6)) > 1)), 0)"""

ORDER_PAGES_SCAN_SQL = "WITH " + ORDERS_CTE + """
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, hni AS has_next_item, o ->> 'order_id' AS order_id,
       CAST(o ->> 'order_date' AS TIMESTAMP) AS order_date, CAST(o ->> 'modified_at' AS TIMESTAMP) AS modified_at,
       o ->> 'outlet_name' AS outlet_name,
       CASE WHEN json_type(o, '$.order_details') = 'ARRAY'
            THEN CAST(json_array_length(o, '$.order_details') AS INTEGER) END AS line_count
FROM orders"""

ORDERS_IN_WINDOW_SQL = "WITH " + ORDERS_CTE + """
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, o ->> 'order_id' AS order_id,
       CAST(o ->> 'modified_at' AS TIMESTAMP) AS modified_at
FROM orders
WHERE CAST(o ->> 'modified_at' AS TIMESTAMP) >= TIMESTAMP '2024-01-15 00:00:00'
  AND CAST(o ->> 'modified_at' AS TIMESTAMP) < TIMESTAMP '2024-01-16 00:00:00'"""

ORDER_TENDER_TOTALS_SQL = "WITH " + ORDERS_CTE + f"""
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, o ->> 'order_id' AS order_id,
       CAST({TENDER.format(gw='points')} AS DECIMAL(18, 6)) AS points,
       CAST({TENDER.format(gw='voucher')} AS DECIMAL(18, 6)) AS voucher,
       CAST({ELIGIBLE} AS INTEGER) AS eligible_lines
FROM orders"""

ORDER_LINES_FLATTEN_SQL = "WITH " + LINES_CTE + f"""
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, CAST(line_pos AS INTEGER) AS line_pos,
       o ->> 'order_id' AS order_id, d ->> 'order_detail_id' AS order_detail_id, d ->> 'product_id' AS product_id,
       d ->> 'product_name' AS product_name, d ->> 'sku' AS sku,
       {_dec("d ->> 'quantity'")} AS quantity, {_dec("d ->> 'base_price'")} AS base_price,
       {_dec("d ->> 'total_order_amount'")} AS total_order_amount_detail,
       {_dec("d ->> 'subtotal'")} AS subtotal_detail, {_dec("d ->> 'discount_amount'")} AS discount_amount,
       CAST(coalesce({_dec("d ->> 'discount_percentage'", "DECIMAL(5, 2)")}, 0) AS DECIMAL(5, 2))
           AS discount_percentage_detail,
       {_dec("d ->> 'discount_order_amount'")} AS discount_order_amount,
       {_dec("d ->> 'tax_percentage'", "DECIMAL(5, 2)")} AS tax_percentage,
       {_dec("d ->> 'tax_amount'")} AS tax_amount,
       {_dec("o ->> 'total_order_amount'")} AS total_order_amount_header,
       {_dec("o ->> 'subtotal'")} AS subtotal_header
FROM lines"""

TENDER_PRORATION_SQL = "WITH " + LINES_CTE + f""", x AS (
    SELECT *, {TENDER.format(gw='points')} AS pts, {TENDER.format(gw='voucher')} AS vch, {ELIGIBLE} AS n,
           CAST(d ->> 'base_price' AS DECIMAL(18, 6)) > 1 AS ok
    FROM lines
)
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, CAST(line_pos AS INTEGER) AS line_pos,
       d ->> 'order_detail_id' AS order_detail_id,
       CAST(CASE WHEN ok AND n > 0 THEN round(CAST(pts AS DECIMAL(38, 12)) / n, 6) ELSE 0 END AS DECIMAL(18, 6))
           AS amount_point,
       CAST(CASE WHEN ok AND n > 0 THEN round(CAST(vch AS DECIMAL(38, 12)) / n, 6) ELSE 0 END AS DECIMAL(18, 6))
           AS amount_voucher
FROM x"""

NEW_ORDERS_SQL = "WITH " + ORDERS_CTE + """
SELECT o ->> 'order_id' AS order_id, count(*) AS landings,
       arg_min(landing_id, struct_pack(t := landed_at, l := landing_id)) AS first_landing_id
FROM orders
WHERE o ->> 'order_id' IS NOT NULL
  AND o ->> 'order_id' NOT IN (SELECT order_id FROM staged_lines WHERE order_id IS NOT NULL)
GROUP BY 1"""

API_RESULTS_SQL = """
WITH r AS (
    SELECT landing_id, endpoint, json_valid(body) AS ok,
           CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.status') AS BOOLEAN) END AS status,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.error_message') END AS err,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN endpoint = 'promotions' THEN json_extract(body, '$.promotions[*]')
                ELSE json_extract(body, '$.products[*]') END AS items
    FROM pos_landing WHERE endpoint IN ('products/create', 'products/update', 'promotions')
), hit AS (
    SELECT landing_id, endpoint, status, err, unnest(items) AS it, unnest(range(len(items))) AS item_pos
    FROM r WHERE len(items) > 0
)
SELECT landing_id, endpoint, CAST(item_pos AS INTEGER) AS item_pos,
       CASE WHEN endpoint = 'promotions' THEN it ->> 'promotion_id' ELSE it ->> 'product_id' END AS item_id,
       CASE WHEN endpoint = 'promotions' THEN it ->> 'promotion_title' ELSE it ->> 'sku' END AS item_name,
       CASE WHEN endpoint = 'promotions' THEN coalesce(status, FALSE) AND (it ->> 'error_message') IS NULL
            ELSE (it ->> 'error_message') IS NULL END AS success,
       coalesce(it ->> 'error_message', err) AS error_message
FROM hit
UNION ALL
SELECT landing_id, endpoint, NULL, NULL, NULL, FALSE, err FROM r WHERE items IS NULL OR len(items) = 0"""

# The 24 cleaned header fields of an order JSON ``o``.
HEADER_COLUMNS = """o ->> 'order_id' AS order_id, o ->> 'order_reference' AS order_reference,
       CAST(o ->> 'order_date' AS TIMESTAMP) AS order_date, o ->> 'outlet_id' AS outlet_id,
       o ->> 'outlet_name' AS outlet_name, o ->> 'outlet_code' AS outlet_code,
       nullif(o ->> 'customer_id', '') AS customer_id,
       coalesce(nullif(o ->> 'customer_first_name', ''), '') AS customer_first_name,
       coalesce(nullif(o ->> 'customer_last_name', ''), '') AS customer_last_name,
       coalesce(nullif(o ->> 'customer_phone_number', ''), '') AS customer_phone_number,
       coalesce(nullif(o ->> 'customer_email', ''), '') AS customer_email,
       CAST(o ->> 'total_order_amount' AS DECIMAL(18, 6)) AS total_order_amount_header,
       CAST(coalesce(CAST(o ->> 'discount_percentage' AS DECIMAL(5, 2)), 0) AS DECIMAL(5, 2))
           AS discount_percentage_header,
       CAST(o ->> 'total_discount_amount' AS DECIMAL(18, 6)) AS total_discount_amount,
       CAST(o ->> 'total_promotion_amount' AS DECIMAL(18, 6)) AS total_promotion_amount,
       CAST(o ->> 'subtotal' AS DECIMAL(18, 6)) AS subtotal_header,
       CAST(o ->> 'total_tax_amount' AS DECIMAL(18, 6)) AS total_tax_amount,
       CAST(o ->> 'total_additional_final_amount' AS DECIMAL(18, 6)) AS total_additional_final_amount,
       CAST(o ->> 'total_additional_subtotal_amount' AS DECIMAL(18, 6)) AS total_additional_subtotal_amount,
       CAST(o ->> 'total_additional_order_amount' AS DECIMAL(18, 6)) AS total_additional_order_amount,
       CAST(o ->> 'rounding_amount' AS DECIMAL(18, 6)) AS rounding_amount,
       CAST(o ->> 'total_amount' AS DECIMAL(18, 6)) AS total_amount,
       CAST(coalesce(CAST(o ->> 'total_bonus' AS DECIMAL(18, 6)), 0) AS DECIMAL(18, 6)) AS total_bonus,
       CAST(o ->> 'buying_price' AS DECIMAL(18, 6)) AS buying_price"""

ORDER_HEADER_CLEAN_SQL = "WITH " + ORDERS_CTE + f"""
SELECT landing_id, CAST(order_pos AS INTEGER) AS order_pos, {HEADER_COLUMNS}
FROM orders"""

ORDER_INGEST_SQL = "WITH " + ORDERS_CTE + f""", firsts AS (
    SELECT * FROM orders WHERE http_status = 200 AND o ->> 'order_id' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o ->> 'order_id' ORDER BY landed_at, landing_id, order_pos) = 1
), fresh AS (
    SELECT * FROM firsts
    WHERE o ->> 'order_id' NOT IN (SELECT order_id FROM staged_lines WHERE order_id IS NOT NULL)
), lines AS (
    SELECT o, unnest(json_extract(o, '$.order_details[*]')) AS d
    FROM fresh WHERE json_type(o, '$.order_details') = 'ARRAY'
), x AS (
    SELECT *, {TENDER.format(gw='points')} AS pts, {TENDER.format(gw='voucher')} AS vch, {ELIGIBLE} AS n,
           CAST(d ->> 'base_price' AS DECIMAL(18, 6)) > 1 AS ok
    FROM lines
)
SELECT {HEADER_COLUMNS},
       d ->> 'order_detail_id' AS order_detail_id, d ->> 'product_id' AS product_id,
       d ->> 'product_name' AS product_name, d ->> 'sku' AS sku,
       {_dec("d ->> 'quantity'")} AS quantity, {_dec("d ->> 'base_price'")} AS base_price,
       {_dec("d ->> 'total_order_amount'")} AS total_order_amount_detail,
       {_dec("d ->> 'subtotal'")} AS subtotal_detail, {_dec("d ->> 'discount_amount'")} AS discount_amount,
       CAST(coalesce({_dec("d ->> 'discount_percentage'", "DECIMAL(5, 2)")}, 0) AS DECIMAL(5, 2))
           AS discount_percentage_detail,
       {_dec("d ->> 'discount_order_amount'")} AS discount_order_amount,
       {_dec("d ->> 'tax_percentage'", "DECIMAL(5, 2)")} AS tax_percentage,
       {_dec("d ->> 'tax_amount'")} AS tax_amount,
       CAST(CASE WHEN ok AND n > 0 THEN round(CAST(pts AS DECIMAL(38, 12)) / n, 6) ELSE 0 END AS DECIMAL(18, 6))
           AS amount_point,
       CAST(CASE WHEN ok AND n > 0 THEN round(CAST(vch AS DECIMAL(38, 12)) / n, 6) ELSE 0 END AS DECIMAL(18, 6))
           AS amount_voucher
FROM x"""

# The latest landed version of each order.
LATEST_CTE = ORDERS_CTE + """, ranked AS (
    SELECT o ->> 'order_id' AS order_id, o, row_number() OVER (
               PARTITION BY o ->> 'order_id' ORDER BY CAST(o ->> 'modified_at' AS TIMESTAMP) DESC NULLS LAST,
               landed_at DESC, landing_id DESC, order_pos DESC) AS place
    FROM orders WHERE o ->> 'order_id' IS NOT NULL
), latest AS (SELECT order_id, o FROM ranked WHERE place = 1)"""

ORDER_CORRECTIONS_SQL = "WITH " + LATEST_CTE + """, landed AS (
    SELECT order_id, d ->> 'sku' AS sku, sum(coalesce(CAST(d ->> 'quantity' AS DECIMAL(18, 6)), 0)) AS q,
           sum(coalesce(CAST(d ->> 'subtotal' AS DECIMAL(18, 6)), 0)) AS a
    FROM (SELECT order_id, unnest(json_extract(o, '$.order_details[*]')) AS d FROM latest
          WHERE order_id IN (SELECT order_id FROM staged_lines)) GROUP BY ALL
), staged AS (
    SELECT order_id, sku, sum(coalesce(quantity, 0)) AS q, sum(coalesce(subtotal_detail, 0)) AS a
    FROM staged_lines WHERE order_id IN (SELECT order_id FROM latest) GROUP BY ALL
)
SELECT coalesce(l.order_id, s.order_id) AS order_id, coalesce(l.sku, s.sku) AS sku,
       CAST(coalesce(l.q, 0) AS DECIMAL(28, 6)) AS landed_qty, CAST(coalesce(s.q, 0) AS DECIMAL(28, 6)) AS staged_qty,
       CAST(coalesce(l.a, 0) AS DECIMAL(28, 6)) AS landed_amount, CAST(coalesce(s.a, 0) AS DECIMAL(28, 6)) AS staged_amount,
       coalesce(l.order_id, s.order_id) IN (SELECT order_id FROM staged_lines WHERE is_sync) AS posted
FROM landed l FULL JOIN staged s ON l.order_id = s.order_id AND l.sku IS NOT DISTINCT FROM s.sku
WHERE coalesce(l.q, 0) <> coalesce(s.q, 0) OR coalesce(l.a, 0) <> coalesce(s.a, 0)"""

STORE_DAY_SETTLEMENT_SQL = "WITH " + LATEST_CTE + f""", paid AS (
    SELECT CAST(CAST(o ->> 'order_date' AS TIMESTAMP) AS DATE) AS sales_date, o ->> 'outlet_name' AS outlet_name,
           coalesce(CAST(o ->> 'total_amount' AS DECIMAL(18, 6)), 0) AS total,
           {TENDER.format(gw='points')} AS points, {TENDER.format(gw='voucher')} AS voucher,
           coalesce(list_sum(list_transform(json_extract(o, '$.transactions[*]'),
                    lambda t: coalesce(CAST(t ->> 'amount' AS DECIMAL(18, 6)), 0))), 0) AS everything
    FROM latest
)
SELECT sales_date, outlet_name, count(*) AS orders, CAST(sum(total) AS DECIMAL(28, 6)) AS total,
       CAST(sum(points) AS DECIMAL(28, 6)) AS points, CAST(sum(voucher) AS DECIMAL(28, 6)) AS voucher,
       CAST(sum(everything - points - voucher) AS DECIMAL(28, 6)) AS other,
       CAST(sum(total - everything) AS DECIMAL(28, 6)) AS unpaid
FROM paid GROUP BY ALL"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, upper(rtrim(sku)) AS sku FROM staged_lines WHERE base_price > 1 AND quantity > 0),
each AS (SELECT sku, count(*) AS n FROM held GROUP BY sku)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders_both, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM held) / CAST(any_value(x.n) * any_value(y.n) AS DOUBLE) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku JOIN each x ON x.sku = a.sku JOIN each y ON y.sku = b.sku
GROUP BY a.sku, b.sku"""

DAILY_SALES_RUN_SQL = "WITH fresh_lines AS (" + ORDER_INGEST_SQL + """), opened AS (
    SELECT order_date, outlet_name, sku, base_price, subtotal_detail, false AS is_new FROM staged_lines WHERE is_sync IS NULL
    UNION ALL SELECT order_date, outlet_name, sku, base_price, subtotal_detail, true FROM fresh_lines
), shops AS (
    SELECT upper(rtrim(branch_name)) AS k FROM stock_locations WHERE location_code = '001'
        AND branch_id IN (SELECT TRY_CAST(trim(website) AS BIGINT) FROM customer_sites)
), judged AS (
    SELECT *, CASE WHEN base_price IS NULL OR base_price <= 1 THEN 'free'
        WHEN upper(rtrim(outlet_name)) NOT IN (SELECT upper(rtrim(branch_name)) FROM stock_locations WHERE upper(branch_name) LIKE '%NORA%')
             OR outlet_name IS NULL THEN 'out_of_scope'
        WHEN EXISTS (SELECT 1 FROM product_master p WHERE upper(rtrim(p.sku)) = upper(rtrim(opened.sku)))
             AND EXISTS (SELECT 1 FROM shops WHERE k = upper(rtrim(outlet_name))) THEN 'posted' ELSE 'unmatched' END AS fate
    FROM opened
)
SELECT CAST(order_date AS DATE) AS sales_date, outlet_name, count(*) AS open_lines, count(*) FILTER (is_new) AS new_lines,
       count(*) FILTER (fate = 'free') AS free, count(*) FILTER (fate = 'out_of_scope') AS out_of_scope,
       count(*) FILTER (fate = 'unmatched') AS unmatched, count(*) FILTER (fate = 'posted') AS posted,
       coalesce(sum(subtotal_detail) FILTER (fate = 'posted'), 0) AS posted_amount
FROM judged GROUP BY ALL"""
