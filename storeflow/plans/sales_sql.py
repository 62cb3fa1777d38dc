"""Reference SQL (DuckDB dialect) for the sales queries.

Each constant states, over the tables registered as views under their own
names, what the Spark query of the same name returns. Tests run both and
compare. Decimal quotients are rounded with integer micro-unit arithmetic,
because DuckDB divides decimals as doubles.
"""

# Staged lines still to post, with the default scope and date range.
PENDING_CTE = """
scope AS (
    SELECT DISTINCT upper(rtrim(branch_name)) AS k FROM stock_locations
    WHERE branch_name IS NOT NULL AND upper(branch_name) LIKE '%NORA%'
), pending AS (
    SELECT s.*, CAST(order_date AS DATE) AS sales_date FROM staged_lines s
    WHERE is_sync IS NULL AND base_price > 1
      AND CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
      AND upper(rtrim(outlet_name)) IN (SELECT k FROM scope)
)"""

# Pending lines resolved to product, shop, cash customer and its sites.
JOINED_CTE = PENDING_CTE + """, shop AS (
    SELECT branch_id, location_id, upper(rtrim(branch_name)) AS k
    FROM stock_locations WHERE location_code = '001' AND branch_name IS NOT NULL
), owners AS (
    SELECT DISTINCT TRY_CAST(trim(website) AS BIGINT) AS b, customer_id FROM customer_sites
    WHERE TRY_CAST(trim(website) AS BIGINT) IS NOT NULL
), cust AS (
    SELECT o.b, o.customer_id, c.customer_location_id
    FROM owners o JOIN customer_sites c ON c.customer_id = o.customer_id
), joined AS (
    SELECT p.id, p.sales_date, sh.branch_id, sh.location_id, cu.customer_id, cu.customer_location_id,
           p.outlet_name, pm.product_id, p.product_id AS pos_product_id, pm.sku,
           p.subtotal_detail, p.tax_amount, p.quantity, p.amount_point, p.amount_voucher
    FROM pending p
    JOIN product_master pm ON upper(rtrim(pm.sku)) = upper(rtrim(p.sku))
    JOIN shop sh ON sh.k = upper(rtrim(p.outlet_name))
    JOIN cust cu ON cu.b = sh.branch_id
)"""

# Daily product rows.
DAILY_CTE = JOINED_CTE + """, g AS (
    SELECT sales_date, branch_id, location_id, customer_id, customer_location_id, outlet_name, product_id,
           pos_product_id, sku,
           CAST((sum(subtotal_detail) - sum(tax_amount)) * 1000000 AS HUGEINT) AS num,
           CAST(sum(quantity) * 1000000 AS HUGEINT) AS den,
           sum(quantity) AS q, sum(subtotal_detail) AS gross,
           sum(coalesce(amount_point, 0)) AS pt, sum(coalesce(amount_voucher, 0)) AS vc
    FROM joined GROUP BY ALL
), daily AS (
    SELECT sales_date, branch_id, location_id, customer_id, customer_location_id, outlet_name, product_id,
           pos_product_id, sku,
           CASE WHEN den = 0 THEN NULL ELSE CAST(CAST(sign(num) * sign(den) * ((abs(num) * 200 // abs(den) + 1) // 2)
                AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(18, 2)) END AS price,
           CAST(q AS DECIMAL(18, 6)) AS qty,
           CAST(round(gross, 2) AS DECIMAL(18, 2)) AS tot_price,
           CAST(round(pt, 2) AS DECIMAL(18, 2)) AS amt_point,
           CAST(round(vc, 2) AS DECIMAL(18, 2)) AS amt_voucher
    FROM g
)"""

# Store-day totals: grand total, discount net of VAT (half-even then half-up).
TOTALS_CTE = DAILY_CTE + """, t0 AS (
    SELECT sales_date, branch_id, sum(tot_price) AS gross, sum(amt_point) + sum(amt_voucher) AS pv,
           count(*) AS line_count
    FROM daily GROUP BY ALL
), totals AS (
    SELECT sales_date, branch_id, CAST(gross - pv AS DECIMAL(18, 2)) AS grand_total,
           CAST(CAST(((CAST(round_even(pv, 0) AS HUGEINT) * 10000 * 2 // 111) + 1) // 2 AS DECIMAL(20, 0)) * 0.01
                AS DECIMAL(18, 2)) AS discount,
           CAST(line_count AS BIGINT) AS line_count
    FROM t0
)"""

PENDING_SALES_LINES_SQL = "WITH " + PENDING_CTE + """
SELECT id, order_id, sales_date, outlet_name, sku, quantity FROM pending"""

SALES_MASTER_JOIN_SQL = "WITH " + JOINED_CTE + """
SELECT id, sales_date, branch_id, location_id, customer_id, customer_location_id, product_id FROM joined"""

DAILY_PRODUCT_SALES_SQL = "WITH " + DAILY_CTE + "\nSELECT * FROM daily"

STORE_DAY_TOTALS_SQL = "WITH " + TOTALS_CTE + "\nSELECT * FROM totals"

INVOICE_TOTALS_SQL = "WITH " + TOTALS_CTE + """, net AS (
    SELECT sales_date, branch_id, coalesce(sum(price * qty), 0) AS s FROM daily GROUP BY ALL
)
SELECT n.sales_date, n.branch_id,
       CAST(round((n.s - t.discount) * 1.11, 6) AS DECIMAL(18, 6)) AS invoice_total
FROM net n JOIN totals t USING (sales_date, branch_id)"""

STORE_SCOPE_SQL = """
WITH b AS (
    SELECT DISTINCT branch_id, branch_name FROM stock_locations
    WHERE branch_name IS NOT NULL AND upper(branch_name) LIKE '%NORA%'
)
SELECT branch_id, branch_name,
       CAST(row_number() OVER (ORDER BY branch_name, branch_id) AS INTEGER) AS name_rank
FROM b"""

STOCK_SHORTAGES_SQL = "WITH " + DAILY_CTE + """, onhand AS (
    SELECT product_id, location_id,
           CASE WHEN sum(in_qty) IS NULL OR sum(out_qty) IS NULL THEN 0
                ELSE sum(in_qty) - sum(out_qty) END AS on_hand
    FROM stock_card GROUP BY ALL
)
SELECT d.sales_date, d.branch_id, d.location_id, d.customer_id, d.customer_location_id, d.outlet_name,
       d.pos_product_id, d.product_id, d.price, d.qty, d.tot_price AS gross, d.amt_point, d.amt_voucher,
       CAST(coalesce(o.on_hand, 0) AS DECIMAL(18, 6)) AS on_hand
FROM daily d LEFT JOIN onhand o USING (product_id, location_id)
WHERE trunc(coalesce(o.on_hand, 0)) < trunc(d.qty)"""

MARK_SYNCED_SQL = "WITH " + DAILY_CTE + """, posted AS (
    SELECT DISTINCT sales_date AS d, upper(rtrim(outlet_name)) AS o FROM daily
)
SELECT s.id, CASE WHEN s.is_sync IS NULL AND p.d IS NOT NULL THEN TRUE ELSE s.is_sync END AS is_sync
FROM staged_lines s
LEFT JOIN posted p ON p.d = CAST(s.order_date AS DATE) AND p.o = upper(rtrim(s.outlet_name))"""

STAGED_DUPLICATE_ORDERS_SQL = """
WITH per_line AS (
    SELECT order_id, order_detail_id, count(*) AS n, min(quantity) <> max(quantity) AS qd,
           min(created_at) AS c0, max(created_at) AS c1,
           count(*) FILTER (WHERE is_sync) AS posted
    FROM staged_lines GROUP BY ALL
)
SELECT order_id, CAST(max(n) AS BIGINT) AS copies, min(c0) AS first_created_at, max(c1) AS last_created_at,
       coalesce(bool_or(qd), FALSE) AS qty_differs, CAST(sum(posted) AS BIGINT) AS posted_rows
FROM per_line GROUP BY order_id HAVING max(n) > 1"""

MASTER_KEY_CHECK_SQL = """
SELECT 'sku' AS "check", upper(rtrim(sku)) AS key_value, CAST(count(DISTINCT product_id) AS BIGINT) AS ids
FROM product_master WHERE sku IS NOT NULL GROUP BY 2 HAVING count(DISTINCT product_id) >= 2
UNION ALL
SELECT 'branch_name', upper(rtrim(branch_name)), CAST(count(DISTINCT branch_id) AS BIGINT)
FROM stock_locations WHERE branch_name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT branch_id) >= 2
UNION ALL
SELECT 'customer_sites', CAST(customer_id AS VARCHAR), CAST(count(DISTINCT customer_location_id) AS BIGINT)
FROM customer_sites WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT customer_location_id) >= 2
UNION ALL
SELECT 'website', CAST(TRY_CAST(trim(website) AS BIGINT) AS VARCHAR), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM customer_sites WHERE TRY_CAST(trim(website) AS BIGINT) IS NOT NULL GROUP BY 2
HAVING count(DISTINCT customer_id) >= 2"""

SALES_CHAIN_RECONCILE_SQL = """
WITH so AS (SELECT * FROM erp_docs WHERE doc_type = 'SO'),
sonum AS (SELECT DISTINCT trans_num AS so_number FROM so),
dmap AS (SELECT DISTINCT d.trans_num AS do_num, d.ref_num AS so_number FROM erp_docs d
         JOIN sonum s ON d.ref_num = s.so_number WHERE d.doc_type = 'DO'),
gmap AS (SELECT DISTINCT g.trans_num AS gd_num, m.so_number FROM erp_docs g JOIN dmap m ON g.ref_num = m.do_num
         WHERE g.doc_type = 'GDV' AND g.delivery_type = 'Sales Delivery'),
parts AS (
    SELECT trans_num AS so_number, product_id, qty, 'SO' AS k FROM so
    UNION ALL SELECT m.so_number, d.product_id, d.qty, 'DO' FROM erp_docs d JOIN dmap m ON d.trans_num = m.do_num
        WHERE d.doc_type = 'DO'
    UNION ALL SELECT m.so_number, g.product_id, g.qty, 'GD' FROM erp_docs g JOIN gmap m ON g.trans_num = m.gd_num
        WHERE g.doc_type = 'GDV' AND g.delivery_type = 'Sales Delivery' AND g.ref_num IS NOT NULL
    UNION ALL SELECT m.so_number, i.product_id, i.qty, 'INV' FROM erp_docs i JOIN gmap m ON i.trans_num = m.gd_num
        WHERE i.doc_type = 'INV'
), g AS (
    SELECT so_number, product_id,
           CAST(coalesce(sum(qty) FILTER (WHERE k = 'SO'), 0) AS DECIMAL(28, 6)) AS so_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE k = 'DO'), 0) AS DECIMAL(28, 6)) AS do_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE k = 'GD'), 0) AS DECIMAL(28, 6)) AS gd_qty,
           CAST(coalesce(sum(qty) FILTER (WHERE k = 'INV'), 0) AS DECIMAL(28, 6)) AS inv_qty
    FROM parts GROUP BY ALL
)
SELECT *, so_qty = do_qty AND do_qty = gd_qty AND gd_qty = inv_qty AS consistent FROM g"""

STATUS_TRANSITIONS_SQL = """
WITH posted AS (SELECT DISTINCT trans_num AS so FROM erp_docs WHERE doc_type = 'SO'),
dos AS (SELECT DISTINCT trans_num AS dn FROM erp_docs WHERE doc_type = 'DO' AND ref_num IN (SELECT so FROM posted)),
x AS (
    SELECT e.*,
           (e.doc_type = 'DO' AND e.ref_num IN (SELECT so FROM posted)) AS is_do,
           (e.doc_type = 'GDV' AND e.delivery_type = 'Sales Delivery' AND e.ref_num IN (SELECT dn FROM dos)) AS is_gd
    FROM erp_docs e WHERE e.doc_type IN ('DO', 'GDV')
)
SELECT doc_line_id, doc_type, trans_num,
       CASE WHEN coalesce(is_do, FALSE) AND head_status = 3 THEN 5
            WHEN coalesce(is_gd, FALSE) AND head_status = 3 THEN 4 ELSE head_status END AS head_status,
       CASE WHEN coalesce(is_gd, FALSE) AND line_status = 1 THEN 4 ELSE line_status END AS line_status
FROM x"""

# FIFO cost of every distinct (product, location, quantity) of the daily rows:
# the first layer, in date then id order, with trunc(q) >= trunc(n - Q).
FIFO_PARTS = """, lay AS (
    SELECT product_id, location_id, stock_date, layer_id,
           CAST(coalesce(qty, 0) AS DECIMAL(18, 6)) AS q, CAST(coalesce(hpp, 0) AS DECIMAL(18, 6)) AS c
    FROM cost_layers
), cum AS (
    SELECT *, row_number() OVER w AS pos,
           coalesce(sum(q) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb,
           coalesce(sum(CAST(q AS DOUBLE) * CAST(c AS DOUBLE)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cb
    FROM lay WINDOW w AS (PARTITION BY product_id, location_id ORDER BY stock_date, layer_id)
), asks AS (
    SELECT DISTINCT product_id, location_id, qty FROM daily
), stops AS (
    SELECT a.product_id, a.location_id, a.qty,
           arg_min(struct_pack(qb := l.qb, cb := l.cb, q := l.q, c := l.c), l.pos) AS s
    FROM asks a LEFT JOIN cum l
      ON l.product_id = a.product_id AND l.location_id = a.location_id AND trunc(l.q) >= trunc(a.qty - l.qb)
    GROUP BY ALL
), costs AS (
    SELECT product_id, location_id, qty,
           CASE WHEN s IS NULL OR s.q IS NULL THEN 999.12
                WHEN s.qb = 0 AND s.q >= qty THEN CAST(s.c AS DOUBLE)
                WHEN qty > 0 THEN (CAST(s.cb AS DOUBLE) + CAST(qty - s.qb AS DOUBLE) * CAST(s.c AS DOUBLE))
                                  / CAST(qty AS DOUBLE)
                ELSE 999.12 END AS unit_cost
    FROM stops
)"""
FIFO_CTE = DAILY_CTE + FIFO_PARTS

FIFO_UNIT_COST_SQL = "WITH " + FIFO_CTE + """
SELECT d.sales_date, d.branch_id, d.location_id, d.customer_location_id, d.pos_product_id, d.product_id, d.qty,
       coalesce(c.unit_cost, 999.12) AS unit_cost
FROM daily d LEFT JOIN costs c USING (product_id, location_id, qty)"""

# Highest existing counter per scheme and period.
LAST_NUMBERS_CTE = """
nums AS (SELECT DISTINCT trans_num FROM erp_docs),
lastn AS (
    SELECT 'so' AS scheme, substr(trans_num, 5, 6) AS period, max(CAST(substr(trans_num, 11, 4) AS BIGINT)) AS c
    FROM nums WHERE regexp_full_match(trans_num, 'TRSO[0-9]{10}') GROUP BY 1, 2
    UNION ALL SELECT 'do', substr(trans_num, 5, 4), max(CAST(substr(trans_num, 9, 7) AS BIGINT))
    FROM nums WHERE regexp_full_match(trans_num, 'TRDO[0-9]{11}') GROUP BY 1, 2
    UNION ALL SELECT 'gd', substr(trans_num, 3, 6), max(CAST(substr(trans_num, 9, 7) AS BIGINT))
    FROM nums WHERE regexp_full_match(trans_num, 'TR[0-9]{13}') GROUP BY 1, 2
)"""

# Sales order, delivery order and goods delivery heads of every store-day.
DOCS_CTE = TOTALS_CTE + FIFO_PARTS + ", " + LAST_NUMBERS_CTE + """,
names AS (SELECT branch_id, min(branch_name) AS branch_name FROM stock_locations
          WHERE branch_name IS NOT NULL GROUP BY 1),
firsts AS (SELECT sales_date, branch_id, min(customer_id) AS customer_id FROM daily GROUP BY ALL),
so_h AS (
    SELECT t.*, f.customer_id,
           'TRSO' || strftime(t.sales_date, '%y%m%d') || lpad(CAST(coalesce(l.c, 0) + row_number() OVER (
               PARTITION BY t.sales_date ORDER BY n.branch_name, t.branch_id) AS VARCHAR), 4, '0') AS so_number
    FROM totals t LEFT JOIN names n USING (branch_id) JOIN firsts f USING (sales_date, branch_id)
    LEFT JOIN lastn l ON l.scheme = 'so' AND l.period = strftime(t.sales_date, '%y%m%d')
), do_h AS (
    SELECT h.*, 'TRDO' || strftime(h.sales_date, '%y%m') || lpad(CAST(coalesce(l.c, 0) + row_number() OVER (
               PARTITION BY strftime(h.sales_date, '%y%m') ORDER BY h.so_number) AS VARCHAR), 7, '0') AS do_number
    FROM so_h h LEFT JOIN lastn l ON l.scheme = 'do' AND l.period = strftime(h.sales_date, '%y%m')
), gd_h AS (
    SELECT h.*, 'TR' || strftime(h.sales_date, '%Y%m') || lpad(CAST(coalesce(l.c, 0) + row_number() OVER (
               PARTITION BY strftime(h.sales_date, '%Y%m') ORDER BY h.do_number) AS VARCHAR), 7, '0') AS gd_number
    FROM do_h h LEFT JOIN lastn l ON l.scheme = 'gd' AND l.period = strftime(h.sales_date, '%Y%m')
), inv_t AS (
    SELECT n.sales_date, n.branch_id, CAST(round((n.s - t.discount) * 1.11, 6) AS DECIMAL(18, 6)) AS invoice_total
    FROM (SELECT sales_date, branch_id, coalesce(sum(price * qty), 0) AS s FROM daily GROUP BY ALL) n
    JOIN totals t USING (sales_date, branch_id)
)"""

DOCUMENT_NUMBERS_SQL = "WITH " + DOCS_CTE + """
SELECT sales_date, branch_id, so_number, do_number, gd_number FROM gd_h"""

SALES_ORDERS_SQL = "WITH " + DOCS_CTE + """
SELECT h.so_number, d.sales_date, d.branch_id, d.location_id, d.customer_id, d.customer_location_id,
       d.pos_product_id, d.product_id, d.qty, d.price, CAST(d.price * d.qty AS DECIMAL(18, 6)) AS line_total,
       CAST(0 AS DECIMAL(5, 2)) AS vat, h.grand_total AS head_total, 4 AS head_status, 3 AS line_status
FROM daily d JOIN so_h h USING (sales_date, branch_id)"""

DELIVERY_ORDERS_SQL = "WITH " + DOCS_CTE + """
SELECT h.do_number, h.so_number, d.sales_date, d.sales_date AS due_date, d.branch_id, d.location_id,
       d.customer_location_id, d.pos_product_id, d.product_id, d.qty, 3 AS head_status
FROM daily d JOIN do_h h USING (sales_date, branch_id)"""

CUSTOMER_EXPENSES_SQL = "WITH " + DOCS_CTE + """
SELECT so_number, sales_date, customer_id, CAST(discount AS DECIMAL(18, 2)) AS amount, 3 AS status
FROM so_h WHERE discount > 0"""

GOODS_DELIVERIES_SQL = "WITH " + DOCS_CTE + """
SELECT h.gd_number, h.do_number AS ref_number, 'Sales Delivery' AS delivery_type, d.sales_date, d.branch_id,
       d.location_id, d.customer_location_id, d.pos_product_id, d.product_id, d.qty, d.qty AS received_qty,
       coalesce(c.unit_cost, 999.12) AS unit_cost, 3 AS head_status, 1 AS line_status
FROM daily d JOIN gd_h h USING (sales_date, branch_id) LEFT JOIN costs c USING (product_id, location_id, qty)"""

SALES_INVOICES_SQL = "WITH " + DOCS_CTE + """
SELECT h.gd_number AS inv_number, d.sales_date, d.sales_date AS due_date, d.branch_id,
       CAST(h.discount AS DECIMAL(18, 2)) AS discount, i.invoice_total, 3 AS head_status,
       d.customer_location_id, d.pos_product_id, d.product_id, d.location_id, d.qty, d.price,
       CAST(11 AS DECIMAL(5, 2)) AS vat
FROM daily d JOIN gd_h h USING (sales_date, branch_id) JOIN inv_t i USING (sales_date, branch_id)"""

DOCUMENT_SINK_SQL = """
SELECT doc_line_id, doc_type, trans_num, ref_num, trans_date, branch_id, location_id, product_id, qty, price,
       head_status, line_status
FROM erp_docs"""
