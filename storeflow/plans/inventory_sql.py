"""Reference SQL (DuckDB dialect) for the stock queries."""

STOCK_ON_HAND_SQL = """
SELECT product_id, location_id,
       CAST(CASE WHEN sum(in_qty) IS NULL OR sum(out_qty) IS NULL THEN 0
                 ELSE sum(in_qty) - sum(out_qty) END AS DECIMAL(18, 6)) AS on_hand
FROM stock_card GROUP BY ALL"""

PRODUCT_DISPLAY_CTE = """
display AS (
    SELECT p.product_id, p.sku, coalesce(pa.category_name, p.product_name) AS product_name,
           t.category_name AS category_name, g.category_name AS category2_name
    FROM product_master p
    LEFT JOIN category_master t ON t.level = 'type' AND t.category_id = p.category_id
    LEFT JOIN category_master g ON g.level = 'group' AND g.category_id = p.category2_id
    LEFT JOIN category_master pa ON pa.level = 'parent' AND pa.category_id = TRY_CAST(trim(p.parent_ref) AS BIGINT)
)"""

PRODUCT_DISPLAY_SQL = "WITH " + PRODUCT_DISPLAY_CTE + "\nSELECT * FROM display"

STOCK_VALUATION_SQL = "WITH " + PRODUCT_DISPLAY_CTE + """
SELECT d.sku, d.product_name, l.branch_name, l.location_name, d.category2_name, d.category_name,
       CAST(sum(s.in_qty - s.out_qty) AS DECIMAL(18, 6)) AS qty,
       CAST(sum(CAST(s.in_qty AS DECIMAL(38, 6)) * CAST(s.hpp AS DECIMAL(38, 6))
                - CAST(s.out_qty AS DECIMAL(38, 6)) * CAST(s.hpp AS DECIMAL(38, 6))) AS DECIMAL(38, 6)) AS value
FROM stock_card s JOIN display d USING (product_id) JOIN stock_locations l USING (location_id)
WHERE upper(l.branch_name) LIKE '%NORA%'
GROUP BY ALL HAVING sum(s.in_qty - s.out_qty) <> 0"""

PENDING_TRANSFERS_SQL = """
WITH names AS (SELECT branch_id, min(branch_name) AS branch_name FROM stock_locations
               WHERE branch_name IS NOT NULL GROUP BY branch_id),
brand AS (SELECT * FROM names WHERE upper(branch_name) LIKE 'NORA%')
SELECT p.doc_line_id, o.branch_name AS origin_branch, p.trans_num, p.trans_date,
       d.branch_name AS destination_branch, p.product_id, m.product_name, p.qty
FROM erp_docs p
JOIN brand o ON o.branch_id = p.branch_id
JOIN names d ON d.branch_id = p.dest_branch_id
JOIN product_master m ON m.product_id = p.product_id
WHERE p.doc_type = 'PT' AND p.head_status <> 2
  AND NOT EXISTS (SELECT 1 FROM erp_docs g JOIN brand b ON b.branch_id = g.branch_id
                  WHERE g.doc_type = 'GDV' AND g.delivery_type = 'Transfer Request' AND g.ref_num = p.trans_num)"""

ERP_TABLE_SCAN_SQL = """
SELECT card_id, product_id, location_id, trans_date, in_qty, out_qty, hpp FROM stock_card
WHERE CAST(trans_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"""

LAST_DOCUMENT_NUMBER_SQL = """
WITH n AS (SELECT DISTINCT trans_num FROM erp_docs),
c AS (
    SELECT 'so' AS scheme, substr(trans_num, 5, 6) AS period, CAST(substr(trans_num, 11, 4) AS BIGINT) AS counter,
           trans_num FROM n WHERE regexp_full_match(trans_num, 'TRSO[0-9]{10}')
    UNION ALL SELECT 'do', substr(trans_num, 5, 4), CAST(substr(trans_num, 9, 7) AS BIGINT), trans_num
           FROM n WHERE regexp_full_match(trans_num, 'TRDO[0-9]{11}')
    UNION ALL SELECT 'gd', substr(trans_num, 3, 6), CAST(substr(trans_num, 9, 7) AS BIGINT), trans_num
           FROM n WHERE regexp_full_match(trans_num, 'TR[0-9]{13}')
    UNION ALL SELECT 'po', substr(trans_num, 5, 4), CAST(substr(trans_num, 9, 7) AS BIGINT), trans_num
           FROM n WHERE regexp_full_match(trans_num, 'TRPO[0-9]{11}')
    UNION ALL SELECT 'pt', substr(trans_num, 5, 4), CAST(substr(trans_num, 9, 7) AS BIGINT), trans_num
           FROM n WHERE regexp_full_match(trans_num, 'TRPT[0-9]{11}')
    UNION ALL SELECT 'tgdv', substr(trans_num, 6, 4), CAST(substr(trans_num, 10, 4) AS BIGINT), trans_num
           FROM n WHERE regexp_full_match(trans_num, 'TRGDV[0-9]{8}')
)
SELECT scheme, period, arg_max(trans_num, counter) AS last_number, max(counter) AS last_counter
FROM c GROUP BY ALL"""

STOCK_MOVEMENTS_SQL = """
SELECT product_id, location_id, CAST(date_trunc('month', trans_date) AS DATE) AS month, trans_type,
       CAST(sum(in_qty) AS DECIMAL(28, 6)) AS in_qty, CAST(sum(out_qty) AS DECIMAL(28, 6)) AS out_qty,
       CAST(coalesce(sum(CAST(in_qty AS DECIMAL(38, 6)) * CAST(hpp AS DECIMAL(38, 6))), 0) AS DECIMAL(38, 6))
           AS in_value,
       CAST(coalesce(sum(CAST(out_qty AS DECIMAL(38, 6)) * CAST(hpp AS DECIMAL(38, 6))), 0) AS DECIMAL(38, 6))
           AS out_value,
       count(*) AS movements
FROM stock_card GROUP BY ALL"""

STOCK_AGEING_SQL = """
WITH card AS (SELECT * FROM stock_card WHERE trans_date < TIMESTAMP '2024-04-01'), issued AS (
    SELECT product_id, location_id, greatest(sum(out_qty + greatest(-in_qty, 0)), 0) AS gone FROM card GROUP BY ALL
), receipts AS (
    SELECT *, sum(in_qty) OVER (PARTITION BY product_id, location_id ORDER BY trans_date, card_id
                                ROWS UNBOUNDED PRECEDING) AS total FROM card WHERE in_qty > 0
), kept AS (SELECT *, least(in_qty, total - gone) AS remaining FROM receipts JOIN issued USING (product_id, location_id))
SELECT card_id, product_id, location_id, CAST(trans_date AS DATE) AS received,
       CAST(DATE '2024-03-31' - CAST(trans_date AS DATE) AS INTEGER) AS age_days, CAST(remaining AS DECIMAL(18, 6)) AS remaining,
       CAST(round(CAST(remaining AS DECIMAL(38, 6)) * hpp, 6) AS DECIMAL(38, 6)) AS value
FROM kept WHERE remaining > 0"""

STOCK_CLOSING_SQL = """
SELECT m AS closed_on, product_id, location_id, CAST(sum(in_qty) - sum(out_qty) AS DECIMAL(28, 6)) AS on_hand
FROM stock_card JOIN (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')) months(m)
    ON trans_date < m + INTERVAL 1 DAY GROUP BY ALL"""

GROSS_PROFIT_SQL = "WITH " + PRODUCT_DISPLAY_CTE + """, lines AS (
    SELECT * FROM erp_docs WHERE doc_type = 'INV' OR doc_type = 'GDV' AND delivery_type = 'Sales Delivery'
        AND trans_num IN (SELECT trans_num FROM erp_docs WHERE doc_type = 'INV')
), sums AS (
    SELECT CAST(date_trunc('month', trans_date) AS DATE) AS month, branch_id, category2_name,
           coalesce(sum(qty) FILTER (WHERE doc_type = 'INV'), 0) AS qty,
           round(coalesce(sum(coalesce(CAST(qty AS DECIMAL(38, 6)) * price, 0)) FILTER (WHERE doc_type = 'INV'), 0), 6) AS revenue,
           round(coalesce(sum(coalesce(CAST(qty AS DECIMAL(38, 6)) * price, 0)) FILTER (WHERE doc_type = 'GDV'), 0), 6) AS cost
    FROM lines LEFT JOIN display USING (product_id) GROUP BY ALL
)
SELECT month, branch_id, category2_name, qty, revenue, cost, revenue - cost AS profit,
       CAST(revenue - cost AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS margin
FROM sums"""


ISSUE_COSTS_SQL = """
WITH sized AS (SELECT *, abs(in_qty - out_qty) AS size, in_qty < out_qty AS issue FROM stock_card WHERE in_qty <> out_qty), laid AS (
    SELECT *, sum(size) OVER (PARTITION BY product_id, location_id, issue ORDER BY trans_date, card_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM sized
), matched AS (
    SELECT i.card_id, i.product_id, i.location_id, i.trans_type, i.size AS qty, r.hpp,
           CASE WHEN r.upto IS NULL THEN 0 ELSE least(i.upto, r.upto) - greatest(i.upto - i.size, r.upto - r.size) END AS taken
    FROM (FROM laid WHERE issue) i LEFT JOIN (FROM laid WHERE NOT issue) r
        ON r.product_id = i.product_id AND r.location_id = i.location_id AND r.upto > i.upto - i.size AND r.upto - r.size < i.upto
)
SELECT card_id, product_id, location_id, trans_type, qty, sum(taken) AS covered,
       CASE WHEN sum(taken) = qty THEN round(sum(CAST(taken AS DECIMAL(38, 6)) * coalesce(hpp, 0)), 6) ELSE 999.12 * qty END AS cost
FROM matched GROUP BY card_id, product_id, location_id, trans_type, qty"""

SHOP_REPLENISHMENT_SQL = """
WITH stock AS (
    SELECT product_id, location_id, location_code, greatest(sum(in_qty) - sum(out_qty), 0) AS on_hand,
           coalesce(sum(out_qty) FILTER (WHERE trans_type = 'SALE' AND trans_date >= TIMESTAMP '2024-03-04'), 0) AS sold
    FROM stock_card JOIN stock_locations USING (location_id)
    WHERE trans_date < TIMESTAMP '2024-04-01' AND upper(branch_name) LIKE '%NORA%' GROUP BY ALL
), shops AS (
    SELECT product_id, location_id, ceil(sold - on_hand) AS n,
           sum(n) OVER (PARTITION BY product_id ORDER BY n DESC, location_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM stock WHERE location_code = '001' AND sold > on_hand
), rooms AS (
    SELECT product_id, location_id, floor(on_hand) AS n,
           sum(n) OVER (PARTITION BY product_id ORDER BY location_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM stock WHERE location_code = '002' AND on_hand >= 1
)
SELECT product_id, r.location_id AS from_location_id, s.location_id AS to_location_id,
       CAST(least(s.upto, r.upto) - greatest(s.upto - s.n, r.upto - r.n) AS BIGINT) AS qty
FROM shops s JOIN rooms r USING (product_id) WHERE r.upto > s.upto - s.n AND r.upto - r.n < s.upto"""
