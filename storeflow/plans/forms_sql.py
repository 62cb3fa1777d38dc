"""Reference SQL (DuckDB dialect) for the queries over uploaded forms.

``SPLIT_CTE`` states the form layout once: header values in column B, and
line rows from each layout's first line row with at least one non-empty
line cell.
"""

# Header cells (column B, rows 1-7) and line cells (columns 1-13) per form.
SPLIT_CTE = """
cells AS (SELECT DISTINCT file_path, folder, sheet_row, sheet_col, value FROM form_cells WHERE value <> ''),
lay(folder, header_rows, line_start, line_cols) AS (VALUES
    ('purchase_order', 5, 7, 5), ('transfer', 5, 7, 3), ('promotion', 7, 9, 4),
    ('product', 0, 2, 5), ('vendor', 0, 2, 1), ('attendance', 0, 2, 13)),
heads AS (
    SELECT file_path, folder,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 1) AS h1,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 2) AS h2,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 3) AS h3,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 4) AS h4,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 5) AS h5,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 6) AS h6,
        max(value) FILTER (WHERE sheet_col = 2 AND sheet_row = 7) AS h7
    FROM cells GROUP BY ALL
), rows0 AS (
    SELECT c.file_path, c.folder, c.sheet_row, l.line_cols,
        max(value) FILTER (WHERE sheet_col = 1) AS f1, max(value) FILTER (WHERE sheet_col = 2) AS f2,
        max(value) FILTER (WHERE sheet_col = 3) AS f3, max(value) FILTER (WHERE sheet_col = 4) AS f4,
        max(value) FILTER (WHERE sheet_col = 5) AS f5, max(value) FILTER (WHERE sheet_col = 6) AS f6,
        max(value) FILTER (WHERE sheet_col = 7) AS f7, max(value) FILTER (WHERE sheet_col = 8) AS f8,
        max(value) FILTER (WHERE sheet_col = 9) AS f9, max(value) FILTER (WHERE sheet_col = 10) AS f10,
        max(value) FILTER (WHERE sheet_col = 11) AS f11, max(value) FILTER (WHERE sheet_col = 12) AS f12,
        max(value) FILTER (WHERE sheet_col = 13) AS f13
    FROM cells c JOIN lay l USING (folder)
    WHERE c.sheet_row >= l.line_start AND c.sheet_col <= l.line_cols
    GROUP BY ALL
), lines AS (SELECT * FROM rows0)"""

UNKNOWN_SKUS_SQL = "WITH " + SPLIT_CTE + """
SELECT file_path, folder, sheet_row, f1 AS sku FROM lines
WHERE folder IN ('purchase_order', 'transfer') AND f1 IS NOT NULL
  AND f1 NOT IN (SELECT sku FROM product_master WHERE sku IS NOT NULL)"""

DUPLICATE_SKUS_SQL = "WITH " + SPLIT_CTE + """, po AS (SELECT * FROM lines WHERE folder = 'purchase_order')
SELECT file_path, sheet_row, f1 AS sku FROM po p
WHERE (SELECT count(*) FROM po q WHERE q.file_path = p.file_path AND q.f1 IS NOT DISTINCT FROM p.f1) > 1"""

PO_LINE_PRICING_SQL = "WITH " + SPLIT_CTE + """, x AS (
    SELECT l.file_path, l.sheet_row, TRY_CAST(trim(l.f3) AS DECIMAL(18, 6)) AS qty,
           TRY_CAST(trim(l.f4) AS DECIMAL(18, 6)) AS price,
           CASE WHEN h.h4 IS NULL THEN CAST(0 AS DECIMAL(5, 2)) ELSE TRY_CAST(trim(h.h4) AS DECIMAL(5, 2)) END AS vat
    FROM lines l LEFT JOIN heads h USING (file_path, folder) WHERE l.folder = 'purchase_order'
)
SELECT file_path, sheet_row, qty, price, vat, net,
       CAST(net + net * CAST(vat AS DECIMAL(38, 6)) / 100 AS DECIMAL(18, 6)) AS line_total
FROM (SELECT *, CAST(CAST(qty AS DECIMAL(38, 6)) * CAST(price AS DECIMAL(38, 6)) AS DECIMAL(18, 6)) AS net FROM x)"""

PO_TOTALS_SQL = "WITH p AS (" + PO_LINE_PRICING_SQL + """)
SELECT file_path, CAST(sum(line_total) AS DECIMAL(28, 6)) AS total_with_vat,
       CAST(sum(net) AS DECIMAL(28, 6)) AS net_total, CAST(sum(qty) AS DECIMAL(28, 6)) AS total_qty,
       count(*) AS line_count
FROM p GROUP BY file_path"""

PO_RESOLVE_SQL = "WITH " + SPLIT_CTE + """,
br AS (SELECT upper(rtrim(branch_name)) AS k, min(branch_id) AS branch_id FROM stock_locations
       WHERE branch_name IS NOT NULL GROUP BY 1),
sp AS (SELECT upper(rtrim(store_name)) AS k, min(supplier_id) AS supplier_id FROM supplier_master
       WHERE store_name IS NOT NULL GROUP BY 1),
pr AS (SELECT upper(rtrim(sku)) AS k, min(product_id) AS product_id FROM product_master
       WHERE sku IS NOT NULL GROUP BY 1)
SELECT l.file_path, l.sheet_row, br.branch_id, sp.supplier_id, pr.product_id,
       br.branch_id IS NOT NULL AND sp.supplier_id IS NOT NULL AND pr.product_id IS NOT NULL AS resolved
FROM lines l LEFT JOIN heads h USING (file_path, folder)
LEFT JOIN br ON br.k = upper(rtrim(h.h3))
LEFT JOIN sp ON sp.k = upper(rtrim(h.h2))
LEFT JOIN pr ON pr.k = upper(rtrim(l.f1))
WHERE l.folder = 'purchase_order'"""

LINE_BATCHES_SQL = "WITH " + SPLIT_CTE + """, n AS (
    SELECT file_path, sheet_row, row_number() OVER (PARTITION BY file_path ORDER BY sheet_row) AS n
    FROM lines WHERE folder = 'transfer'
)
SELECT file_path, sheet_row, CAST((n - 1) // 300 AS INTEGER) AS batch,
       CAST(n - ((n - 1) // 300) * 300 AS INTEGER) AS batch_pos
FROM n"""

TRANSFER_ENDPOINTS_SQL = "WITH " + SPLIT_CTE + """,
files AS (SELECT file_path, min(submitter_branch_id) AS sb FROM form_cells WHERE folder = 'transfer' GROUP BY 1),
h AS (SELECT h.*, f.sb FROM heads h JOIN files f USING (file_path) WHERE h.folder = 'transfer'),
locs AS (SELECT location_id, branch_id, upper(rtrim(branch_name)) AS bk, upper(rtrim(location_name)) AS lk
         FROM stock_locations WHERE branch_name IS NOT NULL),
src AS (SELECT h.file_path, arg_min(struct_pack(l := l.location_id, b := l.branch_id), l.location_id) AS s
        FROM h JOIN locs l ON l.bk = upper(rtrim(h.h2)) AND l.lk = upper(rtrim(h.h4))
        WHERE h.sb = 1 OR l.branch_id = h.sb GROUP BY 1),
dst AS (SELECT h.file_path, arg_min(struct_pack(l := l.location_id, b := l.branch_id), l.location_id) AS d
        FROM h JOIN locs l ON l.bk = upper(rtrim(h.h3)) AND l.lk = upper(rtrim(h.h5)) GROUP BY 1)
SELECT h.file_path, src.s.b AS source_branch_id, src.s.l AS source_location_id, dst.d.b AS dest_branch_id,
       CAST(CASE WHEN dst.d IS NULL THEN NULL WHEN h.h2 IS DISTINCT FROM h.h3 THEN -1 ELSE dst.d.l END AS BIGINT)
           AS dest_location_id,
       src.s IS NOT NULL AND dst.d IS NOT NULL AS valid
FROM h LEFT JOIN src USING (file_path) LEFT JOIN dst USING (file_path)"""

# Attendance rows cleaned and given their department's policy.
ATTENDANCE_CTE = SPLIT_CTE + """,
att AS (
    SELECT file_path, sheet_row, f1 AS employee_id, trim(f2) AS full_name, f4 AS department, f5 AS job_title,
           CAST(try_strptime(substr(f6, 1, 10), '%Y-%m-%d') AS DATE) AS work_date, f7 AS shift,
           CASE WHEN regexp_full_match(f11, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN CAST(substr(f11, 1, 2) AS INTEGER) * 60 + CAST(substr(f11, 4, 2) AS INTEGER) END AS check_in_min,
           CASE WHEN regexp_full_match(f12, '([01][0-9]|2[0-3]):[0-5][0-9]')
                THEN CAST(substr(f12, 1, 2) AS INTEGER) * 60 + CAST(substr(f12, 4, 2) AS INTEGER) END AS check_out_min,
           f11 AS check_in, f12 AS check_out
    FROM lines WHERE folder = 'attendance'
), clean AS (
    SELECT * FROM att
    WHERE full_name IS NOT NULL AND full_name NOT IN ('', 'nan', 'None', 'NaT')
      AND (job_title IS NULL OR lower(trim(job_title)) NOT IN ('security guard', 'manager'))
      AND work_date IS NOT NULL
), policy(department, policy, in_min, out_min, overtime_from_min, meal_from_min, meal, late1, late2, late3,
          weekend_rule, weekend_flat) AS (VALUES
    ('Office', 'office', 510, 1050, 1110, 1200, 15000, 25000, 35000, 50000, 'worked', 0),
    ('Office Warehouse', 'office_warehouse', 570, 1140, 1200, 1260, 17000, 25000, 35000, 50000, 'worked', 0),
    ('Finance', 'finance', 510, 1050, 1110, 1200, 15000, 25000, 35000, 50000, 'flat', 250000),
    ('Depot', 'depot', 600, 1080, 1200, NULL, 0, 15000, 25000, 40000, 'depot', 0),
    ('Retail Warehouse', 'retail_warehouse', 510, 1050, 1110, 1200, 17000, 25000, 35000, 50000, 'worked', 0)
), pol AS (
    SELECT c.*, p.policy, p.in_min, p.out_min, p.overtime_from_min, p.meal_from_min, p.meal, p.late1, p.late2,
           p.late3, p.weekend_rule, p.weekend_flat,
           isodow(c.work_date) >= 6 AS weekend, isodow(c.work_date) = 6 AS saturday,
           c.check_out_min <= p.in_min AS rolled,
           CASE WHEN c.check_out_min <= p.in_min THEN c.check_out_min + 1440 ELSE c.check_out_min END AS end_min
    FROM clean c JOIN policy p USING (department)
), priced AS (
    SELECT *,
        CASE WHEN check_out_min IS NULL OR end_min < overtime_from_min THEN 0
             ELSE 20000 + ((end_min - overtime_from_min) // 30) * 10000 END AS ot_wd,
        CASE WHEN check_in_min IS NULL OR check_out_min IS NULL THEN 0
             WHEN weekend_rule = 'flat' THEN weekend_flat
             WHEN weekend_rule = 'depot' AND saturday THEN
                  CASE WHEN end_min >= 900 THEN least(60000, 20000 + ((end_min - 900) // 30) * 10000) ELSE 0 END
             WHEN weekend_rule = 'depot' THEN
                  CASE WHEN end_min >= 1080 THEN 20000 + ((end_min - 1080) // 30) * 10000 ELSE 0 END
             WHEN end_min >= check_in_min THEN ((end_min - check_in_min) // 30) * 10000 ELSE 0 END AS ot_we,
        CASE WHEN weekend OR check_in_min IS NULL OR check_in_min >= 720 THEN 0
             WHEN check_in_min - in_min > 60 THEN late3 WHEN check_in_min - in_min > 30 THEN late2
             WHEN check_in_min - in_min > 15 THEN late1 ELSE 0 END AS late
    FROM pol
), detail AS (
    SELECT file_path, sheet_row, employee_id, full_name, department, job_title, work_date,
           ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(work_date)] AS day_name,
           check_in, check_out,
           CAST(CASE WHEN weekend THEN ot_we ELSE ot_wd END AS BIGINT) AS overtime,
           CAST(CASE WHEN weekend THEN 0
                     WHEN ot_wd > 0 AND meal_from_min IS NOT NULL AND (end_min >= meal_from_min OR rolled)
                     THEN meal ELSE 0 END AS BIGINT) AS meal,
           CAST(late AS BIGINT) AS late
    FROM priced
)"""

ATTENDANCE_CLEAN_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT file_path, sheet_row, employee_id, full_name, department, job_title, work_date, shift,
       check_in_min, check_out_min FROM clean"""

ATTENDANCE_POLICY_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT file_path, sheet_row, policy, in_min, out_min, overtime_from_min, meal_from_min, CAST(meal AS BIGINT) AS meal,
       CAST(late1 AS BIGINT) AS late1, CAST(late2 AS BIGINT) AS late2, CAST(late3 AS BIGINT) AS late3, weekend_rule
FROM pol"""

LATE_DEDUCTION_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT file_path, sheet_row, CAST(late AS BIGINT) AS late FROM priced"""

ATTENDANCE_DETAIL_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT * FROM detail WHERE overtime > 0 OR late > 0"""

ATTENDANCE_SUMMARY_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT employee_id, full_name, department, CAST(sum(overtime) AS BIGINT) AS overtime,
       CAST(sum(meal) AS BIGINT) AS meal, CAST(sum(late) AS BIGINT) AS late
FROM detail WHERE (overtime > 0 OR late > 0)
  AND employee_id IS NOT NULL AND full_name IS NOT NULL AND department IS NOT NULL
GROUP BY ALL"""

WEEKDAY_OVERTIME_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT file_path, sheet_row, CAST(ot_wd AS BIGINT) AS overtime,
       CAST(CASE WHEN ot_wd > 0 AND meal_from_min IS NOT NULL AND (end_min >= meal_from_min OR rolled)
                 THEN meal ELSE 0 END AS BIGINT) AS meal,
       coalesce(check_out_min IS NOT NULL AND rolled, FALSE) AS rolled_over
FROM priced WHERE NOT weekend"""

WEEKEND_OVERTIME_SQL = "WITH " + ATTENDANCE_CTE + """
SELECT file_path, sheet_row, CAST(ot_we AS BIGINT) AS overtime,
       coalesce(check_in_min IS NOT NULL AND check_out_min IS NOT NULL AND rolled, FALSE) AS rolled_over
FROM priced WHERE weekend"""

SHEET_SPLIT_SQL = "WITH " + SPLIT_CTE + """,
hdr AS (
    SELECT h.file_path, h.folder, 'header' AS section, 1 AS sheet_row,
           CASE l.header_rows WHEN 5 THEN [h.h1, h.h2, h.h3, h.h4, h.h5]
                WHEN 7 THEN [h.h1, h.h2, h.h3, h.h4, h.h5, h.h6, h.h7]
                ELSE CAST([] AS VARCHAR[]) END AS fields
    FROM (SELECT DISTINCT file_path, folder FROM form_cells) f
    LEFT JOIN heads h USING (file_path, folder) JOIN lay l USING (folder)
), ln AS (
    SELECT file_path, folder, 'line' AS section, sheet_row,
           list_slice([f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13], 1, line_cols) AS fields
    FROM lines
)
SELECT file_path, folder, section, sheet_row, fields FROM hdr
UNION ALL
SELECT file_path, folder, section, sheet_row, fields FROM ln"""

PRODUCT_ROWS_CTE = SPLIT_CTE + """,
prod AS (
    SELECT file_path, sheet_row,
           CASE WHEN trim(coalesce(f1, '')) = 'nan' THEN '' ELSE upper(trim(coalesce(f1, ''))) END AS sku,
           CASE WHEN trim(coalesce(f2, '')) = 'nan' THEN '' ELSE upper(trim(coalesce(f2, ''))) END AS product_name,
           CASE WHEN trim(coalesce(f3, '')) = 'nan' THEN '' ELSE trim(coalesce(f3, '')) END AS price,
           CASE WHEN trim(coalesce(f4, '')) = 'nan' THEN '' ELSE upper(trim(coalesce(f4, ''))) END AS erp_category,
           CASE WHEN trim(coalesce(f5, '')) = 'nan' THEN '' ELSE upper(trim(coalesce(f5, ''))) END AS pos_category
    FROM lines WHERE folder = 'product'
), prod_rows AS (
    SELECT *, sku <> '' AND product_name <> '' AS valid FROM prod
)"""

PRODUCT_ROWS_CLEAN_SQL = "WITH " + PRODUCT_ROWS_CTE + "\nSELECT * FROM prod_rows"

EXISTING_SKUS_SQL = "WITH " + PRODUCT_ROWS_CTE + """
SELECT DISTINCT r.file_path, p.product_id, p.sku, p.product_name
FROM prod_rows r JOIN product_master p ON upper(rtrim(p.sku)) = upper(rtrim(r.sku))
WHERE r.valid"""

CATEGORY_MATCH_SQL = "WITH " + PRODUCT_ROWS_CTE + """
SELECT r.file_path, r.sheet_row, r.erp_category,
       (SELECT min(category_id) FROM category_master c
        WHERE c.level = 'group' AND r.erp_category <> '' AND suffix(upper(c.category_name), upper(r.erp_category)))
           AS category2_id
FROM prod_rows r WHERE r.valid"""

NEW_VENDORS_SQL = "WITH " + SPLIT_CTE + """,
names AS (SELECT DISTINCT upper(trim(f1)) AS store_name FROM lines WHERE folder = 'vendor' AND upper(trim(f1)) <> ''),
fresh AS (SELECT * FROM names WHERE store_name NOT IN (
    SELECT upper(rtrim(store_name)) FROM supplier_master WHERE store_name IS NOT NULL))
SELECT (SELECT max(supplier_id) FROM supplier_master) + row_number() OVER (ORDER BY store_name) AS supplier_id,
       store_name, 1 AS flag_active
FROM fresh"""

FX_RATE_ASOF_SQL = "WITH " + SPLIT_CTE + """,
po AS (
    SELECT file_path, h5 AS currency,
           coalesce(
               CASE WHEN regexp_full_match(trim(h1), '[0-9]{4}-[0-9]{2}-[0-9]{2}( .*|T.*)?')
                    THEN CAST(try_strptime(substr(trim(h1), 1, 10), '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(trim(h1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(trim(h1), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(trim(h1), '[0-9]+([.][0-9]+)?')
                    THEN DATE '1899-12-30' + CAST(floor(CAST(trim(h1) AS DOUBLE)) AS INTEGER) END) AS po_date
    FROM heads WHERE folder = 'purchase_order'
), per_day AS (SELECT currency, rate_date, max(rate) AS rate FROM fx_rates GROUP BY ALL),
pick AS (
    SELECT p.file_path, arg_max(d.rate, d.rate_date) AS rate, max(d.rate_date) AS d
    FROM po p JOIN per_day d ON d.currency = p.currency AND d.rate_date <= p.po_date GROUP BY 1
)
SELECT p.file_path, p.po_date, p.currency,
       CAST(CASE WHEN p.currency = 'IDR' THEN 1 WHEN p.po_date IS NULL THEN 0 ELSE coalesce(k.rate, 0) END
            AS DECIMAL(18, 6)) AS rate,
       CASE WHEN p.currency = 'IDR' THEN FALSE WHEN p.po_date IS NULL THEN TRUE ELSE k.rate IS NULL END AS rate_missing
FROM po p LEFT JOIN pick k USING (file_path)"""

# Purchase-order files accepted by every check, with their heads.
PO_CTE = SPLIT_CTE + """,
po_lines AS (SELECT * FROM lines WHERE folder = 'purchase_order'),
po_heads AS (SELECT * FROM heads WHERE folder = 'purchase_order'),
br AS (SELECT upper(rtrim(branch_name)) AS k, min(branch_id) AS branch_id FROM stock_locations
       WHERE branch_name IS NOT NULL GROUP BY 1),
sp AS (SELECT upper(rtrim(store_name)) AS k, min(supplier_id) AS supplier_id FROM supplier_master
       WHERE store_name IS NOT NULL GROUP BY 1),
pr AS (SELECT upper(rtrim(sku)) AS k, min(product_id) AS product_id FROM product_master
       WHERE sku IS NOT NULL GROUP BY 1),
dated AS (
    SELECT file_path, h2, h3, h4, h5 AS currency,
           coalesce(
               CASE WHEN regexp_full_match(trim(h1), '[0-9]{4}-[0-9]{2}-[0-9]{2}( .*|T.*)?')
                    THEN CAST(try_strptime(substr(trim(h1), 1, 10), '%Y-%m-%d') AS DATE) END,
               CASE WHEN regexp_full_match(trim(h1), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                    THEN CAST(try_strptime(trim(h1), '%d/%m/%Y') AS DATE) END,
               CASE WHEN regexp_full_match(trim(h1), '[0-9]+([.][0-9]+)?')
                    THEN DATE '1899-12-30' + CAST(floor(CAST(trim(h1) AS DOUBLE)) AS INTEGER) END) AS po_date
    FROM po_heads
),
priced AS (
    SELECT l.file_path, l.sheet_row, l.f1,
           TRY_CAST(trim(l.f3) AS DECIMAL(18, 6)) AS qty, TRY_CAST(trim(l.f4) AS DECIMAL(18, 6)) AS price,
           CASE WHEN d.h4 IS NULL THEN CAST(0 AS DECIMAL(5, 2)) ELSE TRY_CAST(trim(d.h4) AS DECIMAL(5, 2)) END AS vat,
           br.branch_id, sp.supplier_id, pr.product_id
    FROM po_lines l JOIN dated d USING (file_path)
    LEFT JOIN br ON br.k = upper(rtrim(d.h3)) LEFT JOIN sp ON sp.k = upper(rtrim(d.h2))
    LEFT JOIN pr ON pr.k = upper(rtrim(l.f1))
),
bad AS (
    SELECT file_path FROM po_lines WHERE f1 IS NOT NULL
        AND f1 NOT IN (SELECT sku FROM product_master WHERE sku IS NOT NULL)
    UNION SELECT file_path FROM po_lines GROUP BY file_path, f1 HAVING count(*) > 1
    UNION SELECT file_path FROM priced WHERE branch_id IS NULL OR supplier_id IS NULL OR product_id IS NULL
    UNION SELECT file_path FROM priced WHERE qty IS NULL OR price IS NULL
    UNION SELECT file_path FROM dated WHERE po_date IS NULL
),
accepted AS (
    SELECT * FROM dated WHERE file_path NOT IN (SELECT file_path FROM bad)
      AND file_path IN (SELECT file_path FROM po_lines)
),
nums AS (SELECT DISTINCT trans_num FROM erp_docs WHERE regexp_full_match(trans_num, 'TRPO[0-9]{11}')),
lastpo AS (SELECT substr(trans_num, 5, 4) AS period, max(CAST(substr(trans_num, 9, 7) AS BIGINT)) AS c
           FROM nums GROUP BY 1),
per_day AS (SELECT currency, rate_date, max(rate) AS rate FROM fx_rates GROUP BY ALL),
rates AS (
    SELECT a.file_path, arg_max(d.rate, d.rate_date) AS rate
    FROM accepted a JOIN per_day d ON d.currency = a.currency AND d.rate_date <= a.po_date GROUP BY 1
),
lines_out AS (
    SELECT p.*, CAST(CAST(p.qty AS DECIMAL(38, 6)) * CAST(p.price AS DECIMAL(38, 6)) AS DECIMAL(18, 6)) AS net
    FROM priced p WHERE p.file_path IN (SELECT file_path FROM accepted)
),
totals AS (
    SELECT file_path, CAST(sum(CAST(net + net * CAST(vat AS DECIMAL(38, 6)) / 100 AS DECIMAL(18, 6)))
                           AS DECIMAL(28, 6)) AS grand_total,
           min(supplier_id) AS supplier_id, min(branch_id) AS branch_id
    FROM lines_out GROUP BY 1
),
po_out AS (
    SELECT 'TRPO' || strftime(a.po_date, '%y%m') || lpad(CAST(coalesce(l.c, 0) + row_number() OVER (
               PARTITION BY strftime(a.po_date, '%y%m') ORDER BY a.po_date, a.file_path) AS VARCHAR), 7, '0')
               AS po_number,
           a.file_path, a.po_date, t.supplier_id, t.branch_id, a.currency,
           CAST(CASE WHEN a.currency = 'IDR' THEN 1 ELSE coalesce(r.rate, 0) END AS DECIMAL(18, 6)) AS rate,
           CASE WHEN a.currency = 'IDR' THEN FALSE ELSE r.rate IS NULL END AS rate_missing,
           t.grand_total, 4 AS status
    FROM accepted a JOIN totals t USING (file_path)
    LEFT JOIN rates r USING (file_path) LEFT JOIN lastpo l ON l.period = strftime(a.po_date, '%y%m')
)"""

PURCHASE_ORDERS_SQL = "WITH " + PO_CTE + "\nSELECT * FROM po_out"

PURCHASE_ORDER_IMPORT_SQL = "WITH " + PO_CTE + """
SELECT h.po_number, l.file_path, l.sheet_row, h.po_date, h.supplier_id, h.branch_id, h.currency, h.rate,
       h.rate_missing, l.product_id, l.qty, l.price, l.vat,
       CAST(l.net + l.net * CAST(l.vat AS DECIMAL(38, 6)) / 100 AS DECIMAL(18, 6)) AS line_total,
       CAST(h.grand_total AS DECIMAL(18, 6)) AS head_total, 1 AS line_status
FROM lines_out l JOIN po_out h USING (file_path)"""

PROMO_HEADER_PARSE_SQL = "WITH " + SPLIT_CTE + """,
p AS (
    SELECT file_path, h1, h2, h3, h4, h5, h6, h7,
           list_transform(string_split(h3, ','), lambda x: trim(x)) AS parts,
           list_transform(string_split(lower(h6), ','), lambda x: trim(x)) AS days
    FROM heads WHERE folder = 'promotion'
), d AS (
    SELECT *,
        CASE WHEN h3 IS NULL THEN NULL WHEN regexp_full_match(parts[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN strftime(try_strptime(parts[1], '%Y-%m-%d'), '%m/%d/%Y') END AS start_date,
        CASE WHEN h3 IS NULL THEN NULL WHEN regexp_full_match(coalesce(parts[2], parts[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN strftime(try_strptime(coalesce(parts[2], parts[1]), '%Y-%m-%d'), '%m/%d/%Y') END AS end_date,
        list_transform(days, lambda x: list_position(
            ['senin', 'selasa', 'rabu', 'kamis', 'jumat', 'sabtu', 'minggu'], x)) AS idx
    FROM p
)
SELECT file_path, coalesce(h1, '') AS name, coalesce(h2, '') AS description, start_date, end_date,
       CASE WHEN h4 IS NULL THEN CAST([] AS VARCHAR[])
            ELSE string_split(replace(replace(h4, ', ', ','), '  ', ' '), ',') END AS outlets,
       coalesce(h5, '') AS trigger_sku,
       CASE WHEN h6 IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_transform(list_filter(idx, lambda i: i IS NOT NULL AND i > 0), lambda i:
                 ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][i]) END AS weekdays,
       CASE WHEN h7 IS NULL THEN []
            ELSE list_transform(list_filter(list_transform(string_split(h7, ','), lambda x: string_split(trim(x), '-')),
                                            lambda x: len(x) = 2),
                                lambda x: {'start': trim(x[1]), 'end': trim(x[2])}) END AS ranges,
       (h3 IS NOT NULL AND (start_date IS NULL OR end_date IS NULL))
           OR (h6 IS NOT NULL AND list_bool_or(list_transform(idx, lambda i: i IS NULL OR i = 0))) AS bad
FROM d"""

PROMOTION_RESULTS_SQL = "WITH " + SPLIT_CTE + ", parsed AS (" + PROMO_HEADER_PARSE_SQL + """), promos AS (
    SELECT file_path, sheet_row, upper(rtrim(f1)) AS sku, list_transform(outlets, lambda x: upper(rtrim(x))) AS outlets,
           upper(rtrim(trigger_sku)) AS trigger, weekdays, ranges, CAST(strptime(start_date, '%m/%d/%Y') AS DATE) AS first,
           CAST(strptime(end_date, '%m/%d/%Y') AS DATE) AS last
    FROM lines JOIN parsed USING (file_path) WHERE folder = 'promotion' AND f1 IS NOT NULL AND NOT bad
), sold AS (
    SELECT order_id, upper(rtrim(sku)) AS line_sku, upper(rtrim(outlet_name)) AS outlet, quantity, subtotal_detail,
           CAST(order_date AS DATE) AS day, strftime(order_date, '%H:%M') AS clock, dayname(order_date) AS weekday
    FROM staged_lines
)
SELECT file_path, sheet_row, coalesce(sum(quantity) FILTER (day >= first), 0) AS qty,
       coalesce(sum(subtotal_detail) FILTER (day >= first), 0) AS revenue,
       coalesce(sum(quantity) FILTER (day < first), 0) AS qty_before,
       coalesce(sum(subtotal_detail) FILTER (day < first), 0) AS revenue_before
FROM promos LEFT JOIN sold ON line_sku = promos.sku AND first <= last AND day <= last AND day >= first - CAST(last - first + 1 AS INTEGER)
    AND (len(outlets) = 0 OR list_contains(outlets, outlet))
    AND (trigger = '' OR order_id IN (SELECT t.order_id FROM sold t WHERE t.line_sku = trigger))
    AND (len(ranges) = 0 OR (len(weekdays) = 0 OR list_contains(weekdays, weekday)) AND len(list_filter(ranges, lambda r:
        regexp_full_match(r['start'] || r['end'], '(([01][0-9]|2[0-3]):[0-5][0-9]){2}') AND clock BETWEEN r['start'] AND r['end'])) > 0)
GROUP BY file_path, sheet_row"""
