"""Reference SQL (DuckDB dialect) for the catalog lookups."""

CATALOG_ACTIVE_SQL = """
SELECT product_id, sku, product_name FROM product_master
WHERE flag_active = 1 AND ((created_by IN ('import_bot', 'merch02', 'ops03') AND product_id >= 77471)
                           OR length(rtrim(sku)) > 11)"""

CATALOG_SEARCH_SQL = "SELECT * FROM (" + CATALOG_ACTIVE_SQL + ") WHERE lower(product_name) LIKE '%tops%'"

SUPPLIER_SEARCH_SQL = "SELECT supplier_id, store_name FROM supplier_master WHERE lower(store_name) LIKE '%jaya%'"
