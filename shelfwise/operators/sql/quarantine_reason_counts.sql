-- Rejected lines per feed and single validation reason, with the files they came from.
-- Missing-value tokens count as NULL; a file delivered twice counts once.
WITH customers_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN email IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE email END AS email,
        CASE WHEN signup_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE signup_date END AS signup_date
    FROM customer_feed
),
customers_checked AS (
    SELECT 'customers' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN customer_id IS NULL OR regexp_full_match(customer_id, '\s*') THEN 'customer_id is null/blank; ' ELSE '' END ||
        CASE WHEN email IS NULL OR regexp_full_match(email, '\s*') THEN 'email is null/blank; ' ELSE '' END ||
        CASE WHEN signup_date IS NULL OR regexp_full_match(signup_date, '\s*') THEN 'signup_date is null/blank; ' ELSE '' END ||
        CASE WHEN line_number > min(line_number) OVER (PARTITION BY source_file, customer_id) THEN 'duplicate customer_id within file; ' ELSE '' END, '') AS validation_error
    FROM customers_lines
),
products_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sku END AS sku,
        CASE WHEN unit_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unit_price END AS unit_price
    FROM product_feed
),
products_checked AS (
    SELECT 'products' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN product_id IS NULL OR regexp_full_match(product_id, '\s*') THEN 'product_id is null/blank; ' ELSE '' END ||
        CASE WHEN sku IS NULL OR regexp_full_match(sku, '\s*') THEN 'sku is null/blank; ' ELSE '' END ||
        CASE WHEN unit_price IS NULL OR regexp_full_match(unit_price, '\s*') THEN 'unit_price is null/blank; ' ELSE '' END ||
        CASE WHEN line_number > min(line_number) OVER (PARTITION BY source_file, product_id) THEN 'duplicate product_id within file; ' ELSE '' END, '') AS validation_error
    FROM products_lines
),
stores_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN store_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_id END AS store_id,
        CASE WHEN store_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_name END AS store_name
    FROM store_feed
),
stores_checked AS (
    SELECT 'stores' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN store_id IS NULL OR regexp_full_match(store_id, '\s*') THEN 'store_id is null/blank; ' ELSE '' END ||
        CASE WHEN store_name IS NULL OR regexp_full_match(store_name, '\s*') THEN 'store_name is null/blank; ' ELSE '' END ||
        CASE WHEN line_number > min(line_number) OVER (PARTITION BY source_file, store_id) THEN 'duplicate store_id within file; ' ELSE '' END, '') AS validation_error
    FROM stores_lines
),
orders_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_date END AS order_date
    FROM order_feed
),
orders_checked AS (
    SELECT 'orders' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN order_id IS NULL OR regexp_full_match(order_id, '\s*') THEN 'order_id is null/blank; ' ELSE '' END ||
        CASE WHEN customer_id IS NULL OR regexp_full_match(customer_id, '\s*') THEN 'customer_id is null/blank; ' ELSE '' END ||
        CASE WHEN order_date IS NULL OR regexp_full_match(order_date, '\s*') THEN 'order_date is null/blank; ' ELSE '' END ||
        CASE WHEN line_number > min(line_number) OVER (PARTITION BY source_file, order_id) THEN 'duplicate order_id within file; ' ELSE '' END, '') AS validation_error
    FROM orders_lines
),
order_items_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END AS order_item_id,
        CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE quantity END AS quantity
    FROM order_item_feed
),
order_items_checked AS (
    SELECT 'order_items' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN order_item_id IS NULL OR regexp_full_match(order_item_id, '\s*') THEN 'order_item_id is null/blank; ' ELSE '' END ||
        CASE WHEN order_id IS NULL OR regexp_full_match(order_id, '\s*') THEN 'order_id is null/blank; ' ELSE '' END ||
        CASE WHEN product_id IS NULL OR regexp_full_match(product_id, '\s*') THEN 'product_id is null/blank; ' ELSE '' END ||
        CASE WHEN quantity IS NULL OR regexp_full_match(quantity, '\s*') THEN 'quantity is null/blank; ' ELSE '' END ||
        CASE WHEN line_number > min(line_number) OVER (PARTITION BY source_file, order_item_id) THEN 'duplicate order_item_id within file; ' ELSE '' END, '') AS validation_error
    FROM order_items_lines
),
inventory_snapshots_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN snapshot_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE snapshot_date END AS snapshot_date,
        CASE WHEN store_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_id END AS store_id,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id
    FROM inventory_feed
),
inventory_snapshots_checked AS (
    SELECT 'inventory_snapshots' AS feed, source_file, line_number,
        NULLIF(
        CASE WHEN snapshot_date IS NULL OR regexp_full_match(snapshot_date, '\s*') THEN 'snapshot_date is null/blank; ' ELSE '' END ||
        CASE WHEN store_id IS NULL OR regexp_full_match(store_id, '\s*') THEN 'store_id is null/blank; ' ELSE '' END ||
        CASE WHEN product_id IS NULL OR regexp_full_match(product_id, '\s*') THEN 'product_id is null/blank; ' ELSE '' END, '') AS validation_error
    FROM inventory_snapshots_lines
),
checked AS (
    SELECT * FROM customers_checked
    UNION ALL SELECT * FROM products_checked
    UNION ALL SELECT * FROM stores_checked
    UNION ALL SELECT * FROM orders_checked
    UNION ALL SELECT * FROM order_items_checked
    UNION ALL SELECT * FROM inventory_snapshots_checked
)
SELECT feed, reason, count(*) AS lines, count(DISTINCT source_file) AS files
FROM (
    SELECT feed, source_file, unnest(string_split(validation_error, '; ')) AS reason
    FROM checked WHERE validation_error IS NOT NULL
) r
WHERE reason <> ''
GROUP BY feed, reason
