-- Products holding at least one percent of the loaded order lines, with their line counts;
-- every feed extracted, validated and typed as the raw tables load them.
WITH o_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN customer_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE customer_id END AS customer_id,
        CASE WHEN store_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_id END AS store_id,
        CASE WHEN order_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_date END AS order_date,
        CASE WHEN order_status IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_status END AS order_status,
        CASE WHEN payment_method IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE payment_method END AS payment_method,
        CASE WHEN currency IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE currency END AS currency,
        CASE WHEN updated_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE updated_at END AS updated_at
    FROM order_feed
),
o_valid AS (
    SELECT * EXCLUDE (_first) FROM (
        SELECT *, min(line_number) OVER (PARTITION BY source_file, order_id) AS _first
        FROM o_lines
    ) l
    WHERE NOT ((order_id IS NULL OR trim(order_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (customer_id IS NULL OR trim(customer_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
        OR line_number > _first)
),
o_typed AS (
    SELECT source_file,
        CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_s[0-9]+\.csv$', 1) AS DATE) AS delivery_day,
        order_id,
        customer_id,
        store_id,
        CASE WHEN (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS order_date,
        order_status,
        payment_method,
        currency,
        CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS updated_at,
        (length(order_id) > 20) OR (length(customer_id) > 20) OR (length(store_id) > 20) OR (NOT (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) OR (length(order_status) > 20) OR (length(payment_method) > 30) OR (length(currency) > 10) OR (NOT (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) AS unfit
    FROM o_valid
),
o_latest AS (
    SELECT DISTINCT ON (order_id) * FROM o_typed
    WHERE source_file NOT IN (SELECT source_file FROM o_typed WHERE unfit)
    ORDER BY order_id, updated_at DESC NULLS LAST, delivery_day DESC, source_file DESC
),
i_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN order_item_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_item_id END AS order_item_id,
        CASE WHEN order_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE order_id END AS order_id,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN quantity IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE quantity END AS quantity,
        CASE WHEN unit_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN discount_amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE discount_amount END AS discount_amount,
        CASE WHEN line_total IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE line_total END AS line_total,
        CASE WHEN updated_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE updated_at END AS updated_at
    FROM order_item_feed
),
i_valid AS (
    SELECT * EXCLUDE (_first) FROM (
        SELECT *, min(line_number) OVER (PARTITION BY source_file, order_item_id) AS _first
        FROM i_lines
    ) l
    WHERE NOT ((order_item_id IS NULL OR trim(order_item_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (order_id IS NULL OR trim(order_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (product_id IS NULL OR trim(product_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (quantity IS NULL OR trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
        OR line_number > _first)
),
i_typed AS (
    SELECT source_file,
        CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_s[0-9]+\.csv$', 1) AS DATE) AS delivery_day,
        order_item_id,
        order_id,
        product_id,
        CASE WHEN (quantity IS NULL OR trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END AS quantity,
        CASE WHEN (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END AS unit_price,
        CASE WHEN (discount_amount IS NULL OR trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END AS discount_amount,
        CASE WHEN (line_total IS NULL OR trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END AS line_total,
        CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS updated_at,
        (length(order_item_id) > 20) OR (length(order_id) > 20) OR (length(product_id) > 20) OR (NOT (quantity IS NULL OR trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (quantity IS NULL OR trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END IS NULL) OR (NOT (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END IS NULL) OR (NOT (discount_amount IS NULL OR trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (discount_amount IS NULL OR trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(discount_amount, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END IS NULL) OR (NOT (line_total IS NULL OR trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (line_total IS NULL OR trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(line_total, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END IS NULL) OR (NOT (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) AS unfit
    FROM i_valid
),
i_latest AS (
    SELECT DISTINCT ON (order_item_id) * FROM i_typed
    WHERE source_file NOT IN (SELECT source_file FROM i_typed WHERE unfit)
    ORDER BY order_item_id, updated_at DESC NULLS LAST, delivery_day DESC, source_file DESC
),
p_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN sku IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE sku END AS sku,
        CASE WHEN product_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_name END AS product_name,
        CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS category,
        CASE WHEN subcategory IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE subcategory END AS subcategory,
        CASE WHEN brand IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE brand END AS brand,
        CASE WHEN unit_cost IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unit_cost END AS unit_cost,
        CASE WHEN unit_price IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE unit_price END AS unit_price,
        CASE WHEN is_active IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_active END AS is_active,
        CASE WHEN created_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE created_at END AS created_at,
        CASE WHEN updated_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE updated_at END AS updated_at
    FROM product_feed
),
p_valid AS (
    SELECT * EXCLUDE (_first) FROM (
        SELECT *, min(line_number) OVER (PARTITION BY source_file, product_id) AS _first
        FROM p_lines
    ) l
    WHERE NOT ((product_id IS NULL OR trim(product_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (sku IS NULL OR trim(sku, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
        OR line_number > _first)
),
p_typed AS (
    SELECT source_file,
        CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_s[0-9]+\.csv$', 1) AS DATE) AS delivery_day,
        product_id,
        sku,
        product_name,
        category,
        subcategory,
        brand,
        CASE WHEN (unit_cost IS NULL OR trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END AS unit_cost,
        CASE WHEN (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END AS unit_price,
        is_active,
        CASE WHEN (created_at IS NULL OR trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS created_at,
        CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS updated_at,
        (length(product_id) > 20) OR (length(sku) > 50) OR (length(product_name) > 255) OR (length(category) > 100) OR (length(subcategory) > 100) OR (length(brand) > 100) OR (NOT (unit_cost IS NULL OR trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (unit_cost IS NULL OR trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_cost, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END IS NULL) OR (NOT (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (unit_price IS NULL OR trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(unit_price, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(12,2)) END IS NULL) OR (length(is_active) > 10) OR (NOT (created_at IS NULL OR trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (created_at IS NULL OR trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(created_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) OR (NOT (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) AS unfit
    FROM p_valid
),
p_latest AS (
    SELECT DISTINCT ON (product_id) * FROM p_typed
    WHERE source_file NOT IN (SELECT source_file FROM p_typed WHERE unfit)
    ORDER BY product_id, updated_at DESC NULLS LAST, delivery_day DESC, source_file DESC
),
i_loaded AS (
    SELECT * FROM i_typed
    WHERE source_file NOT IN (SELECT source_file FROM i_typed WHERE unfit)
)
SELECT product_id, CAST(count(*) AS DOUBLE) AS lines_est
FROM i_loaded WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM i_loaded WHERE product_id IS NOT NULL)
