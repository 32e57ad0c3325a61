-- Stock snapshots extracted, validated and typed as the raw table loads them; pairs below their reorder point per day and store.
WITH v_lines AS (
    SELECT DISTINCT ON (source_file, line_number) source_file, line_number,
        CASE WHEN snapshot_date IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE snapshot_date END AS snapshot_date,
        CASE WHEN store_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE store_id END AS store_id,
        CASE WHEN product_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE product_id END AS product_id,
        CASE WHEN quantity_on_hand IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE quantity_on_hand END AS quantity_on_hand,
        CASE WHEN quantity_reserved IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE quantity_reserved END AS quantity_reserved,
        CASE WHEN reorder_point IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE reorder_point END AS reorder_point,
        CASE WHEN updated_at IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE updated_at END AS updated_at
    FROM inventory_feed
),
v_valid AS (
    SELECT * FROM v_lines
    WHERE NOT ((snapshot_date IS NULL OR trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (store_id IS NULL OR trim(store_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (product_id IS NULL OR trim(product_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = ''))
),
v_typed AS (
    SELECT source_file,
        CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_s[0-9]+\.csv$', 1) AS DATE) AS delivery_day,
        CASE WHEN (snapshot_date IS NULL OR trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DATE) END AS snapshot_date,
        store_id,
        product_id,
        CASE WHEN (quantity_on_hand IS NULL OR trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END AS quantity_on_hand,
        CASE WHEN (quantity_reserved IS NULL OR trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END AS quantity_reserved,
        CASE WHEN (reorder_point IS NULL OR trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END AS reorder_point,
        CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS updated_at,
        (NOT (snapshot_date IS NULL OR trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (snapshot_date IS NULL OR trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN trim(snapshot_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DATE) END IS NULL) OR (length(store_id) > 20) OR (length(product_id) > 20) OR (NOT (quantity_on_hand IS NULL OR trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (quantity_on_hand IS NULL OR trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity_on_hand, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END IS NULL) OR (NOT (quantity_reserved IS NULL OR trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (quantity_reserved IS NULL OR trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(quantity_reserved, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END IS NULL) OR (NOT (reorder_point IS NULL OR trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (reorder_point IS NULL OR trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN trim(reorder_point, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DECIMAL(10,0)) END IS NULL) OR (NOT (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) AS unfit
    FROM v_valid
),
v_loaded AS (
    SELECT *, CAST(quantity_on_hand - quantity_reserved AS DECIMAL(11,0)) AS quantity_available,
        quantity_on_hand - quantity_reserved < reorder_point AS is_below_reorder_point
    FROM v_typed
    WHERE source_file NOT IN (SELECT source_file FROM v_typed WHERE unfit)
),
daily AS (
    SELECT DISTINCT ON (snapshot_date, store_id, product_id) * FROM v_loaded
    ORDER BY snapshot_date, store_id, product_id, updated_at DESC NULLS LAST, delivery_day DESC, source_file DESC
)
SELECT snapshot_date, store_id, count(*) AS pairs,
    count(*) FILTER (WHERE is_below_reorder_point) AS below,
    count(*) FILTER (WHERE is_below_reorder_point IS NULL) AS unknown,
    count(*) FILTER (WHERE is_below_reorder_point) / count(*) AS below_share
FROM daily
GROUP BY snapshot_date, store_id
