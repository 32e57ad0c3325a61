-- The latest delivered state of every order: lines extracted (missing-value tokens are NULL,
-- a repeated delivery counts once), validated, typed for the raw table (a file with any value
-- unfit for its type loads nothing), then per order the row with the greatest updated_at,
-- ties to the later delivery day.
WITH lines AS (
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
checked AS (
    SELECT *,
        (order_id IS NULL OR trim(order_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (customer_id IS NULL OR trim(customer_id, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') OR (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '')
        OR line_number > min(line_number) OVER (PARTITION BY source_file, order_id) AS rejected
    FROM lines
),
typed AS (
    SELECT source_file, order_id, customer_id, store_id, order_status, payment_method, currency,
        CASE WHEN (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS order_date,
        CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END AS updated_at,
        (length(order_id) > 20) OR (length(customer_id) > 20) OR (length(store_id) > 20) OR (length(order_status) > 20) OR (length(payment_method) > 30) OR (length(currency) > 10) OR (NOT (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (order_date IS NULL OR trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(order_date, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) OR (NOT (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') AND CASE WHEN (updated_at IS NULL OR trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '') THEN NULL ELSE TRY_CAST(CASE WHEN regexp_full_match(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN replace(trim(updated_at, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'T', ' ') END AS TIMESTAMP) END IS NULL) AS unfit
    FROM checked
    WHERE NOT rejected
),
loaded AS (
    SELECT * FROM typed
    WHERE source_file NOT IN (SELECT source_file FROM typed WHERE unfit)
)
SELECT DISTINCT ON (order_id) order_id, customer_id, store_id, order_date,
    upper(order_status) AS order_status, upper(payment_method) AS payment_method,
    upper(currency) AS currency, updated_at
FROM loaded
ORDER BY order_id, updated_at DESC NULLS LAST,
    CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_s[0-9]+\.csv$', 1) AS DATE) DESC,
    source_file DESC
