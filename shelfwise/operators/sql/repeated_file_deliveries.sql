-- Delivery files that arrived more than once: the most copies of one line, and distinct lines.
SELECT feed, source_file, max(copies) AS deliveries, count(*) AS lines
FROM (
    SELECT feed, source_file, line_number, count(*) AS copies
    FROM (
        SELECT 'customers' AS feed, source_file, line_number FROM customer_feed
        UNION ALL SELECT 'products', source_file, line_number FROM product_feed
        UNION ALL SELECT 'stores', source_file, line_number FROM store_feed
        UNION ALL SELECT 'orders', source_file, line_number FROM order_feed
        UNION ALL SELECT 'order_items', source_file, line_number FROM order_item_feed
        UNION ALL SELECT 'inventory_snapshots', source_file, line_number FROM inventory_feed
    ) d
    GROUP BY feed, source_file, line_number
) per_line
GROUP BY feed, source_file
HAVING max(copies) > 1
