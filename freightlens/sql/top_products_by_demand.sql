-- The ten products with the largest ordered quantity.
SELECT row_number() OVER (ORDER BY total_quantity DESC, product_id)::INTEGER AS rank, product_id, total_quantity
FROM (SELECT product_id, sum(quantity_ordered)::BIGINT AS total_quantity FROM order_feed WHERE product_id IS NOT NULL GROUP BY product_id)
ORDER BY total_quantity DESC, product_id LIMIT 10
