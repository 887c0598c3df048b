WITH current_orders AS (
  SELECT * FROM food_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
), sales AS (
  SELECT CAST(o.order_datetime AS date) AS sales_date, o.channel, l.menu_item_id AS product_id, coalesce(l.quantity, 0) AS units, l.item_price AS price
  FROM order_lines l JOIN current_orders o ON o.order_id = l.order_id
  WHERE lower(trim(o.order_status)) = 'completed'
  UNION ALL
  SELECT CAST(txn_date AS date), 'shop', prod_id, coalesce(qty, 0), price FROM shop_lines
)
SELECT s.sales_date, s.channel, s.product_id, p.product_name, p.category_name, CAST(sum(s.units) AS bigint) AS units, sum(s.units * s.price) AS revenue
FROM sales s LEFT JOIN product_master p ON p.product_id = s.product_id
GROUP BY s.sales_date, s.channel, s.product_id, p.product_name, p.category_name
