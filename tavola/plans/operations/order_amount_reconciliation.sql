WITH recorded AS (
  SELECT order_id, arg_max_null(total_amount, updated_at) AS amount FROM food_orders GROUP BY order_id
), charged AS (
  SELECT order_id, sum(coalesce(quantity, 0) * item_price) AS lines_amount FROM order_lines GROUP BY order_id
), both_sides AS (
  SELECT coalesce(r.order_id, c.order_id) AS order_id, r.order_id IS NOT NULL AS has_order,
         r.amount AS order_amount, CAST(c.lines_amount AS decimal(38, 2)) AS lines_amount
  FROM recorded r FULL JOIN charged c ON r.order_id = c.order_id
)
SELECT *, CAST(order_amount - lines_amount AS decimal(38, 2)) AS difference
FROM both_sides
WHERE order_amount IS DISTINCT FROM lines_amount
