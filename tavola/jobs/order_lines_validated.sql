-- Lines of known orders (any version) and known items with a present, non-negative quantity.
SELECT l.* FROM order_lines l
WHERE l.order_id IN (SELECT order_id FROM food_orders)
  AND l.menu_item_id IN (SELECT product_id FROM product_master)
  AND l.quantity IS NOT NULL AND l.quantity >= 0
