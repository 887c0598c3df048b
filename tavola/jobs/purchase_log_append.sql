-- Every purchase-log row exactly as often as it occurs.
SELECT customer_id, order_date, product_id FROM purchase_log
