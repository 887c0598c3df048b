-- Ingredient cost of one unit of each product with a recipe.
SELECT p.product_id AS pizza_id, p.product_name AS pizza_name,
       CAST(round(sum(r.qty_required * r.cost_per_unit), 2) AS DECIMAL(38,2)) AS ingredient_cost
FROM recipes r JOIN product_master p ON p.product_id = r.product_id
GROUP BY 1, 2 ORDER BY ingredient_cost DESC NULLS LAST, pizza_id
