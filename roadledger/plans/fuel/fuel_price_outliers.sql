-- Receipts priced more than a quarter above their day's median.
SELECT *, fuel_cost / fuel_qty_l AS unit_price,
       median(fuel_cost / fuel_qty_l) OVER (PARTITION BY transaction_date) AS median_price
FROM (SELECT DISTINCT * FROM fuel_receipts)
WHERE transaction_date IS NOT NULL AND fuel_qty_l > 0 AND fuel_cost > 0
QUALIFY unit_price > 1.25 * median_price
