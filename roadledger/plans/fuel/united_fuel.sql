-- The distinct fills of both channels, without their keys.
SELECT 'card' AS channel, transaction_id, vin, fuel_liters, odometer_reading, fill_time,
       CAST(NULL AS DOUBLE) AS fuel_cost
FROM fuel_transactions
UNION
SELECT 'receipt', NULL, vin, fuel_qty_l, odometer_km, to_timestamp(epoch(transaction_date)), fuel_cost
FROM fuel_receipts
