-- The date dimension over the order and delivery dates.
WITH b AS (SELECT min(order_date) AS lo, greatest(max(order_date), max(requested_delivery), max(actual_delivery)) AS hi FROM order_feed),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM b WHERE lo IS NOT NULL)
SELECT d AS date_key, year(d)::BIGINT AS year, quarter(d)::BIGINT AS quarter, month(d)::BIGINT AS month, day(d)::BIGINT AS day,
       (isodow(d) - 1)::BIGINT AS day_of_week, isodow(d) >= 6 AS is_weekend, (((month(d) = 1 AND day(d) = 1) OR (month(d) = 6 AND day(d) = 19 AND year(d) >= 2021) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 11 AND day(d) = 11) OR (month(d) = 12 AND day(d) = 25))
    OR (isodow(d) = 5 AND ((month((d + 1)) = 1 AND day((d + 1)) = 1) OR (month((d + 1)) = 6 AND day((d + 1)) = 19 AND year((d + 1)) >= 2021) OR (month((d + 1)) = 7 AND day((d + 1)) = 4) OR (month((d + 1)) = 11 AND day((d + 1)) = 11) OR (month((d + 1)) = 12 AND day((d + 1)) = 25)))
    OR (isodow(d) = 1 AND ((month((d - 1)) = 1 AND day((d - 1)) = 1) OR (month((d - 1)) = 6 AND day((d - 1)) = 19 AND year((d - 1)) >= 2021) OR (month((d - 1)) = 7 AND day((d - 1)) = 4) OR (month((d - 1)) = 11 AND day((d - 1)) = 11) OR (month((d - 1)) = 12 AND day((d - 1)) = 25)))
    OR (isodow(d) = 1 AND month(d) IN (1, 2) AND day(d) BETWEEN 15 AND 21)
    OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
    OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
    OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
    OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28)) AS is_holiday FROM days
