SELECT midnight::DATE AS date_key,
       year(midnight)::INT AS year,
       month(midnight)::INT AS month,
       strftime(midnight, '%Y-%m') AS year_month,
       monthname(midnight) AS month_name,
       day(midnight)::INT AS day_of_month,
       (dayofweek(midnight) + 1)::INT AS day_of_week,
       isodow(midnight) >= 6 AS is_weekend
FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2019-01-01', INTERVAL 1 DAY) AS days(midnight)
