SELECT transaction_id, "timestamp", hour_of_day, day_of_week,
       CAST(hour(${instant}) AS INT) AS utc_hour,
       CAST(isodow(${instant}) - 1 AS INT) AS utc_weekday,
       CAST(hour_of_day = utc_hour AS INT) + CAST(day_of_week = utc_weekday AS INT) = 2 AS agrees
FROM txn_history
