4e-1 * CAST(hour_of_day >= 22 OR hour_of_day <= 6 AS INT) + 2e-1 * CAST(day_of_week >= 5 AS INT)
