round(CAST(max(${billionths}) AS DECIMAL(38, 0)), -7) / 1e9
