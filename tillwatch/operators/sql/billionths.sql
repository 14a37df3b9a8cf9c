-- The decimal value of the amount, as a whole number of billionths.
CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(28, 9)) * 1000000000 AS HUGEINT)
