-- The UTC instant that the "timestamp" text names, or null if it is unreadable.
CASE WHEN "timestamp" NOT LIKE '0000%' AND regexp_full_match(
    "timestamp",
    '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
)
THEN try_cast(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)\z', '') AS TIMESTAMP) - to_minutes(
    CASE "timestamp"[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
    * coalesce(60 * try_cast("timestamp"[-5:-4] AS INT) + try_cast("timestamp"[-2:] AS INT), 0)
)
END
