"""Schema and expected column values for payment records."""

RECORD_TYPES = {
    "transaction_id": "string",
    "user_id": "bigint",
    "merchant_id": "bigint",
    "merchant_name": "string",
    "category": "string",
    "amount": "double",
    "currency": "string",
    "country": "string",
    "is_fraud": "bigint",
    "hour_of_day": "bigint",
    "day_of_week": "bigint",
    "timestamp": "string",
}
RECORD_COLUMNS = tuple(RECORD_TYPES)
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)

# Expected values of the three categorical columns.
CATEGORIES = (
    "grocery",
    "entertainment",
    "travel",
    "dining",
    "utilities",
    "healthcare",
    "retail",
    "electronics",
    "insurance",
    "transfer",
)
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD")
COUNTRIES = ("US", "UK", "CA", "DE", "FR", "AU", "JP", "SG")
EXPECTED_VALUES = {"category": CATEGORIES, "currency": CURRENCIES, "country": COUNTRIES}

# Inclusive ranges for the numeric columns. Day 0 is Monday.
AMOUNT_RANGE = (0.01, 50_000.0)
LABEL_RANGE = (0, 1)
HOUR_RANGE = (0, 23)
DAY_RANGE = (0, 6)
