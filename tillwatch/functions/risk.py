"""Row-level features and rule-based fraud risk scoring."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.rounding import round_half_up


@dataclass(frozen=True)
class RiskRules:
    """Thresholds and weights for the features and the risk score."""

    # Upper bounds are exclusive; all remaining amounts and nulls fall into the top bin.
    amount_bins: tuple[tuple[str, float], ...] = (
        ("micro", 10),
        ("small", 100),
        ("medium", 1000),
    )
    top_bin: str = "large"
    # Added to a user's mean spend before dividing by it.
    spend_offset: float = 0.001
    first_weekend_day: int = 5
    first_night_hour: int = 22
    last_night_hour: int = 6
    # Weights of the time risk score.
    night_weight: float = 0.4
    weekend_weight: float = 0.2
    # Weights of the fraud risk score.
    spend_weight: float = 0.3
    merchant_weight: float = 0.4
    time_weight: float = 0.3


STANDARD_RULES = RiskRules()


def amount_log(amount: Column) -> Column:
    """Return ln(1 + amount), or null where it is undefined."""
    return F.log1p(amount)


def amount_bin(amount: Column, rules: RiskRules = STANDARD_RULES) -> Column:
    """Return the bin label for the amount."""
    bin_cases = (
        F.when(amount < upper_bound, label) for label, upper_bound in rules.amount_bins
    )
    return F.coalesce(*bin_cases, F.lit(rules.top_bin))


def spend_vs_avg(
    amount: Column, mean_spend: Column, rules: RiskRules = STANDARD_RULES
) -> Column:
    """Return the ratio of the amount to the user's mean spend, or null if the divisor is zero."""
    return F.try_divide(amount, mean_spend + rules.spend_offset)


def is_weekend(day_of_week: Column, rules: RiskRules = STANDARD_RULES) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week >= rules.first_weekend_day).cast("int")


def is_night(hour_of_day: Column, rules: RiskRules = STANDARD_RULES) -> Column:
    """Return 1 for hours in the inclusive night range, which spans midnight, otherwise 0."""
    is_daytime = hour_of_day.between(
        rules.last_night_hour + 1, rules.first_night_hour - 1
    )
    return (~is_daytime).cast("int")


def time_risk_score(
    hour_of_day: Column, day_of_week: Column, rules: RiskRules = STANDARD_RULES
) -> Column:
    """Return the weighted sum of a payment's night and weekend indicators."""
    night_risk = rules.night_weight * is_night(hour_of_day, rules)
    return night_risk + rules.weekend_weight * is_weekend(day_of_week, rules)


def score_terms(rules: RiskRules = STANDARD_RULES) -> dict[str, Column]:
    """Compute the three weighted score terms from each row's feature columns."""
    return {
        "spend": rules.spend_weight * F.col("spend_vs_avg"),
        "merchant": rules.merchant_weight * F.col("merchant_fraud_rate"),
        "time": rules.time_weight * F.col("time_risk_score"),
    }


def fraud_risk_score(rules: RiskRules = STANDARD_RULES) -> Column:
    """Return the sum of ``score_terms``. The score has no upper bound and is not a probability."""
    spend, merchant, time = score_terms(rules).values()
    return spend + merchant + time


def round_score(score: Column) -> Column:
    """Round a score to six decimal places so floating-point error cannot affect ranks or ties."""
    return round_half_up(score, 6)


def fraud_count() -> Column:
    """Return an aggregate that counts the rows labelled as fraud."""
    return F.count_if(F.col("is_fraud") == 1)
