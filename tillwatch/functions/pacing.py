"""Producer traffic patterns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A burst run sends at three times its base rate for the first five seconds of every ten.
BURST_FACTOR = 3
BURST_S = 5
BURST_CYCLE_S = 10
# A ramp run increases its rate linearly, reaching five times the base rate at the end.
RAMP_FACTOR = 5


def expected_send_count(elapsed_s: Column) -> Column:
    """Return the number of events each run should have sent after ``elapsed_s`` seconds.

    The result is null if ``traffic_pattern`` is unknown, or ``base_rate`` or ``duration_s`` is missing.
    """
    pattern = F.col("traffic_pattern")
    duration = F.col("duration_s")
    active_s = F.greatest(F.least(elapsed_s, duration), F.lit(0)).cast("double")
    burst_time_s = F.floor(active_s / BURST_CYCLE_S) * BURST_S
    burst_time_s += F.least(active_s % BURST_CYCLE_S, F.lit(BURST_S))
    extra_s = (
        F.when(pattern == "steady", 0.0)
        .when(pattern == "burst", (BURST_FACTOR - 1) * burst_time_s)
        .when(
            pattern == "ramp",
            (RAMP_FACTOR - 1) * active_s * F.try_divide(active_s, duration) / 2,
        )
    )
    return F.when(duration > 0, F.col("base_rate") * (active_s + extra_s))
