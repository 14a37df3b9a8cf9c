"""Fast decimal rounding of doubles, suitable for per-row use on large tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this magnitude, a scaled double's error is far less than its distance from a rounding tie.
_MAX_FAST_PATH_SCALED = 1e11
_MAX_FAST_PATH_DISTANCE = 0.499


def round_half_up(value: Column, digits: int) -> Column:
    """Round a double's decimal value to ``digits`` places, with ties away from zero.

    Equivalent to ``F.round``, which needs a string conversion and so is only used near a tie.
    """
    scaled = value * 10**digits
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < _MAX_FAST_PATH_DISTANCE) & (
        F.abs(scaled) < _MAX_FAST_PATH_SCALED
    )
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(use_fast_path, rounded / 10**digits + 0.0).otherwise(
        F.round(value, digits)
    )
