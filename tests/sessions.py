"""Spark session configurations that must not affect results."""

from tillwatch import settings

# Force the large-table code paths on small inputs: disable broadcasts and split skewed keys.
LARGE_SCALE_CONF = {settings.BROADCAST_BYTES_KEY: 0, settings.ROWS_PER_TASK_KEY: 20}
# A time zone with daylight saving time and a half-hour UTC offset.
NON_UTC_CONF = {"spark.sql.session.timeZone": "America/St_Johns"}
