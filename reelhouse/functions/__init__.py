"""Column functions: time arithmetic, JSON checks and text normalisation."""

from reelhouse.functions.text import email_norm
from reelhouse.functions.time import (
    elapsed_micros, epoch_seconds, exact_seconds, hour_start, month_start, utc_date,
)

__all__ = ["elapsed_micros", "email_norm", "epoch_seconds", "exact_seconds",
           "hour_start", "month_start", "utc_date"]
