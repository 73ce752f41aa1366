"""Business rules and defaults shared across jobs."""

from dataclasses import dataclass
from datetime import date

# Default reporting date that trailing windows count back from.
AS_OF = date(2025, 6, 30)

SCORECARD_DAYS = 90
RANKING_WINDOWS = (7, 30, 90)

# Event types of the five truck telemetry metrics.
SPEED = "SPEED_KMH"
IDLE = "IDLE_MIN"
FUEL = "FUEL_GALLONS"
FRIDGE = "FRIDGE_TEMP_C"
MAINTENANCE = "MAINT_COST"
METRICS = (SPEED, IDLE, FUEL, FRIDGE, MAINTENANCE)

# Refresh interval of each layer when the platform runs continuously.
INGEST_INTERVAL = "1 minute"
OPS_INTERVAL = "5 minutes"
SALES_INTERVAL = "1 hour"
SCORECARD_INTERVAL_SECONDS = 3600


@dataclass(frozen=True)
class ExceptionThresholds:
    """Daily thresholds per truck. Only values strictly above a threshold count as exceptions."""

    fridge_temp_c: float = 8
    idle_minutes: float = 240
    maint_cost: float = 500


DEFAULT_THRESHOLDS = ExceptionThresholds()
