"""Label and score recoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lab sleep stages: scorable stages and their sleep state (1 = sleep, 0 = wake),
# and the unscorable markers that are dropped.
SLEEP_STAGES = ["N1", "N2", "N3", "REM"]
WAKE_STAGES = ["Wake"]
UNSCORABLE_STAGES = ["A", "Artefact"]
KNOWN_STAGES = WAKE_STAGES + SLEEP_STAGES + UNSCORABLE_STAGES

# Actigraphy interval status: ACTIVE and REST are awake intervals, REST-S sleep.
INTERVAL_STATUS_CODES = {"ACTIVE": 0, "REST": 0, "REST-S": 1}

DEFAULT_THRESHOLD = 0.5


def binary_prediction(score: Column | str, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1 when the score is strictly above the threshold, else 0 (NULL stays NULL)."""
    s = F.col(score) if isinstance(score, str) else score
    return (s > F.lit(threshold)).cast("int")


def stage_state(stage: Column) -> Column:
    """0 for Wake, 1 for N1-N3 and REM, NULL otherwise."""
    return (
        F.when(stage.isin(*WAKE_STAGES), F.lit(0))
        .when(stage.isin(*SLEEP_STAGES), F.lit(1))
        .cast("int")
    )


def interval_status_code(status: Column) -> Column:
    expr = None
    for name, code in INTERVAL_STATUS_CODES.items():
        expr = (F.when if expr is None else expr.when)(status == F.lit(name), F.lit(code))
    return expr.cast("int")
