"""Column expressions used by the models."""

from policyframe.functions.calendar import (
    AGE_BANDS,
    age_band,
    as_date,
    as_timestamp,
    calendar_age,
    calendar_month,
    calendar_year,
    month_start,
    previous_day,
)
from policyframe.functions.kpis import (
    claim_frequency,
    claim_per_policy,
    claim_severity,
    loss_ratio,
    premium_per_policy,
    safe_ratio,
    with_kpis,
    zero_fill,
)

__all__ = [
    "AGE_BANDS",
    "age_band",
    "as_date",
    "as_timestamp",
    "calendar_age",
    "calendar_month",
    "calendar_year",
    "month_start",
    "previous_day",
    "claim_frequency",
    "claim_per_policy",
    "claim_severity",
    "loss_ratio",
    "premium_per_policy",
    "safe_ratio",
    "with_kpis",
    "zero_fill",
]
