"""Portfolio KPI expressions.

Ratios are fractional doubles and NULL when the divisor is 0 or NULL,
computed with ``try_divide`` so that ANSI mode never raises on a zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_fill(c: Column | str) -> Column:
    """Treat an absent (NULL) amount or count as zero."""
    return F.coalesce(_col(c), F.lit(0))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double; NULL for a 0 or NULL divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def loss_ratio(total_claim="total_claim", total_premium="total_premium") -> Column:
    """Claims paid per unit of premium."""
    return safe_ratio(total_claim, total_premium)


def claim_frequency(claim_count="claim_count", policy_count="policy_count") -> Column:
    """Claims per paying policy."""
    return safe_ratio(claim_count, policy_count)


def claim_severity(total_claim="total_claim", claim_count="claim_count") -> Column:
    """Mean claim size."""
    return safe_ratio(total_claim, claim_count)


def premium_per_policy(total_premium="total_premium", policy_count="policy_count") -> Column:
    """Mean premium per paying policy."""
    return safe_ratio(total_premium, policy_count)


def claim_per_policy(total_claim="total_claim", policy_count="policy_count") -> Column:
    """Mean claim cost per paying policy."""
    return safe_ratio(total_claim, policy_count)


def with_kpis(df):
    """Add the five portfolio KPIs to a frame of segment totals."""
    return df.withColumns(
        {
            "loss_ratio": loss_ratio(),
            "frequency": claim_frequency(),
            "severity": claim_severity(),
            "premium_per_policy": premium_per_policy(),
            "claim_per_policy": claim_per_policy(),
        }
    )
