"""Status scales as Column expressions.

Three scales coexist on purpose: fertilizer advice, the district map and the
dashboard summary each place the upper boundary differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamlens import params


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def advisory_status(value: Column | str, nutrient: str) -> Column:
    """Advisory scale: below low is Low, up to and including high is Medium, above is High.

    NULL stays NULL; negative values are Low.
    """
    low, high = params.THRESHOLDS[nutrient]
    v = _col(value)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < F.lit(low), "Low")
        .when(v <= F.lit(high), "Medium")
        .otherwise("High")
    )


def map_status(value: Column | str, nutrient: str) -> Column:
    """Map scale: NULL or at most 0 is Unknown, below low Low, below high Medium, else High."""
    low, high = params.THRESHOLDS[nutrient]
    v = _col(value)
    return (
        F.when(v.isNull() | (v <= F.lit(0)), "Unknown")
        .when(v < F.lit(low), "Low")
        .when(v < F.lit(high), "Medium")
        .otherwise("High")
    )


def summary_nitrogen_status(mean_n: Column | str) -> Column:
    """Dashboard summary scale for nitrogen: Medium above the low threshold, else Low."""
    low, _ = params.THRESHOLDS["nitrogen"]
    return F.when(_col(mean_n) > F.lit(low), "Medium").otherwise("Low")


def oc_status(value: Column | str) -> Column:
    """Organic carbon: above 0.75 High, above 0.5 Medium, else Low (NULL included)."""
    v = _col(value)
    return (
        F.when(v > F.lit(params.OC_HIGH), "High")
        .when(v > F.lit(params.OC_MEDIUM), "Medium")
        .otherwise("Low")
    )


def ph_status(value: Column | str) -> Column:
    """pH: 6.5 to 7.5 inclusive Neutral, above Alkaline, below or NULL Acidic."""
    lo, hi = params.PH_NEUTRAL
    v = _col(value)
    return (
        F.when(v.isNull(), "Acidic")
        .when(v < F.lit(lo), "Acidic")
        .when(v <= F.lit(hi), "Neutral")
        .otherwise("Alkaline")
    )
