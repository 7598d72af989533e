"""Per-test classification of readings on each of the product's scales."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlens.functions import advisory_status, map_status, oc_status, ph_status


def classify_npk(tests: DataFrame) -> DataFrame:
    """Advisory-scale status of N, P and K for every test (NULL reading, NULL status)."""
    return tests.select(
        "test_id",
        advisory_status("nitrogen_val", "nitrogen").alias("nitrogen_status"),
        advisory_status("phosphorus_val", "phosphorus").alias("phosphorus_status"),
        advisory_status("potassium_val", "potassium").alias("potassium_status"),
    )


def classify_npk_map(tests: DataFrame) -> DataFrame:
    """Map-scale status of N, P and K for every test."""
    return tests.select(
        "test_id",
        map_status("nitrogen_val", "nitrogen").alias("nitrogen_status"),
        map_status("phosphorus_val", "phosphorus").alias("phosphorus_status"),
        map_status("potassium_val", "potassium").alias("potassium_status"),
    )


def classify_oc(tests: DataFrame) -> DataFrame:
    """Organic carbon class for every test."""
    return tests.select("test_id", oc_status("organic_carbon").alias("oc_status"))


def classify_ph(tests: DataFrame) -> DataFrame:
    """pH class for every test."""
    return tests.select("test_id", ph_status("ph_val").alias("ph_status"))


def gap_doses(tests: DataFrame, target: Decimal | None = Decimal("280"), factor: Decimal | None = Decimal("2.17")) -> DataFrame:
    """Nitrogen gap dose in exact decimals: 0 when nitrogen reaches
    ``target``, else (target - nitrogen) x factor rounded half away from zero to
    2 places; NULL when nitrogen, target or factor is NULL (0 still wins over a
    NULL factor once nitrogen reaches the target)."""
    n = F.col("nitrogen_val")
    t = F.lit(target) if target is not None else F.lit(None).cast("decimal(12,2)")
    f = F.lit(factor) if factor is not None else F.lit(None).cast("decimal(12,4)")
    gap = (
        F.when(n.isNull() | t.isNull(), F.lit(None))
        .when(n >= t, F.lit(0))
        .otherwise(F.round((t - n) * f, 2))
    )
    return tests.select("test_id", gap.cast("decimal(20,2)").alias("gap"))
