"""Column-level functions: status scales, exact rounding and text checks."""

from loamlens.functions.classify import (
    advisory_status,
    map_status,
    oc_status,
    ph_status,
    summary_nitrogen_status,
)
from loamlens.functions.numeric import exact_avg, hundredths, mean_2dp, mean_double, round_half_up
from loamlens.functions.text import is_blank, is_digits, is_null_or_blank, name_key

__all__ = [
    "advisory_status",
    "map_status",
    "oc_status",
    "ph_status",
    "summary_nitrogen_status",
    "exact_avg",
    "hundredths",
    "mean_2dp",
    "mean_double",
    "round_half_up",
    "is_blank",
    "is_digits",
    "is_null_or_blank",
    "name_key",
]
