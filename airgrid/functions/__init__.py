"""Column-expression helpers: trimming, numeric coercion, rounding, band lookups, time parsing."""

from airgrid.functions.bands import (accepted_pair, category_fill, category_severity, ica_fill, ica_index,
                                     nom_category, rule_value, severity_category)
from airgrid.functions.numbers import (coerce_number, nan_to_null, round_half_even_exact, settled_mean)
from airgrid.functions.text import blank_to_null, is_ok_status, utrim

__all__ = [
    "accepted_pair", "blank_to_null", "category_fill", "category_severity", "coerce_number",
    "ica_fill", "ica_index", "is_ok_status", "nan_to_null", "nom_category",
    "round_half_even_exact", "rule_value", "settled_mean", "severity_category", "utrim",
]
