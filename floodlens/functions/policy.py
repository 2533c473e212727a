"""Column expressions for policy records.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four rate columns; note the capital A of the last one.
RATE_COLUMNS = ("basicBuildingRate", "additionalBuildingRate", "basicContentsRate", "AdditionalContentsRate")

# Output names of the per-group rate statistics, in the order of RATE_COLUMNS.
AVERAGE_COLUMNS = (
    "AverageBasicBuildingRate",
    "AverageAdditionalBuildingRate",
    "AverageBasicContentsRate",
    "AverageAdditionalContentsRate",
)

# Numbered zones that collapse to their letter: A01 to A30 and V01 to V30,
# always two digits.
NUMBERED_A_ZONES = tuple(f"A{n:02d}" for n in range(1, 31))
NUMBERED_V_ZONES = tuple(f"V{n:02d}" for n in range(1, 31))
# Zones renamed outright.
ZONE_RENAMES = {"AHB": "AH", "AOB": "AO"}

# Occupancy codes kept by both studies: single-family (1) and its newer code (11).
RESIDENTIAL_OCCUPANCY = (1, 11)
# Subsidy codes kept by the rate study.
RATE_STUDY_SUBSIDY = ("N", "P")
# Rating method excluded from the rate study.
NEWER_RATE_METHOD = "RatingEngine"

# The rate study covers one April-to-March year.
RATE_WINDOW_START = dt.date(2021, 4, 1)
RATE_WINDOW_END = dt.date(2022, 4, 1)  # exclusive
# The cost study starts at the same April and counts 365-day blocks from March 1.
RENEWAL_START = dt.date(2021, 4, 1)
POLICY_YEAR_ANCHOR = dt.date(2021, 3, 1)
DAYS_PER_POLICY_YEAR = 365


def flood_zone_type(zone: Column | str = "ratedFloodZone") -> Column:
    """Simplified flood zone: numbered A and V zones to their letter, AHB and AOB renamed.

    Matching is exact, so 'A1', 'A00', 'a01' and 'AE ' pass through unchanged.
    """
    z = F.col(zone) if isinstance(zone, str) else zone
    expr = F.when(z.isin(*NUMBERED_A_ZONES), F.lit("A")).when(z.isin(*NUMBERED_V_ZONES), F.lit("V"))
    for code, label in ZONE_RENAMES.items():
        expr = expr.when(z == code, F.lit(label))
    return expr.otherwise(z)


def all_zero_rates() -> Column:
    """True when all four rates equal 0; a null rate makes it false, never null."""
    cond = F.lit(True)
    for c in RATE_COLUMNS:
        cond = cond & F.coalesce(F.col(c) == 0, F.lit(False))
    return cond


def all_zero_flag() -> Column:
    """The 0/1 integer flag ``i_AllZeroRates``."""
    return F.when(all_zero_rates(), F.lit(1)).otherwise(F.lit(0))


def blanked_rates(flag: Column | None = None) -> dict[str, Column]:
    """Each rate, or null where the all-zero flag is set (flag computed first)."""
    zero = all_zero_rates() if flag is None else (flag == 1)
    return {c: F.when(~zero, F.col(c)) for c in RATE_COLUMNS}


def days_since_anchor(date_col: str = "policyEffectiveDate", anchor: dt.date = POLICY_YEAR_ANCHOR) -> Column:
    return F.datediff(F.col(date_col), F.lit(anchor)).cast("long")


def policy_year(date_col: str = "policyEffectiveDate", anchor: dt.date = POLICY_YEAR_ANCHOR) -> Column:
    """365-day blocks from the anchor; floor division, so days before it give negative years."""
    return F.floor(days_since_anchor(date_col, anchor) / DAYS_PER_POLICY_YEAR).cast("int")


def april_year(date_col: str = "policyEffectiveDate") -> Column:
    """Year of the April 1 that starts the April-to-March span holding the date."""
    d = F.col(date_col)
    return (F.year(d) - F.when(F.month(d) < 4, 1).otherwise(0)).cast("int")


def new_business_ok(nb_col: str = "originalNBDate", strict: bool = False, cutoff: dt.date = RENEWAL_START) -> Column:
    """First-purchase test of the renewal cohort.

    The default admits a year before the cutoff's year or months January to March
    of any year, as the cost study always has; ``strict`` keeps dates before the
    cutoff only.
    """
    nb = F.col(nb_col)
    if strict:
        return nb < F.lit(cutoff)
    return (F.year(nb) < cutoff.year) | (F.month(nb) < cutoff.month)


def capped_change_ratio(old: Column, new: Column, cap: float = 2.0) -> Column:
    """Relative cost change, capped above at ``cap``.

    Null if either cost is null. A zero base gives ``cap`` when the later cost is
    0 or more and minus infinity otherwise (the float result of dividing by zero,
    with NaN ordered above every number). The division is guarded so it never
    depends on the session's ANSI setting.
    """
    ratio = (new - old).cast("double") / F.when(old != 0, old).cast("double")
    return (
        F.when(old.isNull() | new.isNull(), F.lit(None).cast("double"))
        .when(old == 0, F.when(new >= 0, F.lit(cap)).otherwise(F.lit(float("-inf"))))
        .when(ratio > cap, F.lit(cap))
        .otherwise(ratio)
    )


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (x != float("inf")) & (x != float("-inf"))
