"""Policy cohorts: the rows each study starts from.

Filters are written on the raw columns (a date range, ``IN`` lists, ``<>``), so
Catalyst pushes them into the Parquet scan; only the derived columns are added
after.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodlens.functions.policy import (
    NEWER_RATE_METHOD,
    RATE_STUDY_SUBSIDY,
    RATE_WINDOW_END,
    RATE_WINDOW_START,
    RENEWAL_START,
    RESIDENTIAL_OCCUPANCY,
    all_zero_flag,
    blanked_rates,
    days_since_anchor,
    flood_zone_type,
    new_business_ok,
    policy_year,
)


def with_calendar_parts(df: DataFrame, date_col: str = "policyEffectiveDate") -> DataFrame:
    return df.withColumns({"Year": F.year(date_col).cast("int"), "Month": F.month(date_col).cast("int")})


def rate_filters(window: tuple[dt.date, dt.date] | None = (RATE_WINDOW_START, RATE_WINDOW_END)) -> list:
    """Eligibility of the rate study; ``window`` is [start, end) or None for any date."""
    d = F.col("policyEffectiveDate")
    conds = [] if window is None else [d >= F.lit(window[0]), d < F.lit(window[1])]
    return conds + [
        F.col("occupancyType").isin(*RESIDENTIAL_OCCUPANCY),
        F.col("rateMethod") != NEWER_RATE_METHOD,
        F.col("censusTract") != "",
        F.col("ratedFloodZone") != "",
        F.col("subsidizedRateType").isin(*RATE_STUDY_SUBSIDY),
    ]


def _and(conds) -> F.Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def rate_cohort(policies: DataFrame, start: dt.date = RATE_WINDOW_START, end: dt.date = RATE_WINDOW_END) -> DataFrame:
    """Policies eligible for the tract rate summary, plus ``Year`` and ``Month``.

    A null in any tested column drops the row; repeated rows stay.
    """
    return with_calendar_parts(policies.where(_and(rate_filters((start, end)))))


def clean_rates(df: DataFrame) -> DataFrame:
    """Add ``i_AllZeroRates`` and blank the four rates where it is 1."""
    flagged = df.withColumn("i_AllZeroRates", all_zero_flag())
    return flagged.withColumns(blanked_rates(F.col("i_AllZeroRates")))


def with_flood_zone_type(df: DataFrame) -> DataFrame:
    return df.withColumn("FloodZoneType", flood_zone_type("ratedFloodZone"))


def cleaned_rate_cohort(policies: DataFrame) -> DataFrame:
    return with_flood_zone_type(clean_rates(rate_cohort(policies)))


def renewal_filters(states: Sequence[str] | None, strict: bool = False, start: dt.date = RENEWAL_START) -> list:
    conds = [
        F.col("policyEffectiveDate") >= F.lit(start),
        F.col("occupancyType").isin(*RESIDENTIAL_OCCUPANCY),
        F.col("censusTract") != "",
        F.col("ratedFloodZone") != "",
        new_business_ok(strict=strict),
    ]
    if states is None:
        conds.append(F.col("propertyState").isNotNull())
    else:
        conds.append(F.col("propertyState").isin(*states))
    return conds


def renewal_cohort(policies: DataFrame, states: Sequence[str] | None = ("FL",), strict: bool = False) -> DataFrame:
    """Policies of the cost study with their 365-day policy year.

    ``states=None`` keeps every non-null state.
    """
    rows = with_calendar_parts(policies.where(_and(renewal_filters(states, strict))))
    return rows.withColumns(
        {"DaysSinceMarch2021": days_since_anchor(), "YearsSinceMarch2021": policy_year()}
    )
