"""Shared business rules for assaults, age groups, case closure and address matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, trim, upper, when

from blotter.functions.numbers import Band, assign_band

# Offence description, open statuses and victim age groups used in the published reports.
ASSAULT = "AGGRAVATED ASSAULT"
OPEN_STATUSES = ("UNK", "Invest Cont")
AGE_BANDS: tuple[Band, ...] = (
    ("Kids", None, 17),
    ("Young Adults", 18, 24),
    ("Adults", 25, 64),
    ("Elderly", 65, None),
)


def is_assault(crime_desc: Column) -> Column:
    """Whether the offence text names an aggravated assault, in exactly that case and spacing."""
    return crime_desc.contains(ASSAULT)


def is_open(status: Column, open_statuses: Sequence[str] = OPEN_STATUSES) -> Column:
    """Check whether the status exactly matches an open status. A null status returns null."""
    return when(status.isNotNull(), status.isin(*open_statuses))


def is_closed(
    status: Column,
    open_statuses: Sequence[str] = OPEN_STATUSES,
    *,
    if_missing: bool = True,
) -> Column:
    """Check whether the status is not an open status. A null status returns `if_missing`."""
    return coalesce(~is_open(status, open_statuses), lit(if_missing))


def normalize_open_status(status: Column) -> Column:
    """Return the matching open status, ignoring case and surrounding spaces, or null if none."""
    matches = (
        when(status.rlike(rf"(?i)\A *{label} *\z"), label) for label in OPEN_STATUSES
    )
    return coalesce(*matches)


def closes_case(status: Column, withdrawn: Column) -> Column:
    """Check whether an update closes its case. Withdrawals do not count as closures."""
    return ~withdrawn & is_closed(status)


def age_group(age: Column, bands: Sequence[Band] = AGE_BANDS) -> Column:
    """Return the victim's age group. Ages <= 0 mark missing source data and map to 'Unknown'."""
    return assign_band(when(age > 0, age), bands)


def normal_address(address: Column) -> Column:
    """Trim and uppercase an address and collapse repeated spaces. Return null if it is blank."""
    trimmed = trim(address)
    collapsed = when(trimmed.contains("  "), regexp_replace(trimmed, " +", " "))
    return upper(collapsed.when(trimmed != "", trimmed))
