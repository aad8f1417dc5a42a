"""Column expressions that group email domains, devices and addresses into coarser categories.

Both null and the sentinel count as missing, so these work before and after nulls are filled.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import SENTINEL, SENTINEL_TEXT, plain_decimal

UNKNOWN = "Unknown"


def mail_provider(domain: Column) -> Column:
    """Extract the part of an email domain before the first dot."""
    return F.when(domain != SENTINEL_TEXT, F.substring_index(domain, ".", 1)).otherwise(
        UNKNOWN
    )


def classify_email_domain(domain: Column, commercial_domains: Sequence[str]) -> Column:
    """Return ``commercial`` for an exact match with a listed domain, otherwise ``other``."""
    return F.when(domain.isin(list(commercial_domains)), "commercial").otherwise(
        "other"
    )


def device_family(description: Column) -> Column:
    """Extract the first word of a device description, splitting on any Unicode whitespace."""
    first_word = F.regexp_extract(description, r"\P{IsWhite_Space}+", 0)
    is_known = (description != SENTINEL_TEXT) & (first_word != "")
    return F.when(is_known, first_word).otherwise(UNKNOWN)


def address_key(region: Column, country: Column) -> Column:
    """Combine region and country codes into a composite key, such as ``325.0_87.0``."""
    key = F.concat_ws("_", plain_decimal(region, 1), plain_decimal(country, 1))
    return F.when((region != SENTINEL) & (country != SENTINEL), key).otherwise(UNKNOWN)


def classify_region_risk(region: Column, high_risk_regions: Sequence[float]) -> Column:
    """Return ``High Risk`` for the listed billing regions, otherwise ``Low Risk``."""
    return F.when(region.isin(list(high_risk_regions)), "High Risk").otherwise(
        "Low Risk"
    )
