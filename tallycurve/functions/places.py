"""Expressions that read a place label such as ``King County, WA``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from tallycurve.functions.text import split_token, strip_text
from tallycurve.model import HOME_COUNTRY

ABROAD = "other"


def city_flag(label: Column) -> Column:
    """Return 1 if the label contains a comma (a county or city); 0 otherwise, even for null."""
    return when(label.contains(","), 1).otherwise(0)


def label_code(label: Column) -> Column:
    """Extract the unvalidated state code: the label's second comma-separated token, stripped."""
    return strip_text(split_token(label))


def resolve_area(
    label: Column, country: Column, state_name: Column, home_country: str = HOME_COUNTRY
) -> Column:
    """Return the reporting area: the state (or label if null) if domestic, else the country."""
    return when(country == home_country, coalesce(state_name, label)).otherwise(country)


def home_or_abroad(country: Column, home_country: str = HOME_COUNTRY) -> Column:
    """Return ``home_country`` or ``other``, to distinguish a state from a same-named country."""
    return when(country == home_country, home_country).otherwise(ABROAD)
