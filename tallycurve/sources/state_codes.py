"""Default US state code lookup, used when a job is not given one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycurve.model import TEXT, schema
from tallycurve.operators.reshape import literal_table

# Postal codes of the states and territories, by name. The names match those historically used in
# the published tables, which is why "America Samoas" keeps its spelling and Guam is absent.
US_STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "America Samoas": "AS",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Northern Mariana Islands": "MP",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Palau": "PW",
    "Pennsylvania": "PA",
    "Puerto Rico": "PR",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virgin Islands": "VI",
    "Virginia": "VA",
    "Washington": "WA",
    "Washington, D.C.": "DC",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}


def build_code_table(
    spark: SparkSession, name_to_code: Mapping[str, str] = US_STATE_CODES
) -> DataFrame:
    """Build a (code, name) lookup table from a Python mapping, using :func:`invert_mapping`."""
    return invert_mapping(
        literal_table(spark, name_to_code.items(), schema(name=TEXT, code=TEXT))
    )


def invert_mapping(mapping_df: DataFrame) -> DataFrame:
    """Invert a name-to-code table into a (code, name) lookup table.

    The lookup key must be unique, so a code with several names keeps the one that sorts last.
    """
    return mapping_df.groupBy("code").agg(F.max("name").alias("name"))
