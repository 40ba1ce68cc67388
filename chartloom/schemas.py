"""Table schemas: column names, lossless data types and CSV export headers."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(14, 2)
MONEY_TOTAL = DecimalType(24, 2)


class Field(NamedTuple):
    """A column definition, including its header name in CSV exports."""

    name: str
    data_type: DataType
    header: str | None = None


@dataclass(frozen=True)
class Table:
    """A table's name and declared schema."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema, with all columns nullable."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )

    def headers(self, *columns: str) -> dict[str, str]:
        """Map the given columns (all by default) to their CSV header names."""
        header_by_column = {
            field.name: field.header or field.name for field in self.fields
        }
        return {
            column: header_by_column[column] for column in columns or header_by_column
        }


PATIENTS = Table(
    "patients",
    (
        Field("id", TEXT, "Id"),
        Field("birthdate", DATE, "BIRTHDATE"),
        Field("deathdate", DATE, "DEATHDATE"),
        Field("ssn", TEXT, "SSN"),
        Field("drivers", TEXT, "DRIVERS"),
        Field("passport", TEXT, "PASSPORT"),
        Field("name_prefix", TEXT, "PREFIX"),
        Field("first_name", TEXT, "FIRST"),
        Field("middle_name", TEXT, "MIDDLE"),
        Field("last_name", TEXT, "LAST"),
        Field("name_suffix", TEXT, "SUFFIX"),
        Field("maiden_name", TEXT, "MAIDEN"),
        Field("marital", TEXT, "MARITAL"),
        Field("race", TEXT, "RACE"),
        Field("ethnicity", TEXT, "ETHNICITY"),
        Field("gender", TEXT, "GENDER"),
        Field("birthplace", TEXT, "BIRTHPLACE"),
        Field("address", TEXT, "ADDRESS"),
        Field("city", TEXT, "CITY"),
        Field("state_name", TEXT, "STATE"),
        Field("county", TEXT, "COUNTY"),
        Field("fips", INT, "FIPS"),
        Field("zip", TEXT, "ZIP"),
        Field("lat", DOUBLE, "LAT"),
        Field("lon", DOUBLE, "LON"),
        Field("healthcare_expenses", MONEY, "HEALTHCARE_EXPENSES"),
        Field("healthcare_coverage", MONEY, "HEALTHCARE_COVERAGE"),
        Field("income", INT, "INCOME"),
    ),
)

ENCOUNTERS = Table(
    "encounters",
    (
        Field("id", TEXT, "Id"),
        Field("start_at", TIMESTAMP, "START"),
        Field("stop_at", TIMESTAMP, "STOP"),
        Field("patient", TEXT, "PATIENT"),
        Field("organization", TEXT, "ORGANIZATION"),
        Field("provider", TEXT, "PROVIDER"),
        Field("payer", TEXT, "PAYER"),
        Field("encounterclass", TEXT, "ENCOUNTERCLASS"),
        Field("code", LONG, "CODE"),
        Field("description", TEXT, "DESCRIPTION"),
        Field("base_encounter_cost", MONEY, "BASE_ENCOUNTER_COST"),
        Field("total_claim_cost", MONEY, "TOTAL_CLAIM_COST"),
        Field("payer_coverage", MONEY, "PAYER_COVERAGE"),
        Field("reasoncode", LONG, "REASONCODE"),
        Field("reasondescription", TEXT, "REASONDESCRIPTION"),
    ),
)

OBSERVATIONS = Table(
    "observations",
    (
        Field("observed_at", TIMESTAMP, "DATE"),
        Field("patient", TEXT, "PATIENT"),
        Field("encounter", TEXT, "ENCOUNTER"),
        Field("category", TEXT, "CATEGORY"),
        Field("code", TEXT, "CODE"),
        Field("description", TEXT, "DESCRIPTION"),
        Field("value_text", TEXT, "VALUE"),
        Field("units", TEXT, "UNITS"),
        Field("value_type", TEXT, "TYPE"),
    ),
)

OBSERVATION_FEED = Table(
    "observation_feed",
    (Field("batch_no", INT), Field("received_at", TIMESTAMP), *OBSERVATIONS.fields),
)

ENCOUNTER_REVISIONS = Table(
    "encounter_revisions",
    (Field("revision_id", LONG), Field("exported_at", TIMESTAMP), *ENCOUNTERS.fields),
)

ANALYTE_LIMITS = Table(
    "analyte_limits",
    (Field("code", TEXT), Field("low_limit", DOUBLE), Field("high_limit", DOUBLE)),
)

RECORD_TABLES = (PATIENTS, ENCOUNTERS, OBSERVATIONS)
