"""Declared schemas and Parquet readers for the input tables.

Reading with a declared schema resolves columns by name, prunes to the columns
a plan uses and lets Catalyst push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RATE = T.DecimalType(7, 3)

# Published policy record layout, in file order.
POLICY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("policyEffectiveDate", T.DateType()),
        T.StructField("policyTerminationDate", T.DateType()),
        T.StructField("originalNBDate", T.DateType()),
        T.StructField("originalConstructionDate", T.DateType()),
        T.StructField("propertyState", T.StringType()),
        T.StructField("reportedCity", T.StringType()),
        T.StructField("reportedZipCode", T.StringType()),
        T.StructField("countyCode", T.StringType()),
        T.StructField("censusTract", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("occupancyType", T.IntegerType()),
        T.StructField("primaryResidenceIndicator", T.BooleanType()),
        T.StructField("ratedFloodZone", T.StringType()),
        T.StructField("rateMethod", T.StringType()),
        T.StructField("subsidizedRateType", T.StringType()),
        T.StructField("crsClassCode", T.IntegerType()),
        T.StructField("basicBuildingRate", _RATE),
        T.StructField("additionalBuildingRate", _RATE),
        T.StructField("basicContentsRate", _RATE),
        T.StructField("AdditionalContentsRate", _RATE),
        T.StructField("totalBuildingInsuranceCoverage", T.LongType()),
        T.StructField("totalContentsInsuranceCoverage", T.LongType()),
        T.StructField("policyCount", T.IntegerType()),
        T.StructField("policyCost", T.LongType()),
    ]
)
POLICY_COLUMNS = tuple(POLICY_SCHEMA.fieldNames())

# Correction feed: delivery metadata followed by the full policy record.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("updateSeq", T.LongType()),
        T.StructField("recordedAt", T.TimestampNTZType()),
        T.StructField("changeType", T.StringType()),
        *POLICY_SCHEMA.fields,
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
    ]
)

FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# One entry of a download manifest. Values may be of any JSON type; name and url are required.
MANIFEST_ENTRY_FIELDS = ("name", "url", "filename", "checksum", "checksum_algorithm")


def read_policies(spark: SparkSession, path: str, schema: T.StructType | None = POLICY_SCHEMA) -> DataFrame:
    """Policy records; ``schema=None`` takes the types from the Parquet footer."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_policy_updates(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(UPDATE_SCHEMA).parquet(path)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """HTML pages already gathered into a (path, html, modificationTime) table."""
    return spark.read.schema(PAGE_SCHEMA).parquet(path)


def read_manifests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def read_stored_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_SCHEMA).parquet(path)
