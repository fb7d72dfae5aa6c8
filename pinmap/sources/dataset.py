"""Dataset readers and the mapping from raw to canonical incident column names.

A dataset directory stores each table as `<name>.parquet`:

- `incidents`, `incident_updates`: the incident register export and later full-record updates.
  Rows with the same `incident_id` (`change_id` for updates) are duplicates.
- `posts`: geotagged posts with all values as strings. Rows with the same `post_id` are duplicates.
- `zip_areas`, `counties`, `parcels`: polygon layers with a unique key and `rings`.
- `report_requests`: saved date ranges and bounding boxes.
- `incident_lines`, `post_lines`: raw text files, one row per line.
- `layer_archives`, `parcel_archives`: zipped shapefiles, one row per archive.
"""

from pyspark.sql import DataFrame, SparkSession

from pinmap.sources.shapefile_reader import read_layer

# Census layer attributes for the ZIP code, county code, county name and state code.
ZIP_KEY = "ZCTA5CE10"
COUNTY_KEY = "GEOID"
COUNTY_NAME = "NAME"
STATE_KEY = "STATEFP"

# Maps cleaned raw headers, in file order, to the canonical names used by the register export.
RAW_INCIDENT_COLUMNS = {
    "x": "x",
    "y": "y",
    "ID": "incident_id",
    "CaseNumber": "case_number",
    "Date": "date_text",
    "Block": "street_block",
    "OffenseCode": "offense_code",
    "PrimaryType": "primary_type",
    "Description": "description",
    "LocationDescription": "location_description",
    "Arrest": "arrest",
    "Domestic": "domestic",
    "Beat": "beat",
    "District": "district",
}
# Other columns remain strings: codes have leading zeros, and labels and dates can be malformed.
RAW_INCIDENT_TYPES = {"x": "double", "y": "double", "ID": "integer"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table without transforming it."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple dataset tables in the given order."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Read incidents from the register export or prepared raw files with canonical column names."""
    df = spark.read.parquet(path)
    return df.withColumnsRenamed(RAW_INCIDENT_COLUMNS | {"ZIPCode": "zip_code"})


def read_zip_areas(spark: SparkSession, path: str, key_col: str = ZIP_KEY) -> DataFrame:
    """Read `zip_code` and `rings` from a shapefile or Parquet layer."""
    return read_layer(spark, path, [key_col]).toDF("zip_code", "rings")
