"""The manually maintained manifest of departments and their units.

The document also contains each unit's credentials. The declared schema omits those fields, so the
parser skips them and they never appear in a column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    from_json,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    raise_error,
    struct,
    to_json,
    when,
)

from rxtally.sources.tables import ORG_MANIFEST

MANIFEST_SCHEMA = (
    "departments array<struct<department:string, units:array<struct<name:string>>>>"
)
UNIT_KEY = ["department", "unit"]


def read_manifest_file(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries from a multi-line UTF-8 JSON file, failing on malformed input."""
    reader = spark.read.schema(MANIFEST_SCHEMA)
    return _flatten_manifest(
        reader.json(path, multiLine=True, encoding="UTF-8", mode="FAILFAST")
    )


def read_current_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries of the latest version in the manifest table."""
    return _flatten_manifest(_read_current_document(spark, data_dir))


def export_manifest(spark: SparkSession, data_dir: str, folder: str) -> str:
    """Write the latest manifest, without credentials, to the output folder and return its path."""
    path = f"{folder}/manifest"
    manifest_json = to_json(struct("departments"), {"pretty": "true"})
    _read_current_document(spark, data_dir).select(manifest_json).write.mode(
        "overwrite"
    ).text(path)
    return path


def get_listed_departments(manifest_df: DataFrame) -> DataFrame:
    """Return the distinct non-null `department` values, including those without units."""
    return manifest_df.select("department").dropna().distinct()


def listed_units(manifest_df: DataFrame) -> DataFrame:
    """Return distinct (`department`, `unit`) pairs with `unit_seq`, their first overall position."""
    units_df = manifest_df.dropna(subset=UNIT_KEY)
    return units_df.groupBy(UNIT_KEY).agg(F.min("unit_seq").alias("unit_seq"))


def _read_current_document(spark: SparkSession, data_dir: str) -> DataFrame:
    # Raise a custom error: Spark's parse error may quote the document and leak credentials.
    parsed = from_json(
        max_by("document", "manifest_id"),
        f"{MANIFEST_SCHEMA}, malformed string",
        {"columnNameOfCorruptRecord": "malformed"},
    )
    departments = when(parsed["malformed"].isNull(), parsed["departments"]).otherwise(
        raise_error("The newest manifest is not a list of departments and units")
    )
    return ORG_MANIFEST.read(spark, data_dir).agg(departments.alias("departments"))


def _flatten_manifest(document_df: DataFrame) -> DataFrame:
    """Flatten to one row per unit. A department with no units gets one row with `unit_pos` 0."""
    departments_df = document_df.select(
        "departments", posexplode("departments").alias("at", "entry")
    )
    unit_offset = aggregate(
        F.slice("departments", 1, col("at")),
        lit(0),
        lambda acc, entry: acc + coalesce(array_size(entry["units"]), lit(0)),
    )
    units_df = departments_df.select(
        (col("at") + 1).alias("department_pos"),
        "entry.department",
        unit_offset.alias("units_before"),
        posexplode_outer("entry.units.name").alias("unit_at", "unit"),
    )
    return units_df.select(
        "department_pos",
        coalesce(col("unit_at") + 1, lit(0)).alias("unit_pos"),
        "department",
        "unit",
        (col("units_before") + col("unit_at") + 1).alias("unit_seq"),
    )
