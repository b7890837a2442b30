"""Input table definitions and their declared schemas.

A data directory stores each table as `<name>.parquet`, either a single file or a directory of files.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps stored types to the declared types that Spark can losslessly read them as.
_COMPATIBLE_TYPES = {"int": "bigint", "float": "double", "timestamp": "timestamp_ntz"}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has an incompatible type."""


@dataclass(frozen=True)
class SourceTable:
    """A Parquet input table with a declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using the declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Validate the schema before reading, so missing columns fail fast instead of becoming nulls."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        expected_types = {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }
        mismatches = [
            f"{column} should be {dtype} but is {actual_types.get(column, 'missing')}"
            for column, dtype in expected_types.items()
            if _COMPATIBLE_TYPES.get(actual_types.get(column), actual_types.get(column))
            != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: " + "; ".join(mismatches))
        return self.read(spark, data_dir)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int = 1000
    ) -> DataFrame:
        """Read the table as a stream: existing files first, then new files as they arrive."""
        # The file source needs a directory or glob. Braces make a glob that also matches a single file.
        path_glob = f"{data_dir}/{{{self.name}.parquet}}"
        # By default Spark skips late files a week older than the newest; copies can have a 1970 mtime.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "365000d")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path_glob)


BOOKING_ROWS = SourceTable(
    "booking_rows",
    "src_seq bigint, src_row bigint, site string, cabinet string, patient_raw string, "
    "slot_raw string, status string, landed_at timestamp_ntz",
)
REGISTER_ROWS = SourceTable(
    "register_rows",
    "src_seq bigint, src_row bigint, department string, unit string, rx_number string, "
    "issued_raw string, doctor string, insurance_id string, patient_raw string, "
    "category_code string, address string, drug string, quantity double, landed_at timestamp_ntz",
)
BOOKING_CORRECTIONS = SourceTable(
    "booking_corrections",
    "correction_id bigint, site string, cabinet string, patient_raw string, slot_raw string, "
    "status string, changed_at timestamp_ntz, landed_at timestamp_ntz",
)
BOOKING_WORKBOOKS = SourceTable(
    "booking_workbooks",
    "file_id bigint, cabinet_id bigint, file_name string, landed_at timestamp_ntz, content binary",
)
REGISTER_WORKBOOKS = SourceTable(
    "register_workbooks",
    "file_id bigint, department string, unit string, file_name string, landed_at timestamp_ntz, "
    "content binary",
)
NAME_REVIEWS = SourceTable(
    "name_reviews",
    "review_id bigint, booking_text string, register_name string, same_person boolean, "
    "reviewed_at timestamp_ntz",
)
ORG_MANIFEST = SourceTable("org_manifest", "manifest_id bigint, document string")
CABINETS = SourceTable(
    "cabinets", "cabinet_id bigint, site string, cabinet string, prescribing boolean"
)
