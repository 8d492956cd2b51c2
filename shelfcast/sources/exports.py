"""Table exports written to stable paths for downstream tools."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import files

# CSV follows RFC 4180, preserves surrounding whitespace and distinguishes empty strings from nulls.
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": "\0",
    },
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)

_SCHEMA_FILE = "_columns.json"


@dataclass(frozen=True)
class Export:
    """An export directory at `path` that contains only the latest export.

    Each export is staged under `spare_path` and renamed into place after the previous one has been
    moved to `spare_path`. A failed write leaves the previous export intact, and nothing is deleted.
    """

    spark: SparkSession
    path: str
    spare_path: str

    @property
    def name(self) -> str:
        """The last component of `path`."""
        return self.path.rpartition("/")[2]

    def replace(self, df: DataFrame, file_format: str = "csv") -> None:
        """Replace the current export with `df`."""
        staging_path = f"{self.spare_path}/{self.name}-{uuid4().hex[:12]}"
        df.write.save(staging_path, file_format, **_WRITE_OPTIONS[file_format])
        metadata = {"format": file_format, "schema": df.schema.jsonValue()}
        files.write_json(self.spark, f"{staging_path}/{_SCHEMA_FILE}", metadata)
        if files.exists(self.spark, self.path):
            files.rename(self.spark, self.path, f"{staging_path}-earlier")
        files.rename(self.spark, staging_path, self.path)

    def read(self) -> DataFrame:
        """Read the export using the schema it was written with."""
        files.require(self.spark, self.path, f"the export {self.name}")
        metadata = files.read_json(self.spark, f"{self.path}/{_SCHEMA_FILE}")
        file_format = metadata["format"]
        schema = StructType.fromJson(metadata["schema"])
        return self.spark.read.load(
            self.path, file_format, schema, **_READ_OPTIONS[file_format]
        )
