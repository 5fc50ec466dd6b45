"""Readers for raw sales source files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.schemas import TEXT
from tillhouse.sources.tables import require_dataset

# Formats for files of any size with a common schema, mapped to reader options that keep values as strings.
TABLE_FORMATS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": "true", "escape": '"', "enforceSchema": "false"},
    "json": {"primitivesAsString": "true"},
}
# Formats for many small files whose schemas may differ, mapped to glob patterns. Each file is one extract.
EXTRACT_FORMATS = {"csv-extracts": "*.csv", "xlsx": "*.xlsx"}
FORMATS = (*TABLE_FORMATS, *EXTRACT_FORMATS)
# Corrupt record column: the raw text of a CSV line whose field count differs from the header, otherwise null.
MALFORMED_COLUMN = "_malformed_line"


@dataclass(frozen=True)
class Delivery:
    """The path and format of the file or directory containing the full sales history."""

    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise SettingsError(
                f"Unknown delivery format {self.file_format!r}; choose from {', '.join(FORMATS)}"
            )


def read_sale_lines(spark: SparkSession, source: Delivery) -> DataFrame:
    """Read sale lines from a source in one of the ``TABLE_FORMATS``, keeping the source column names.

    CSV sources also get ``MALFORMED_COLUMN``, which is only reliable when all columns are read.
    """
    require_dataset(spark, source.path, "The delivery")
    reader = spark.read.format(source.file_format).options(
        **TABLE_FORMATS[source.file_format]
    )
    raw_df = reader.load(source.path)
    if source.file_format == "csv":
        return reader.schema(raw_df.schema.add(MALFORMED_COLUMN, TEXT)).load(
            source.path, columnNameOfCorruptRecord=MALFORMED_COLUMN
        )
    return raw_df


def read_extracts(spark: SparkSession, source: Delivery) -> DataFrame:
    """Read files in one of the ``EXTRACT_FORMATS`` as rows of ``file_name`` and ``content`` (string or binary)."""
    require_dataset(spark, source.path, "The delivery")
    glob_pattern = EXTRACT_FORMATS[source.file_format]
    files_df = spark.read.load(
        source.path, "binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    content = F.col("content")
    if source.file_format != "xlsx":
        content = F.regexp_replace(content.cast(TEXT), r"\A\ufeff", "")
    return files_df.select(F.col("path").alias("file_name"), content.alias("content"))
