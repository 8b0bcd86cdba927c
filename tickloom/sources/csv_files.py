"""Read and write CSV in the RFC 4180 dialect that BI tools expect, with lossless round trips."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickloom.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, folder: Location) -> None:
    """Write CSV part files that preserve row order when sorted by file name. Nulls are written as empty fields."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder.claim().path)


def read_csv(folder: Location, schema: StructType) -> DataFrame:
    # With the default nullValue, quoted empty strings would also be read as null.
    return (
        folder.spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex)
        .csv(folder.path)
    )
