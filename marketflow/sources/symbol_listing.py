"""The symbol listing as its pipe-delimited file: one header line, one record per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketflow.schemas import SYMBOL_DIRECTORY
from marketflow.sources.stages import CSV_OPTIONS, export_single_csv

# The file's columns, in order; all are read as text.
LISTING_COLUMNS = [f.name for f in SYMBOL_DIRECTORY if f.name != "seq"]
_TEXT = StructType([StructField(name, StringType(), True) for name in LISTING_COLUMNS])

# A fixed line separator keeps the line breaks inside quoted values as they are.
_OPTIONS = {"sep": "|", "lineSep": "\n", "emptyValue": "", "nullValue": ""}


def write_symbol_listing(symbols: DataFrame, path: str) -> None:
    """Write the listing in the order of ``seq`` as one file; an exchange's symbols fit one."""
    export_single_csv(symbols.select("seq", *LISTING_COLUMNS), path, ["seq"], drop=["seq"],
                      options=_OPTIONS)


def read_symbol_listing(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` and the listing's columns, from one pipe-delimited file.

    Every record is kept, the closing creation-time line included.  Text is
    kept as written and empty text is null.  ``line_no`` counts records from 1.
    """
    raw = (spark.read.schema(_TEXT).options(**{**CSV_OPTIONS, **_OPTIONS})
           .option("multiLine", True).csv(path))
    # One file that may hold line breaks is read by one task, so its ids have no gaps.
    typed = [F.col(c).try_cast(SYMBOL_DIRECTORY[c].dataType).alias(c) if c == "round_lot_size"
             else F.when(F.col(c) != "", F.col(c)).alias(c) for c in LISTING_COLUMNS]
    return raw.select((F.monotonically_increasing_id() + 1).alias("line_no"), *typed)
