"""Daily bar files: the vendor's per-ticker CSV files and the per-ticker landing.

The vendor writes one header CSV per ticker, named ``<ticker>.csv``; the
ticker appears only in the file name.  Landing stores the history as one
folder per ticker, so a reader can prune by ticker and gets the ticker back
as a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketflow.functions.bars import ticker_from_file_name
from marketflow.schemas import BAR_TEXT_COLUMNS
from marketflow.sources.stages import write_stage

# Header of a vendor bar file, in file order.
VENDOR_HEADER = ["Date", "Open", "High", "Low", "Close", "Adj Close", "Volume"]
_VENDOR_SCHEMA = StructType([StructField(name, StringType(), True) for name in VENDOR_HEADER])

# Landed bar lines: the ticker is the partition folder.
LANDED_BARS = StructType([StructField("line_no", IntegerType(), True)]
                         + [StructField(c, StringType(), True) for c in BAR_TEXT_COLUMNS]
                         + [StructField("ticker", StringType(), True)])


def scan_bar_files(spark: SparkSession, glob: str) -> DataFrame:
    """Read all vendor bar CSVs matching ``glob``, or landed ones below it, as bar lines of text.

    Every column is read as text with a fixed schema.  The header of each file
    is checked against it, so a file with reordered columns fails the read
    instead of silently giving wrong closes.  Each file is read
    in order by one task, which numbers its lines: ``line_no`` rises within a file.
    """
    raw = (spark.read.schema(_VENDOR_SCHEMA)
           .option("header", True).option("enforceSchema", False)
           .option("multiLine", True).option("escape", '"')
           .option("emptyValue", "").option("nullValue", None)
           .csv(glob))
    renamed = [F.col(f"`{src}`").alias(dst) for src, dst in zip(VENDOR_HEADER, BAR_TEXT_COLUMNS)]
    name = F.col("file_name" if "file_name" in raw.columns else "_metadata.file_name")
    return raw.select(name.cast("string").alias("file_name"),
                      F.monotonically_increasing_id().alias("line_no"), *renamed)


def write_bar_files(lines: DataFrame, path: str) -> None:
    """Write each ticker's lines, in order, as one header CSV in a folder named by its file name."""
    columns = [F.col(src).alias(dst) for src, dst in zip(BAR_TEXT_COLUMNS, VENDOR_HEADER)]
    write_stage(lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
                .select("file_name", *columns), path, "csv", ["file_name"])


def write_bars_by_ticker(lines: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Land bar lines as one folder per ticker (``ticker=<name>``).

    Rows are clustered by ticker in partitions of a size that adaptive
    execution chooses: most tickers land in one file, while a very large one is
    split over several tasks.  A ticker with no lines gets no folder.
    """
    landed = lines.select(ticker_from_file_name("file_name").alias("ticker"), "line_no",
                          *BAR_TEXT_COLUMNS)
    (landed.hint("rebalance", "ticker")
     .sortWithinPartitions("ticker", "line_no")
     .write.mode("overwrite").format(fmt).partitionBy("ticker").save(path))


def read_bars_by_ticker(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed bar lines back; the ticker folder becomes a string column.

    The schema is given, so a ticker that looks like a number stays text and
    escaped characters in folder names are restored exactly.  The folder of the
    empty ticker (a file named ``.csv``) has no name of its own and reads as null.
    """
    return (spark.read.schema(LANDED_BARS).format(fmt).load(path)
            .select(F.coalesce("ticker", F.lit("")).alias("ticker"), "line_no",
                    *BAR_TEXT_COLUMNS))
