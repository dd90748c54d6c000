"""Reading the input tables: one Parquet dataset per table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketflow import schemas

# Fixed schemas of the tables with a known layout.  The minute-close table is
# wide, one column per watched symbol, so it is read with its own schema.
TABLE_SCHEMAS = {
    "symbol_directory": schemas.SYMBOL_DIRECTORY,
    "daily_bars": schemas.DAILY_BARS,
    "price_messages": schemas.PRICE_MESSAGES,
    "comparison_requests": schemas.COMPARISON_REQUESTS,
    "index_members": schemas.INDEX_MEMBERS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``tables_dir``, with its fixed schema when it has one.

    Times in the tables are UTC, so the session's time zone is set to it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to table ``name`` below ``tables_dir`` as a stream of appended files.

    The table may be one file or a folder of part files; files landed later
    are read as new micro-batches.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream's path must be a folder or a pattern; this pattern matches either layout.
    return reader.parquet(f"{table_path(tables_dir, name)}*")
