"""Tables made of parts, with a ledger that says which parts count.

A part is a folder that one job wrote once.  It counts from the moment its entry is in
the ledger, and all entries of one commit appear together, as they stand in one file.
So readers never see half a job: tables that belong together change together, a job
that dies midway leaves only a folder that nobody reads, and one that is started again
can tell from the ledger what it has done.  Parts are never changed.

A ledger has one writer at a time, or writers whose entries don't concern each other.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketflow.session import new_folder

ENTRY_SCHEMA = ("number long, name string, path string, source string, dropped boolean, "
                "rows long, low long, high long")


@dataclass(frozen=True)
class Entry:
    """One part of table ``name``, entered in commit ``number``.

    ``source`` says what it was made from; ``low`` and ``high`` bound its message offsets.
    ``rows`` is how many it has; where a part has several entries, about an equal share each.
    A later entry with ``dropped`` for the same path takes the part out again.
    """
    name: str
    path: str
    source: str = ""
    dropped: bool = False
    rows: int | None = None
    low: int | None = None
    high: int | None = None
    number: int = 0


def new_part(root: str, name: str) -> str:
    """A folder for a new part, which nothing else uses."""
    return new_folder(f"{root}/{name}")


def write_part(records: DataFrame, path: str, offset: Column) -> dict[str, int | None]:
    """Write a part; returns ``rows``, ``low`` and ``high`` for its entry, taken on the way.

    Only records where ``offset`` isn't NULL count for them.
    """
    seen = Observation()
    (records.observe(seen, F.count(offset).alias("rows"), F.min(offset).alias("low"),
                     F.max(offset).alias("high")).write.parquet(path))
    return seen.get


def entries(spark: SparkSession, root: str) -> list[Entry]:
    """All entries in the order of their commits; a ledger without any may not exist yet.

    There is one for each part, not for each row, so they fit in the driver.
    """
    try:
        rows = spark.read.schema(ENTRY_SCHEMA).parquet(f"{root}/ledger").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted((Entry(**row.asDict()) for row in rows), key=lambda e: e.number)


def create(spark: SparkSession, root: str) -> None:
    """Start a ledger without entries, unless there is one; it can then be followed."""
    spark.createDataFrame([], ENTRY_SCHEMA).write.mode("ignore").parquet(f"{root}/ledger")


def commit(spark: SparkSession, root: str, new: list[Entry]) -> None:
    """Enter parts and drops, all at once, after those already there."""
    number = max((e.number for e in entries(spark, root)), default=0) + 1
    rows = [asdict(e) | {"number": number} for e in new]
    columns = [field.split()[0] for field in ENTRY_SCHEMA.split(", ")]
    (spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], ENTRY_SCHEMA)
     .coalesce(1).write.mode("append").parquet(f"{root}/ledger"))


def parts(found: list[Entry], name: str) -> list[Entry]:
    """The parts that table ``name`` has now, oldest first."""
    dropped = {e.path for e in found if e.dropped}
    return [e for e in found if e.name == name and e.path not in dropped]


def newest(found: list[Entry], name: str) -> str:
    """The last part of a table whose every part replaces the one before it."""
    return parts(found, name)[-1].path
