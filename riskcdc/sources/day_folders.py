"""History kept in numbered day folders, taken over into the date-partitioned store.

Earlier jobs wrote one Parquet folder per run and table, ``<table>/Day<N>.parquet``, where N counts the
days since the first run. A run that was repeated or left out shifts such numbers, so each folder's
number is held against the dates in its rows before anything is imported.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcdc.functions.days import as_date, audit_date, day_index
from riskcdc.sources.store import DayStore

#: Tables of the store and the folders that hold their numbered days.
FOLDERS = {"delta": "Delta_customers", "evidence": "Factors", "details": "Combined"}


def _number(path: Column) -> Column:
    return F.regexp_extract(path, r"/Day(\d+)\.parquet/", 1).cast("int")


def _day_folders(store: DayStore, source: str, table: str) -> tuple[DataFrame, set[int]]:
    """Rows of all numbered folders of a table with their ``number``, and the numbers that exist."""
    path = f"{source}/{FOLDERS[table]}/Day*.parquet"
    files = store.spark.read.format("binaryFile").load(path).select(_number(F.col("path")).alias("n"))
    rows = store.spark.read.schema(store.schemas[table]).parquet(path)
    return rows.withColumn("number", _number(F.col("_metadata.file_path"))), {r["n"] for r in files.distinct().collect()}


def misnumbered_folders(store: DayStore, source: str, first_day) -> DataFrame:
    """Folders with rows of another day than their number says: ``table``, ``number``, ``row_day``, ``rows``."""
    found = None
    for table in FOLDERS:
        rows, _ = _day_folders(store, source, table)
        days = rows.groupBy(F.lit(table).alias("table"), "number", audit_date().alias("row_day")).agg(F.count("*").alias("rows"))
        wrong = days.where(~day_index(F.col("row_day"), first_day).eqNullSafe(F.col("number")))
        found = wrong if found is None else found.unionByName(wrong)
    return found


def import_day_folders(store: DayStore, source: str, first_day) -> DataFrame:
    """Import the numbered folders under ``source`` into ``store`` and return the misnumbered ones.

    Folder N holds the day N days after ``first_day``. Importing a day replaces it, so doing it again doubles
    nothing; a folder without rows leaves an empty, readable day. A day with a misnumbered folder is imported
    for no table and is not logged as complete: it has to be renumbered or run again.
    """
    report = misnumbered_folders(store, source, first_day)
    wrong = {r["number"] for r in report.select("number").distinct().collect()}
    first, complete = as_date(first_day), None
    for table in FOLDERS:
        rows, numbers = _day_folders(store, source, table)
        good = sorted(numbers - wrong)
        if good:
            days = {n: first + dt.timedelta(days=n) for n in good}
            filled = {days[r["number"]] for r in rows.where(F.col("number").isin(good)).select("number").distinct().collect()}
            store.write_days(table, rows.where(F.col("number").isin(good)), list(days.values()), present=filled)
        complete = set(good) if complete is None else complete & set(good)
    if complete:
        store.log([first + dt.timedelta(days=n) for n in sorted(complete)], "completed")
    return report
