"""The daily extract: three headed CSV folders per day.

Layout: ``<base>/<yyyy-MM-dd>/orders/``, ``.../customers/`` and
``.../products/``. The dialect doubles quotes, writes null as an empty
unquoted field and an empty string as ``""``, and keeps leading and
trailing spaces, so reading back with the declared schema loses nothing.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS
from tillroll.session import run_folder

EXTRACT_SCHEMAS = {"orders": ORDER_LINES, "customers": CUSTOMERS, "products": PRODUCTS}

CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}
# On read, an unquoted empty field is null and a quoted one the empty string.
# The reader also turns any field equal to its null marker into null, so the
# marker is a pair of Unicode noncharacters that interchanged text never holds
# (a plain marker such as \N would turn that literal text into null).
NULL_MARKER = "\uffff\ufffe"
_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}


def extract_path(base: str, as_of: dt.date | str, table: str) -> str:
    day = as_of.isoformat() if isinstance(as_of, dt.date) else str(as_of)
    return f"{base.rstrip('/')}/{day}/{table}"


def export_csv(df: DataFrame, path: str) -> None:
    """Write one headed CSV folder, replacing what the folder held."""
    df.write.mode("overwrite").options(**CSV_WRITE).csv(path)


def scan_csv(spark: SparkSession, path: str | list[str], schema) -> DataFrame:
    """Read headed CSV folders with a declared schema; types are never inferred."""
    return spark.read.schema(schema).options(**_READ).csv(path)


def read_extract(spark: SparkSession, base: str, as_of, table: str) -> DataFrame:
    return scan_csv(spark, extract_path(base, as_of, table), EXTRACT_SCHEMAS[table])


def export_days(df: DataFrame, day: str, days: Sequence[dt.date], base: str, table: str) -> None:
    """Write ``<base>/<day>/<table>`` for each of ``days`` from the rows with that date in column ``day``.

    All days are written by one job, in a folder of this run, and then moved
    into place. Only a day that ``base`` already holds is written on its own, in
    place of its old folder. A day without rows gets a file with nothing but
    the header, so no old rows stay behind.
    """
    spark = df.sparkSession
    jvm = spark._jvm.org.apache.hadoop.fs
    staging, columns = run_folder(spark, f"extract-{table}"), [c for c in df.columns if c != "_day"]
    staged = df.withColumn("_day", F.date_format(day, "yyyy-MM-dd")).select(*columns, "_day").hint("rebalance", "_day")
    staged.write.partitionBy("_day").options(**CSV_WRITE).csv(f"{staging}/days")
    header = spark.createDataFrame([], EXTRACT_SCHEMAS[table]).coalesce(1)
    header.write.options(**CSV_WRITE).csv(f"{staging}/none")

    conf = spark._jsc.hadoopConfiguration()
    files = jvm.Path(base).getFileSystem(conf)
    for name in sorted(d.isoformat() for d in days):
        source, target = jvm.Path(f"{staging}/days/_day={name}"), jvm.Path(extract_path(base, name, table))
        found = files.exists(source)
        if files.exists(target):
            rows = scan_csv(spark, source.toString() if found else f"{staging}/none", EXTRACT_SCHEMAS[table])
            export_csv(rows, target.toString())
        elif found:
            files.mkdirs(target.getParent())
            if not files.rename(source, target):
                raise OSError(f"could not move an extract to {target}")
        else:
            jvm.FileUtil.copy(files, jvm.Path(f"{staging}/none"), files, target, False, conf)


def read_days(spark: SparkSession, base: str, days: Sequence[dt.date], table: str) -> DataFrame:
    """One file of the extracts of several days."""
    if not days:
        return spark.createDataFrame([], EXTRACT_SCHEMAS[table])
    return scan_csv(spark, [extract_path(base, d, table) for d in days], EXTRACT_SCHEMAS[table])
