"""Family stores: the prepared panel split by measure family, and its rejoin.

Each store holds the statement key, the source row position (``_file`` and
``_row``) and the measures of one family.  The position makes the rejoin
exact when a ``(customer_ID, S_2)`` key is held by several rows: parts of a
row are matched only with parts of the same source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelforge.spec import DATE, FAMILIES, FILE_COL, KEY, ROW_COL, TEXT_CODES, family_of

STORE_KEY = (KEY, DATE, FILE_COL, ROW_COL)


def family_columns(columns, family: str) -> list[str]:
    """Measures of one family; the text codes belong to D, the date is a key."""
    out = [c for c in columns if c not in (KEY, DATE, FILE_COL, ROW_COL) and family_of(c) == family]
    if family == "D":
        out = [c for c in TEXT_CODES if c in columns] + [c for c in out if c not in TEXT_CODES]
    return out


def split_families(df: DataFrame, families=FAMILIES) -> dict[str, DataFrame]:
    keys = [c for c in STORE_KEY if c in df.columns]
    return {f: df.select(*keys, *family_columns(df.columns, f)) for f in families}


def write_family_stores(df: DataFrame, root: str, families=FAMILIES) -> dict[str, str]:
    """Write one Parquet store per family under ``root``; returns their paths."""
    paths = {}
    for fam, part in split_families(df, families).items():
        path = f"{root.rstrip('/')}/family={fam}"
        part.write.mode("errorifexists").parquet(path)
        paths[fam] = path
    return paths


def read_family_stores(spark: SparkSession, paths: dict) -> dict[str, DataFrame]:
    return {f: spark.read.parquet(p) for f, p in paths.items()}


def join_families(stores: dict[str, DataFrame]) -> DataFrame:
    """Inner-join family stores on the key and the source row position."""
    frames = list(stores.values())
    out = frames[0]
    keys = [c for c in STORE_KEY if c in out.columns]
    for other in frames[1:]:
        out = out.join(other, keys, "inner")
    return out
