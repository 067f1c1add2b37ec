"""Compare a Spark result with a DuckDB reference result as multisets of normalised rows."""

from __future__ import annotations

from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["search_terms", "stop_words", "source_posts", "post_messages", "raw_posts",
          "sentiment_current", "sentiment_updates", "rated_posts"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            c = F.round(c.cast("double"), 6)
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        elif isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType)):
            c = c.cast("bigint")
        cols.append(c.alias(f.name))
    return Counter(tuple(r) for r in df.select(*cols).collect())


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        q = f'"{name}"'
        t = str(typ).upper()
        if t.startswith("TIMESTAMP"):
            e = f"strftime({q}, '%Y-%m-%d %H:%M:%S.%f')"
        elif t == "DATE":
            e = f"CAST({q} AS VARCHAR)"
        elif t in ("DOUBLE", "FLOAT") or t.startswith("DECIMAL"):
            e = f"round(CAST({q} AS DOUBLE), 6)"
        elif t == "BLOB":
            e = f"hex({q})"
        elif t in ("INTEGER", "SMALLINT", "TINYINT", "HUGEINT", "UBIGINT"):
            e = f"CAST({q} AS BIGINT)"
        else:
            e = q
        exprs.append(f"{e} AS {q}")
    out = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    return Counter(tuple(r) for r in out)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark only: {only_a}\nreference only: {only_b}"
