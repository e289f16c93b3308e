"""Copy the star into an external SQL database over JDBC.

The serving schema differs from the stored one: lists become JSON text,
integers are 32-bit and text has ``varchar`` widths. ``export_frames``
converts each table to that shape (run ``check_column_bounds`` and
``check_not_null`` first: values that do not fit are the database's to
reject). ``export_star`` appends the converted tables, dimensions first, with
the declared column types. Spark writes each partition over its own
connection, so the copy is as parallel as the table's partitioning; set
``numPartitions`` in ``properties`` to cap concurrent connections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.model import STAR_SCHEMAS, STAR_TABLES
from ..plans.star import (APPLICATION_GRAIN, POST_GRAIN, SERVING_INT_COLUMNS, SERVING_KEY_WIDTH,
                          SERVING_WIDTHS)
from ..functions.export import array_to_json
from .catalog import COLUMN_COMMENTS
from ..plans.warehouse import read_stored
from .tables import table_path


def serving_type(column: str, dtype: T.DataType) -> str:
    """The SQL type a stored column takes in the serving schema."""
    if isinstance(dtype, T.ArrayType):
        return "VARCHAR(65535)"
    if column in SERVING_INT_COLUMNS or isinstance(dtype, T.IntegerType):
        return "INTEGER"
    if isinstance(dtype, T.DateType):
        return "DATE"
    width = SERVING_WIDTHS.get(column, SERVING_KEY_WIDTH if column.startswith("id_") else None)
    return f"VARCHAR({width})" if width else "VARCHAR(65535)"


GRAINS = {"fact_job_post": POST_GRAIN, "fact_job_applicant": APPLICATION_GRAIN}


def serving_definitions() -> str:
    """SQL that creates the serving schema: types, NOT NULL, keys, grains and column comments."""
    home = {STAR_SCHEMAS[t].fieldNames()[0]: t for t in STAR_TABLES if t not in GRAINS}
    out = []
    for table in STAR_TABLES:
        fields = STAR_SCHEMAS[table].fields
        lines = [f"{f.name} {serving_type(f.name, f.dataType)} NOT NULL" for f in fields]
        lines.append(f"PRIMARY KEY ({fields[0].name})")
        if table in GRAINS:
            lines.append(f"UNIQUE ({', '.join(GRAINS[table])})")
            lines += [f"FOREIGN KEY ({f.name}) REFERENCES {home[f.name]} ({f.name})"
                      for f in fields if f.name in home]
        out.append(f"CREATE TABLE {table} (\n  " + ",\n  ".join(lines) + "\n);")
        for column, text in COLUMN_COMMENTS.get(table, {}).items():
            quoted = text.replace("'", "''")
            out.append(f"COMMENT ON COLUMN {table}.{column} IS '{quoted}';")
    return "\n".join(out)


def serving_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of the star tables as the serving database would hold them, in one frame.

    Lists are JSON text and integers have 32 bits (NULL where a value does not
    fit). ``fits`` tells whether every value of the row fits its declared type;
    text is never changed.
    """
    frames = []
    for name, df in tables.items():
        cols, misfits = [], [F.lit(False)]
        for f in df.schema.fields:
            col = F.col(f.name)
            if isinstance(f.dataType, T.ArrayType):
                col = array_to_json(f.name)
            elif f.name in SERVING_INT_COLUMNS:
                misfits.append(col.isNotNull() & col.try_cast("int").isNull())
                col = col.try_cast("int")
            elif isinstance(f.dataType, T.StringType):
                width = SERVING_WIDTHS.get(f.name, SERVING_KEY_WIDTH if f.name.startswith("id_") else None)
                if width:
                    misfits.append(F.coalesce(F.char_length(col) > width, F.lit(False)))
            cols.append(col.alias(f.name))
        fits = ~F.greatest(*misfits, F.lit(False))
        frames.append(df.select(F.lit(name).alias("table_name"), *cols, fits.alias("fits")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return every.select(*[c for c in every.columns if c != "fits"], "fits")


def write_serving_tables(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table in serving shape under ``root``, with its own columns; returns the rows per table.

    The definitions of the serving schema are written as text beside them. The
    folders must not exist yet.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.createDataFrame([(serving_definitions(),)], "value string").write.text(table_path(root, "definitions"))
    for name, df in tables.items():
        (serving_rows({name: df}).select(*df.columns).write.mode("errorifexists")
         .parquet(table_path(root, name)))
    return reduce(DataFrame.unionByName, [
        spark.read.parquet(table_path(root, name)).agg(F.count("*").alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "n_rows") for name in tables])


def export_frame(df: DataFrame) -> DataFrame:
    """A stored table in serving shape: arrays as JSON text.

    Integers keep their values; the serving columns are declared INTEGER, so
    the database rejects a value beyond 32 bits rather than Spark changing it.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.ArrayType):
            cols.append(array_to_json(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def export_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every star table of a warehouse in serving shape, dimensions before facts."""
    return {name: export_frame(read_stored(spark, root, name))
            for name in STAR_TABLES}


def export_star(spark: SparkSession, root: str, url: str, properties: dict[str, str]) -> dict[str, int]:
    """Append every star table to the database at ``url``; returns rows sent per table."""
    sent = {}
    for name, frame in export_frames(spark, root).items():
        types = ", ".join(f"{f.name} {serving_type(f.name, STAR_SCHEMAS[name][f.name].dataType)}"
                          for f in frame.schema.fields)
        (frame.write.mode("append")
         .option("createTableColumnTypes", types)
         .jdbc(url, name, properties=properties))
        sent[name] = frame.count()
    return sent
