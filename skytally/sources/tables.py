"""Reading the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytally import schemas
from skytally.session import is_directory, path_exists


def table_path(root: str, name: str) -> str:
    """Location of a table below a root folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, drop_extra: bool = True) -> DataFrame:
    """Cast to a schema by column name; a missing column becomes a typed NULL.

    One ``select`` keeps it a single projection that Catalyst folds into the
    scan, so pruning and pushdown still reach the files.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    if not drop_extra:
        cols += [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty relation of a schema."""
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with an explicit schema, conformed by name."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def read_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that may be absent; an absent table is empty and typed."""
    if not path_exists(spark, path):
        return empty(spark, schema)
    return read_parquet(spark, path, schema)


def read_table(spark: SparkSession, root: str, name: str, optional: bool = False) -> DataFrame:
    """Read one of the known tables below ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    path = table_path(root, name)
    if optional:
        return read_optional(spark, path, schema)
    return read_parquet(spark, path, schema)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch for ``path``.

    A folder is watched as it is.  A table stored as one file is watched
    through a glob that matches exactly that file, since file streams list
    folders and globs, not single files.
    """
    if is_directory(spark, path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """The airfield catalogue as landed CSV: headered, quoted, every field text.

    Columns are matched by header name (never by position), doubled quotes
    are unescaped, and an empty field reads as NULL.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    return conform(raw, schemas.AIRPORTS)


def read_sample_states(spark: SparkSession, path: str) -> DataFrame:
    """An offline position snapshot from CSV, in the live snapshot's shape.

    Text fields are cast leniently (an empty altitude is NULL), booleans
    accept ``True``/``False``, and every row is tagged source ``sample``.
    """
    raw = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    cols = []
    for f in schemas.AIRCRAFT_STATES.fields:
        if f.name == "source":
            cols.append(F.lit("sample").alias("source"))
        elif f.name in raw.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def first_non_empty(*sources: DataFrame) -> DataFrame:
    """The rows of the first source that has any, whole and never mixed.

    Sources must share a schema.  Each is tagged with its priority; one
    scalar aggregate finds the first priority present and the union is
    filtered to it, so no source is collected or counted on the driver.
    """
    tagged = [s.withColumn("_priority", F.lit(i)) for i, s in enumerate(sources)]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    first = union.select(F.min("_priority")).scalar()
    return union.where(F.col("_priority") == first).drop("_priority")
