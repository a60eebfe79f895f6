"""Reading the raw input tables against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A file's columns or types differ from the declared schema."""


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if sorted(got) != sorted(want):
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        raise SchemaMismatch(f"{what}: missing or retyped {missing}; unexpected {extra}")


def read_declared(spark: SparkSession, path: str, schema: StructType, what: str = "") -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; fail if the files declare another.

    Only file footers are read for the check. Columns come back in declared
    order; column pruning and filter pushdown apply as usual.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what or path)
    names = [f.name for f in schema.fields]
    return df if df.columns == names else df.select(*names)


#: Paths whose schema has been checked, by Spark application.
_CHECKED: set[tuple[str, str]] = set()


class Tables:
    """The raw tables of one dataset, read lazily by name.

    ``Tables.from_dir(spark, d)`` reads ``d/<name>.parquet`` on first access;
    ``Tables(spark, centres=df, ...)`` wraps frames built elsewhere (tests,
    upstream jobs). Missing frames are read from ``base_dir`` when it is set.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/") if base_dir else None
        unknown = set(frames) - set(RAW_TABLES)
        if unknown:
            raise ValueError(f"unknown tables {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str) -> "Tables":
        return cls(spark, base_dir)

    def path(self, name: str) -> str:
        if self.base_dir is None:
            raise KeyError(f"table {name} was not given and no folder is set")
        return f"{self.base_dir}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        if name not in RAW_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            path, schema = self.path(name), RAW_TABLES[name]
            if (key := (self.spark.sparkContext.applicationId, path)) in _CHECKED:
                self._frames[name] = self.spark.read.schema(schema).parquet(path)
            else:
                self._frames[name] = read_declared(self.spark, path, schema, name)
                _CHECKED.add(key)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.base_dir, **merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.get(name)
