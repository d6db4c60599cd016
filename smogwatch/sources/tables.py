"""Parquet tables with append, upsert and insert-if-absent semantics.

Without a transactional table format, an upsert never overwrites the files
it reads. Keyed tables are kept as numbered snapshots (``v=000001``, ...):
an upsert merges the newest snapshot with the new rows and writes the next
snapshot, so a failed write leaves the previous one intact and a rerun gives
the same content. Date-partitioned tables instead rewrite only the affected
partitions from a staged copy (dynamic partition overwrite).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def snapshot_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of the complete snapshots of a keyed table."""
    if not path_exists(spark, table):
        return []
    fs, hpath = _fs(spark, table)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            if path_exists(spark, f"{table}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
    return sorted(out)


def read_snapshot(spark: SparkSession, table: str, schema=None) -> DataFrame | None:
    """The newest complete snapshot of a keyed table, or None if there is none."""
    versions = snapshot_versions(spark, table)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{table}/v={versions[-1]:06d}")


def upsert_by_key(new: DataFrame, table: str, keys: Sequence[str],
                  update_cols: Sequence[str] | None = None) -> DataFrame:
    """Insert new keys; for existing keys overwrite ``update_cols`` (all by default).

    Writes the next snapshot and returns it.
    """
    spark = new.sparkSession
    current = read_snapshot(spark, table)
    versions = snapshot_versions(spark, table)
    if current is None:
        merged = new
    else:
        keys = list(keys)
        cols = new.columns
        update = set(update_cols or [c for c in cols if c not in keys])
        n = new.select(*[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_in_new"))
        o = current.select(*[F.col(c).alias(f"_o_{c}") for c in cols], F.lit(True).alias("_in_old"))
        cond = [F.col(f"_n_{k}").eqNullSafe(F.col(f"_o_{k}")) for k in keys]
        j = n.join(o, on=cond, how="full")
        out = []
        for c in cols:
            if c in keys:
                out.append(F.when(F.col("_in_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c))
            elif c in update:
                out.append(F.when(F.col("_in_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c))
            else:
                out.append(F.when(F.col("_in_old"), F.col(f"_o_{c}")).otherwise(F.col(f"_n_{c}")).alias(c))
        merged = j.select(*out)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table}/v={nxt:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def insert_if_absent(new: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Add only rows whose keys are not yet in the table; existing rows win."""
    spark = new.sparkSession
    current = read_snapshot(spark, table)
    versions = snapshot_versions(spark, table)
    if current is None:
        merged = new
    else:
        merged = current.unionByName(new.join(current.select(*keys), on=list(keys), how="left_anti"))
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table}/v={nxt:06d}"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_rows(df: DataFrame, table: str, partition_by: Sequence[str] | None = None) -> None:
    """Append rows to a Parquet table (one new set of files per call)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)


def upsert_partitions(new: DataFrame, table: str, keys: Sequence[str], partition_col: str,
                      staging: str) -> DataFrame:
    """Upsert into a table partitioned by ``partition_col`` (for example a date).

    Only partitions touched by ``new`` are rewritten: their merged rows are
    staged first (never overwrite a path while reading it), then swapped in
    with dynamic partition overwrite. Returns the table.
    """
    spark = new.sparkSession
    keys = list(keys)
    if not path_exists(spark, table):
        # Nothing to merge with: the first write goes straight to the table.
        new.write.mode("overwrite").partitionBy(partition_col).parquet(table)
        return spark.read.schema(new.schema).parquet(table).select(*new.columns)
    old = spark.read.schema(new.schema).parquet(table)
    touched = new.select(partition_col).distinct()
    old_touched = old.join(touched, on=partition_col, how="left_semi")
    kept = old_touched.join(new.select(*keys), on=keys, how="left_anti")
    merged = new.unionByName(kept.select(*new.columns))
    merged.write.mode("overwrite").partitionBy(partition_col).parquet(staging)
    staged = spark.read.schema(new.schema).parquet(staging)
    (staged.select(*new.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(table))
    return spark.read.schema(new.schema).parquet(table).select(*new.columns)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows in the column order and types of ``schema``; absent fields are NULL."""
    cols = []
    for field in schema.fields:
        src = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(src.cast(field.dataType).alias(field.name))
    return df.select(*cols)


@dataclass(frozen=True)
class TableContract:
    """What a stored table asks of rows that are written to it.

    Absent fields become NULL, but the ``id_column`` gets an unused number and the
    ``written_column`` the time of writing. A NULL in a field that the schema doesn't
    allow to be NULL fails the write.
    """

    schema: T.StructType
    id_column: str = "id"
    written_column: str = "created_at"

    def rows(self, df: DataFrame, first_id: int) -> DataFrame:
        """``df`` as rows of the table; generated ids start at ``first_id`` and may leave gaps."""
        out = conform(df, self.schema)
        number = F.monotonically_increasing_id() + F.lit(first_id)
        out = out.withColumns({self.id_column: F.coalesce(F.col(self.id_column), number),
                               self.written_column: F.coalesce(F.col(self.written_column), F.current_timestamp())})
        for field in self.schema.fields:
            if not field.nullable:
                missing = F.raise_error(F.lit(f"{field.name} is required")).cast(field.dataType)
                out = out.withColumn(field.name, F.coalesce(F.col(field.name), missing))
        return out


def next_id(table: DataFrame, id_column: str = "id") -> int:
    """The least number above all ids of a table."""
    return (table.agg(F.max(id_column)).first()[0] or 0) + 1


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int = 1) -> DataFrame:
    """A database table read in ``num_partitions`` parallel range slices of
    ``partition_column`` (one connection per slice)."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
