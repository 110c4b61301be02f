"""Typed reads and writes of ledger tables stored as one Parquet folder or file per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kassabok.sources.schemas import ALL_TABLES, LEDGER_TABLES


class SchemaMismatch(ValueError):
    """A stored column has a type other than the declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def batch_path(root: str, name: str) -> str:
    """Folder for rows of a table that are appended in numbered batches, one partition each.

    It lies beside the plain table: Spark would skip the plain files of a folder that also
    holds partitions."""
    return f"{root.rstrip('/')}/{name}.batches.parquet"


def same_folder(one: str, two: str) -> bool:
    return one.rstrip("/") == two.rstrip("/")


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def read_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType | None = None, batches: bool = True
) -> DataFrame:
    """Read a stored table with its declared types, by default with the rows appended in batches.

    A missing table reads as empty with the declared types. A stored column of another type
    (or a missing declared column) raises SchemaMismatch: nothing is cast silently.
    """
    schema = schema or ALL_TABLES[name]
    path = table_path(root, name)
    stored = _stored_schema(spark, path)
    if batches and _stored_schema(spark, batch_path(root, name)) is not None:
        added = spark.read.schema(schema).parquet(batch_path(root, name)).select(schema.names)
        return added if stored is None else _typed(spark, path, name, stored, schema).unionByName(added)
    if stored is None:
        return spark.createDataFrame([], schema)
    return _typed(spark, path, name, stored, schema)


def _typed(spark: SparkSession, path: str, name: str, stored: T.StructType, schema: T.StructType) -> DataFrame:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in schema.fields:
        found = stored_types.get(field.name)
        if found is None:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is stored as {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


# Sort order inside each written file of a ledger table: rows of one account sit together
# in id order, so Parquet row-group statistics let filters on the account skip data.
FILE_ORDER = {
    "budget_users": ["user_id"],
    "budget_categories": ["user_id", "category_id"],
    "budget_transactions": ["user_id", "tx_id"],
    "balance_warnings": ["warning_id"],
}


def laid_out(df: DataFrame, name: str) -> DataFrame:
    """df sorted within its partitions in the table's file order (no shuffle)."""
    order = [c for c in FILE_ORDER.get(name, []) if c in df.columns]
    return df.sortWithinPartitions(*order) if order else df


def put_in_place(spark: SparkSession, staged_root: str, root: str, names: list[str]) -> None:
    """Move tables from staged_root to root once all of them are written: all or none.

    An (empty) table that is in the way is moved to staged_root. If a move fails, those before
    it are taken back."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = paths(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moved: list[tuple[str, str]] = []

    def move(source: str, target: str) -> None:
        if not (files.exists(paths(source)) and files.rename(paths(source), paths(target))):
            raise OSError(f"could not move {source} to {target}")
        moved.append((source, target))

    files.mkdirs(paths(root))
    try:
        for name in names:
            target = table_path(root, name)
            if files.exists(paths(target)):
                move(target, table_path(staged_root, f"{name}.replaced"))
            move(table_path(staged_root, name), target)
    except Exception:
        for source, target in reversed(moved):
            files.rename(paths(target), paths(source))
        raise


@dataclass(frozen=True)
class Ledger:
    """The four stored ledger tables."""

    users: DataFrame
    categories: DataFrame
    transactions: DataFrame
    warnings: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {
            "budget_users": self.users,
            "budget_categories": self.categories,
            "budget_transactions": self.transactions,
            "balance_warnings": self.warnings,
        }


def load_ledger(spark: SparkSession, root: str, register_views: bool = False) -> Ledger:
    """Read the four ledger tables with their declared schemas, optionally as temp views."""
    frames = {name: read_table(spark, root, name, schema) for name, schema in LEDGER_TABLES.items()}
    if register_views:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
    return Ledger(
        users=frames["budget_users"],
        categories=frames["budget_categories"],
        transactions=frames["budget_transactions"],
        warnings=frames["balance_warnings"],
    )
