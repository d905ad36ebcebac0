"""The dimension store: one keyed table of string columns per dimension, updated from routed CDC records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit, try_element_at

from tillhouse.operators.changes import INSERT, merge_changes
from tillhouse.schemas import DIMENSION_SCHEMAS, build_string_schema
from tillhouse.session import run_in_parallel
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.rules import DEFAULT_PRIMARY_KEY, DIMENSION_SINK, RoutingRule
from tillhouse.sources.tables import MicroBatch, KeyedTable, empty_dataframe, quoted_col

# Subdirectory of a job's output directory that holds the store.
DIMENSION_STORE_DIR = "dimensions"


class DimensionStore:
    """Dimension tables stored under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}")

    def names(self) -> list[str]:
        return [
            name
            for name in HadoopFileSystem(self.spark).folders(self.path)
            if self.table(name).table.exists()
        ]

    def load(self, dimensions: Mapping[str, DataFrame]) -> DimensionStore:
        """Bootstrap the store with dimensions keyed by ``id``. Existing tables are left unchanged."""
        create_actions = (
            partial(self.table(name).create, df, DEFAULT_PRIMARY_KEY)
            for name, df in dimensions.items()
        )
        run_in_parallel(self.spark, *create_actions)
        return self

    def create_missing(self, rules: Sequence[RoutingRule]) -> None:
        """Create an empty table for each dimension insert rule that lacks one. ``sink_extend`` is metadata only."""
        HadoopFileSystem(self.spark).make_folder(self.path)
        for rule in rules:
            if (
                rule.sink_type == DIMENSION_SINK
                and rule.operate_type == INSERT
                and rule.target
            ):
                key = rule.sink_pk or DEFAULT_PRIMARY_KEY
                columns = dict.fromkeys([key, *filter(None, rule.columns or [])])
                self.table(rule.target).declare(
                    build_string_schema(*columns), key, sink_extend=rule.sink_extend
                )

    def key_column(self) -> Column:
        """Return an expression for the primary key name of a change's ``target`` table, or null if it doesn't exist."""
        map_args = [
            lit(value)
            for name in self.names()
            for value in (name, self.table(name).key)
        ]
        return try_element_at(
            create_map(*map_args).cast("map<string, string>"), col("target")
        )

    def merge(
        self,
        changes: DataFrame,
        batch: MicroBatch | None = None,
        apply_deletes: bool = False,
    ) -> None:
        """Merge keyed changes into their ``target`` tables. Other tables are left unchanged."""

        def merge_into(name: str) -> None:
            table = self.table(name)
            table_changes = changes.filter(col("target") == name)
            table.update(
                table_changes.select("row_key"),
                lambda df: merge_changes(df, table_changes, table.key, apply_deletes),
                batch,
            )

        targets = [row.target for row in changes.select("target").distinct().collect()]
        run_in_parallel(self.spark, *(partial(merge_into, name) for name in targets))

    def lookups(self, **keys: DataFrame) -> dict[str, DataFrame]:
        """Return current snapshots of the five dimensions that enrich order lines.

        Missing tables read as empty and missing columns as null. Pass a DataFrame of keys under a dimension's name
        to prune the read to the data those keys need.
        """
        dimensions = {}
        for name, schema in DIMENSION_SCHEMAS.items():
            dimensions[name] = empty_dataframe(self.spark, schema)
            if self.table(name).table.exists():
                dimensions[name] = dimensions[name].unionByName(
                    self.table(name).read(keys.get(name)), allowMissingColumns=True
                )
        return dimensions

    def cells(self) -> DataFrame:
        """Unpivot all dimensions to one row per non-key value, for comparing or exporting the store."""
        dfs = [
            empty_dataframe(
                self.spark,
                build_string_schema(
                    "dim_table", "row_key", "column_name", "column_value"
                ),
            )
        ]
        for name in self.names():
            table = self.table(name)
            df, key = table.read(), table.key
            map_args = [
                arg
                for column in df.columns
                if column != key
                for arg in (lit(column), quoted_col(column))
            ]
            if map_args:
                dfs.append(
                    df.select(
                        lit(name), quoted_col(key), explode(create_map(*map_args))
                    )
                )
        return reduce(DataFrame.union, dfs)


def load_current_dimensions(
    spark: SparkSession, location: str, **keys: DataFrame
) -> dict[str, DataFrame]:
    """Load the five lookup dimensions from a dimension store or an input directory, optionally pruned by ``keys``."""
    dataset = Dataset(spark, location)
    fs = HadoopFileSystem(spark)
    if not fs.exists(location):
        raise FileNotFoundError(f"no dimensions at {location}")
    if any(fs.exists(dataset.path(name)) for name in DIMENSION_SCHEMAS):
        filtered = {
            name: dataset[name].join(
                ids.toDF(DEFAULT_PRIMARY_KEY), DEFAULT_PRIMARY_KEY, "semi"
            )
            for name, ids in keys.items()
        }
        return dataset.dimensions() | filtered
    return DimensionStore(spark, location).lookups(**keys)
