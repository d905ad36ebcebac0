"""Erase the user ids of closed accounts from stored page views, orders and payments without deleting rows."""

from __future__ import annotations

import warnings
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, max_by, when

from tillhouse.functions.numbers import sum_money
from tillhouse.operators import changes as feed
from tillhouse.operators.logs import PAGE_TOPIC
from tillhouse.operators.orders import ORDER_TOPIC, PAYMENT_TOPIC
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import Table

# Path of the user id field in each table.
USER_FIELDS = {
    PAGE_TOPIC: "common.uid",
    ORDER_TOPIC: "user_id",
    PAYMENT_TOPIC: "user_id",
}
ERASED_COLUMN = "user_erased"


def erase_closed_accounts(
    spark: SparkSession, source: str, output: str
) -> dict[str, Table]:
    """Null out the ids of closed accounts in the output's page views, orders and payments, and flag those rows.

    A table missing from the output is loaded from the source and erased before it is written, so no version of it
    ever contains those ids. An existing table is rewritten only if it contains an account that has since closed.
    Its outdated folders are listed in a warning for manual removal, because the library never deletes data written
    by an earlier run.
    """
    dataset = Dataset(spark, source)
    closed_df = materialize(find_closed_accounts(dataset["ods_base_db_m"]))

    def erase_table(name: str, user_field: str) -> Table:
        table = Table(spark, f"{output}/{name}")
        is_closed = col(user_field).cast("string") == col("closed_id")
        df = (
            table.read()
            if table.exists()
            else dataset[name].withColumn(ERASED_COLUMN, lit(False))
        )
        if (
            not table.exists()
            or not df.join(closed_df, is_closed, "left_semi").isEmpty()
        ):
            table.replace(
                _erase_user_ids(df.join(closed_df, is_closed, "left"), user_field)
            )
        if outdated := table.unused_folders(keep_versions=1):
            warnings.warn(
                f"remove these folders, which may still hold erased ids: {outdated}",
                stacklevel=1,
            )
        return table

    return dict(
        zip(
            USER_FIELDS,
            run_in_parallel(
                spark, *(partial(erase_table, *item) for item in USER_FIELDS.items())
            ),
        )
    )


def find_closed_accounts(messages_df: DataFrame) -> DataFrame:
    """Return the ``closed_id`` of each user whose latest change is a delete."""
    changes_df = feed.get_keyed_changes(
        feed.get_valid_changes(messages_df), "user_info", feed.ROW_OPERATIONS
    ).dropna(subset="row_key")
    latest_df = changes_df.groupBy(col("row_key").alias("closed_id")).agg(
        max_by("operate_type", "seq").alias("operation")
    )
    return latest_df.filter(col("operation") == feed.DELETE).select("closed_id")


def compute_user_totals(tables: dict[str, Table]) -> DataFrame:
    """Aggregate row count, erased row count and amount per table and user, to verify that erasure preserves totals."""
    dfs = []
    for name, table in tables.items():
        df = table.read()
        amount = col("total_amount") if "total_amount" in df.columns else lit(0)
        dfs.append(
            df.select(
                lit(name), col(USER_FIELDS[name]).cast("string"), ERASED_COLUMN, amount
            )
        )
    df = reduce(DataFrame.union, dfs).toDF(
        "table_name", "user_key", ERASED_COLUMN, "amount"
    )
    return df.groupBy("table_name", "user_key").agg(
        count("*").alias("row_ct"),
        count_if(ERASED_COLUMN).alias("erased_ct"),
        sum_money("amount").alias("amount"),
    )


def _erase_user_ids(df: DataFrame, user_field: str) -> DataFrame:
    column, _, nested_field = user_field.partition(".")
    masked_id = when(col("closed_id").isNull(), col(user_field))
    value = (
        col(column).withField(nested_field, masked_id) if nested_field else masked_id
    )
    return df.withColumns(
        {
            column: value,
            ERASED_COLUMN: col(ERASED_COLUMN) | col("closed_id").isNotNull(),
        }
    ).drop("closed_id")
