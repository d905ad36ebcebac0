"""Batch jobs that backfill and repair the wide order table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, when

from tillhouse.functions import documents as doc
from tillhouse.operators import orders as facts
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.dimensions import load_current_dimensions
from tillhouse.sources.tables import Table

USER_COLUMNS = ("user_gender", "user_age")
SKU_COLUMNS = (
    "sku_name",
    "spu_id",
    "tm_id",
    "category3_id",
    "tm_name",
    "category3_name",
)


def order_wide_table(spark: SparkSession, output: str) -> Table:
    """Return the wide order table, partitioned by order date. Rows flag user and SKU lookup misses for later repair."""
    return Table(spark, f"{output}/{facts.ORDER_WIDE_TOPIC}", ["create_date"])


def get_invalid_time_facts(df: DataFrame, source: str) -> DataFrame:
    """Return facts that cannot be joined because ``create_time`` is invalid, as JSON with their source and reason."""
    invalid_df = df.filter(facts.parse_create_time().isNull())
    return invalid_df.select(
        lit(source).alias("source"),
        lit("bad_time").alias("reason"),
        doc.encode(*df.columns).alias("payload"),
    )


def backfill_order_wide(
    spark: SparkSession,
    source: str,
    output: str,
    as_of: dt.date | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> Table:
    """Rebuild the wide order table for a range of order dates (all by default), deduplicating the input rows.

    Rows without a valid time belong to no partition, so their quarantine table is refreshed only by the first run and
    by full backfills. A ranged backfill reads only that range, plus a few seconds of order lines on either side.
    """
    dataset = Dataset(spark, source)
    table = order_wide_table(spark, output)
    orders_df = dataset[facts.ORDER_TOPIC]
    lines_df = dataset[facts.LINE_TOPIC]
    wide_df = facts.build_order_wide(
        orders_df.filter(_created_between(first_day, last_day, 0)).distinct(),
        lines_df.filter(
            _created_between(first_day, last_day, facts.LINE_TOLERANCE_S)
        ).distinct(),
        dataset.dimensions(),
        as_of or dt.date.today(),
    )
    target_partitions = [
        day
        for day in table.partitions()
        if str(first_day or day) <= day <= str(last_day or day)
    ]
    writes = [lambda: table.replace_partitions(wide_df, clear=target_partitions)]

    quarantine_table = Table(spark, f"{output}/quarantine_order_wide")
    if not quarantine_table.exists() or not (first_day or last_day):
        invalid_df = get_invalid_time_facts(orders_df, facts.ORDER_TOPIC).union(
            get_invalid_time_facts(lines_df, facts.LINE_TOPIC)
        )
        writes.append(lambda: quarantine_table.replace(invalid_df))
    run_in_parallel(spark, *writes)
    return table


def repair_order_wide(
    spark: SparkSession, dimensions: str, output: str, as_of: dt.date | None = None
) -> DataFrame:
    """Fill in late-arriving user and SKU dimensions on order lines that were enriched without them.

    Only the affected partitions are rewritten. Returns the repaired lines.
    """
    table = order_wide_table(spark, output)
    existing_df = table.read()
    repaired_df = materialize(
        repair_dimension_misses(
            existing_df,
            load_current_dimensions(spark, dimensions),
            as_of or dt.date.today(),
        )
    )
    affected_days = [
        row.create_date
        for row in repaired_df.select("create_date").distinct().collect()
    ]
    if affected_days:
        unchanged_df = table.read(affected_days).join(
            repaired_df, "detail_id", "left_anti"
        )
        table.replace_partitions(
            unchanged_df.unionByName(repaired_df.select(*existing_df.columns))
        )
    return repaired_df


def repair_dimension_misses(
    wide_df: DataFrame, dimensions: Mapping[str, DataFrame], as_of: dt.date
) -> DataFrame:
    """Retry failed user and SKU lookups and return the rows that now match. Earlier matches keep their values."""
    unmatched_df = wide_df.filter(~F.col("user_found") | ~F.col("sku_found"))
    enriched_df = unmatched_df.select(
        struct(*wide_df.columns).alias("old"), "user_id", "sku_id", "sku_name"
    )
    enriched_df = facts.with_sku(
        facts.with_user(enriched_df, dimensions["dim_user_info"], as_of),
        dimensions["dim_sku_info"],
    )
    enriched_df = facts.with_brand_and_category(enriched_df, dimensions)

    output_cols = {name: F.col("old")[name] for name in wide_df.columns}
    for dimension, columns in (("user", USER_COLUMNS), ("sku", SKU_COLUMNS)):
        is_repaired = F.col(f"{dimension}_found") & ~F.col("old")[f"{dimension}_found"]
        for name in (*columns, f"{dimension}_found"):
            output_cols[name] = when(is_repaired, F.col(name)).otherwise(
                output_cols[name]
            )
        output_cols[f"{dimension}_repaired"] = is_repaired
    merged_df = enriched_df.select(
        *(col.alias(name) for name, col in output_cols.items())
    )
    return merged_df.filter(F.col("user_repaired") | F.col("sku_repaired"))


def _created_between(
    first_day: dt.date | None, last_day: dt.date | None, margin_s: int
) -> Column:
    """Build a ``create_time`` range filter.

    Valid timestamp strings sort chronologically, so a string comparison is used to allow Parquet predicate pushdown.
    """
    margin = dt.timedelta(seconds=margin_s)
    condition = lit(True)
    if first_day:
        condition &= F.col("create_time") >= str(
            dt.datetime.combine(first_day, dt.time()) - margin
        )
    if last_day:
        condition &= F.col("create_time") <= str(
            dt.datetime.combine(last_day, dt.time(23, 59, 59)) + margin
        )
    return condition
