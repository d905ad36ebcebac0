"""Event-time support for any 64-bit timestamp, such as one from a client that reports nanoseconds.

Spark timestamps span only a few hundred thousand years. The timeline is therefore partitioned into eras that each
fit that range, and aggregations also group by era. All realistic timestamps fall in era 0 and are left unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, when

from tillhouse.functions.localtime import DAY_MS
from tillhouse.functions.numbers import floor_divide

ERA_COLUMN = "era"
ERA_TIME_COLUMN = "era_time"

YEAR_MS = 365 * DAY_MS
FIRST_ERA_START_MS = -2_000 * YEAR_MS
ERA_LENGTH_MS = 100_000 * YEAR_MS


@dataclass(frozen=True)
class EraPartitioner:
    """Partition time into eras aligned to multiples of ``step_ms``, each overlapping the next by ``reach_ms``."""

    step_ms: int = 1
    reach_ms: int = 0

    @property
    def first_ms(self) -> int:
        return FIRST_ERA_START_MS - FIRST_ERA_START_MS % self.step_ms

    @property
    def length_ms(self) -> int:
        return ERA_LENGTH_MS - ERA_LENGTH_MS % self.step_ms

    def fold(self, df: DataFrame, epoch_ms: Column) -> DataFrame:
        """Add ``era`` and ``era_time`` columns. Rows in the overlap are duplicated into the previous era."""
        remainder = pmod(epoch_ms, lit(self.length_ms))
        carry = (remainder >= self.first_ms + self.length_ms).cast("long")
        era = floor_divide(epoch_ms, self.length_ms) + carry
        era_time = remainder - carry * self.length_ms
        if not self.reach_ms:
            return df.withColumns({ERA_COLUMN: era, ERA_TIME_COLUMN: era_time})
        era_offsets = when(
            era_time <= self.first_ms + self.reach_ms, lit([0, 1])
        ).otherwise(lit([0]))
        era_cols = {
            ERA_COLUMN: era - col("back"),
            ERA_TIME_COLUMN: era_time + col("back") * self.length_ms,
        }
        return (
            df.withColumn("back", explode(era_offsets))
            .withColumns(era_cols)
            .drop("back")
        )

    def is_own(self, era_time: Column) -> Column:
        """Check whether ``era_time`` falls within the row's era, excluding the overlap with the next."""
        return era_time.between(self.first_ms, self.first_ms + self.length_ms - 1)

    def unfold(self, era_time: Column) -> Column:
        """Convert an era-relative time back to epoch milliseconds."""
        return col(ERA_COLUMN) * self.length_ms + era_time
