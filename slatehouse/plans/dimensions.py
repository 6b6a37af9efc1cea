"""Lookups that join events to the four dimension tables.

Events reference dimensions by natural key, which may not be unique in the dimension. Each lookup
first deduplicates the dimension to one row per natural key, so the join never fans out; reports
that must match the counts of a plain join multiply by ``weight`` instead. There are no broadcast
hints: Spark broadcasts a dimension while it is small enough, and shuffles it otherwise.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatehouse.operators.intervals import build_timeline, make_version_joiner
from slatehouse.operators.keyed import skew_join


@dataclass(frozen=True)
class Dimension:
    name: str
    event_column: str
    natural_key: str

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_sk"

    def names(self, dim_df: DataFrame) -> DataFrame:
        """Return the distinct non-null natural keys, aliased to the event column name."""
        return (
            dim_df.select(F.col(self.natural_key).alias(self.event_column))
            .dropna()
            .distinct()
        )

    def only_known(self, events: DataFrame, dim_df: DataFrame) -> DataFrame:
        return skew_join(events, self.names(dim_df), [self.event_column], "left_semi")

    def look_up(self, events: DataFrame, dim_df: DataFrame, *columns: str) -> DataFrame:
        """Add ``columns`` from the matching dimension row with the lowest surrogate key."""
        deduped = dim_df.groupBy(F.col(self.natural_key).alias(self.event_column)).agg(
            F.count("*").alias(f"{self.name}_matches"),
            *(F.min_by(column, self.surrogate_key).alias(column) for column in columns),
        )
        return skew_join(events, deduped, [self.event_column], "left")

    @property
    def matches(self) -> Column:
        """Number of dimension rows that match the event. Requires a prior lookup."""
        return F.coalesce(f"{self.name}_matches", F.lit(0))

    @property
    def weight(self) -> Column:
        """Number of rows a plain left join would produce for the event. Requires a prior lookup."""
        return F.greatest(self.matches, F.lit(1))

    @property
    def known_name(self) -> Column:
        """The natural key, or null if the event is unmatched. Requires a prior lookup."""
        return F.when(self.matches > 0, F.col(self.event_column)).alias(
            self.natural_key
        )


PRODUCT = Dimension("product", event_column="product", natural_key="product_name")
VERB = Dimension("verb", event_column="verb", natural_key="verb")
OBJECT = Dimension("object", event_column="object", natural_key="object_type")
USER = Dimension("user", event_column="user_id", natural_key="user_id")


def with_user_version(
    users: DataFrame, *columns: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the user's surrogate key and ``columns`` as of event time.

    If several versions are valid, the latest effective one is used, so the join never fans out.
    """
    timeline = build_timeline(users, "user_id", USER.surrogate_key, columns)
    join_versions = make_version_joiner(
        timeline.withColumnRenamed("matches", "user_matches"), "user_id"
    )
    return lambda events: join_versions(events).drop(
        "effective_date", "expiration_date"
    )
