"""JDBC source for migrating warehouse tables from a relational database."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from clickstar.schemas import TableSpec

Bound = int | datetime | None


@dataclass(frozen=True)
class Database:
    """A JDBC database such as PostgreSQL. Its JDBC driver must be on Spark's classpath.

    Attributes:
        connections: The maximum number of concurrent connections used to read one table.
    """

    url: str
    user: str = ""
    password: str = field(default="", repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a full table in parallel, range-partitioned by `spec.stamp` if set, else by key."""
        properties = {
            "user": self.user,
            "password": self.password,
            "preferTimestampNTZ": "true",
            # Without a fetch size, PostgreSQL returns a partition's entire result set at once.
            "fetchsize": "10000",
        }
        column = spec.stamp or spec.key
        bounds_query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {spec.name}) extent"
        lower_bound, upper_bound = spark.read.jdbc(
            self.url, bounds_query, properties=properties
        ).first()
        predicates = range_predicates(
            column, lower_bound, upper_bound, self.connections
        )
        return spark.read.jdbc(
            self.url, spec.name, predicates=predicates, properties=properties
        )


def range_predicates(
    column: str, lower_bound: Bound, upper_bound: Bound, parts: int
) -> list[str]:
    """Build up to `parts` SQL range predicates. Every value, including null, matches exactly one."""
    if lower_bound is None or lower_bound == upper_bound or parts < 2:
        return ["1 = 1"]
    boundaries = sorted(
        {
            lower_bound + (upper_bound - lower_bound) * i // parts
            for i in range(1, parts)
        }
    )
    literals = [
        f"'{bound}'" if isinstance(bound, datetime) else str(bound)
        for bound in boundaries
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *(
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]
