"""Write results to an external system through a Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class OutsideSink:
    """A data source ``format`` and its ``options``, where ``{table}`` is a table name placeholder.

    Writes are append-only. Keyed stores such as Cassandra treat an append as an upsert, so
    replaying a batch is idempotent there, but stale keys are never deleted.
    """

    format: str
    options: Mapping[str, str]

    def append(self, table: str, df: DataFrame) -> None:
        options = {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }
        df.write.format(self.format).options(**options).mode("append").save()
