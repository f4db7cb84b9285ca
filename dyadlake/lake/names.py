"""Register a lake's tables as a database in the Spark catalog.

Each table is exposed as a view with its declared columns, backed by an external table over the
lake's files whose partitions are synced with the commit log. Readers therefore see only committed
rows, and a filter on `run_id` never lists or reads another run's partition of rounds.

The views are visible to every session of the application, and persist across applications with a
Hive metastore.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dyadlake.lake.gold import SHARD_COLUMN
from dyadlake.schemas import column_types
from dyadlake.sources import folders
from dyadlake.sources.batches import BATCH_COLUMN, BatchTable

PARTITIONS_PER_STATEMENT = 500

_SYNCED_BATCH_PROPERTY = "dyadlake.batch"


class Layer(NamedTuple):
    """Tables that share a commit log, with callbacks for their current and replaced partitions."""

    tables: Mapping[str, BatchTable]
    last_batch: Callable[[], int]
    current: Callable[[], DataFrame]
    replaced_since: Callable[[int], DataFrame] | None = None


class LakeCatalog:
    """The catalog databases of one lake. Each one's location is an empty directory under `root`."""

    def __init__(self, spark: SparkSession, root: str, layers: Sequence[Layer]) -> None:
        self._spark = spark
        self._root = root
        self._layers = layers

    def register(self, database: str) -> None:
        """Register the tables as `<database>.<table>`, kept in sync by every refresh."""
        if not re.fullmatch(r"[a-z][a-z0-9_]*", database):
            raise ValueError(
                f"Use small letters, digits and underscores, not {database!r}."
            )
        if not self._take(database):
            raise ValueError(f"The database {database} does not belong to this lake.")
        for layer in self._layers:
            self._catch_up(database, layer)

    def follow(self) -> None:
        """Sync every database that was ever registered for the lake."""
        for path in folders.glob_paths(self._spark, f"{self._root}/*"):
            database = path.rpartition("/")[2]
            if self._take(database):
                for layer in self._layers:
                    self._catch_up(database, layer)

    def _take(self, database: str) -> bool:
        """Create the database if it does not exist, and return whether it belongs to this lake."""
        location = folders.qualify_path(self._spark, f"{self._root}/{database}")
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_to_sql_literal(location)}"
        )
        metadata = dict(self._spark.sql(f"DESCRIBE DATABASE `{database}`").collect())
        return unquote(metadata["Location"]) == location

    def _catch_up(self, database: str, layer: Layer) -> None:
        """Apply the commits since the last sync. Each step is idempotent, so retries are safe."""
        external_tables = {
            f"`{database}`.{name}_files": table for name, table in layer.tables.items()
        }
        for name, table in layer.tables.items():
            if not self._spark.catalog.tableExists(f"`{database}`.{name}"):
                self._create(f"`{database}`.{name}", table)
        first_table = next(iter(external_tables))
        last_batch = layer.last_batch()
        synced_batch = int(
            self._spark.sql(
                f"SHOW TBLPROPERTIES {first_table} ('{_SYNCED_BATCH_PROPERTY}')"
            )
            .first()
            .value
        )
        if synced_batch < last_batch:
            if synced_batch and layer.replaced_since:
                self._alter(
                    external_tables,
                    "DROP IF EXISTS",
                    ", ",
                    layer.replaced_since(synced_batch),
                )
            self._alter(
                external_tables,
                "ADD IF NOT EXISTS",
                " ",
                layer.current().where(F.col(BATCH_COLUMN) > synced_batch),
            )
            self._spark.sql(
                f"ALTER TABLE {first_table} SET TBLPROPERTIES ('{_SYNCED_BATCH_PROPERTY}' = '{last_batch}')"
            )

    def _create(self, name: str, table: BatchTable) -> None:
        self._spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name}_files ({table.schema}, {BATCH_COLUMN} BIGINT)
            USING {table.format} PARTITIONED BY ({BATCH_COLUMN}, {table.partition})
            LOCATION {_to_sql_literal(folders.qualify_path(self._spark, table.path))}
            TBLPROPERTIES ('{_SYNCED_BATCH_PROPERTY}' = '0')""")
        columns = ", ".join(
            column for column in column_types(table.schema) if column != SHARD_COLUMN
        )
        self._spark.sql(f"CREATE VIEW {name} AS SELECT {columns} FROM {name}_files")

    def _alter(
        self,
        external_tables: Mapping[str, BatchTable],
        action: str,
        separator: str,
        partitions: DataFrame,
    ) -> None:
        (partition_column,) = {table.partition for table in external_tables.values()}
        clauses = (
            f"PARTITION ({BATCH_COLUMN} = {batch}, {partition_column} = {_to_sql_literal(str(value))})"
            for batch, value in partitions.select(BATCH_COLUMN, partition_column)
            .distinct()
            .toLocalIterator()
        )
        while chunk := list(islice(clauses, PARTITIONS_PER_STATEMENT)):
            for name in external_tables:
                self._spark.sql(f"ALTER TABLE {name} {action} {separator.join(chunk)}")


def _to_sql_literal(text: str) -> str:
    """Escape `text` as a SQL string literal. An empty partition value is stored as null."""
    escaped = re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
    return f"'{escaped}'" if text else "NULL"
