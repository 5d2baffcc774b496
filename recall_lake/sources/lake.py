"""Named tables of the session's catalog that are replaced in one step.

A new state of a table is written to a folder of its own.  Only then does the
catalog point the table's name to it.  A run that stops half way leaves the
table as it was, running readers finish on the files they started with, and a
table can be replaced by a query that reads it.  Folders of earlier states stay
until someone clears them.

Tables with a key are stored in buckets of it, so merges and joins by that key
leave the stored side in place.  The catalog must outlive the session, as a Hive
or Glue metastore does, if the next run is to find the tables.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recall_lake.session import work_dir

CURRENT_STATE = "current_state"
LOAD_REPORT = "load_report"


@dataclass(frozen=True)
class Lake:
    """The named tables of one database, with their files under one shared folder."""

    spark: SparkSession
    database: str
    folder: str

    def __post_init__(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def _fact(self, table: str, name: str) -> str | None:
        facts = self.spark.sql(f"DESCRIBE EXTENDED {self._name(table)}").where(F.col("col_name") == name).first()
        return facts and facts.data_type

    def state(self, table: str) -> str | None:
        """What tells the table's present contents from earlier and later ones; None if it is absent."""
        return self._fact(table, "Location") if self.exists(table) else None

    def built_from(self, table: str) -> str | None:
        """The state of the source from which ``replace`` said that the table was built."""
        if not self.exists(table):
            return None
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}").where("key = 'built_from'").first()
        return found and found.value

    def buckets(self, table: str) -> int | None:
        """Into how many buckets a table is divided; None without any."""
        number = self._fact(table, "Num Buckets")
        return int(number) if number else None

    def replace(self, table: str, rows: DataFrame, key: str | None = None, built_from: str | None = None) -> DataFrame:
        """Make ``rows`` the table's contents, create it if it is absent, and read it back.

        ``key`` divides a new table into buckets, one per shuffle partition; an
        existing table keeps its number of them.  ``built_from`` notes the ``state``
        of the table that the rows stand for.
        """
        exists = self.exists(table)
        new = f"{table}_{uuid.uuid4().hex}"
        writer = rows.write.option("path", f"{self.folder.rstrip('/')}/{new}")
        if key:
            known = self.buckets(table) if exists else None
            writer = writer.bucketBy(known or int(self.spark.conf.get("spark.sql.shuffle.partitions")), key)
        writer.saveAsTable(self._name(new))
        if exists:
            self.spark.sql(f"ALTER TABLE {self._name(table)} SET LOCATION '{self.folder.rstrip('/')}/{new}'")
            self.spark.sql(f"DROP TABLE {self._name(new)}")
        else:
            self.spark.sql(f"ALTER TABLE {self._name(new)} RENAME TO {self._name(table)}")
        if built_from:
            self.spark.sql(f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ('built_from' = '{built_from}')")
        return self.read(table)


def scratch_lake(spark: SparkSession) -> Lake:
    """An empty lake of its own for one run of a job."""
    return Lake(spark, f"run_{uuid.uuid4().hex}", work_dir(spark, "lake"))
