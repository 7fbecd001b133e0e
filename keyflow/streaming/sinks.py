"""Delivery of stream and table output: upsert tables, text files, topics and JDBC.

Every writer used from ``foreachBatch`` writes one folder per micro-batch id and
replaces it when a batch is retried, so a restart from the checkpoint neither
loses nor repeats rows.
"""

from __future__ import annotations

import logging
import time
import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.scan import RunningSum, running_aggregates
from keyflow.session import folder_names, path_exists

log = logging.getLogger("keyflow")

BATCH = "_batch"


class UpsertTable:
    """A table keyed by ``keys`` that takes the rows of changed keys after each batch.

    Each batch's changed rows are written as their own folder: a batch writes only
    what changed, and a retried batch replaces its folder.  Every ``compact_every``
    batches, the last snapshot and the changes since are merged into a new snapshot,
    with one row per key.  A snapshot counts once it is complete, so a merge that
    fails or is repeated loses nothing, and ``read`` touches one snapshot and the
    few changes after it, however old the table is.

    A key's row is the one from the latest batch, or the one with the greatest
    ``version`` column when one is named.  Older folders are left in place.
    """

    def __init__(self, path: str, keys: list[str], version: str | None = None, compact_every: int = 10):
        self.path = path.rstrip("/")
        self.keys = keys
        self.version = version
        self.compact_every = compact_every

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            self._resolved(changed.sparkSession, batch_id).write.mode("overwrite").parquet(f"{self.path}/snapshots/{batch_id}")

    def folders(self, spark: SparkSession, until: int | None = None) -> tuple[str | None, list[str]]:
        """The latest complete snapshot, and the changes after it up to batch ``until``."""
        batches = sorted(int(f.split("=")[1]) for f in folder_names(spark, self.path) if f.startswith(f"{BATCH}="))
        batches = [b for b in batches if until is None or b <= until]
        # The snapshot of ``until`` itself may be one that is being written again.
        snapshots = sorted((int(f) for f in folder_names(spark, f"{self.path}/snapshots") if until is None or int(f) < until), reverse=True)
        last = next((n for n in snapshots if path_exists(spark, f"{self.path}/snapshots/{n}/_SUCCESS")), None)
        changes = [f"{self.path}/{BATCH}={b}" for b in batches if last is None or b > last]
        return None if last is None else f"{self.path}/snapshots/{last}", changes

    def _resolved(self, spark: SparkSession, until: int | None = None) -> DataFrame:
        snapshot, changes = self.folders(spark, until)
        rows = [spark.read.parquet(snapshot).withColumn(BATCH, F.lit(-1))] if snapshot else []
        if changes:
            rows.append(spark.read.option("basePath", self.path).parquet(*changes))
        rows = reduce(DataFrame.unionByName, rows)
        values = [c for c in rows.columns if c not in self.keys and c != BATCH]
        newest = F.struct(self.version, BATCH) if self.version else F.col(BATCH)
        latest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), newest).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def read(self, spark: SparkSession) -> DataFrame:
        return self._resolved(spark)


def format_in_zone(time_col: str, pattern: str, session_zone: str, zone: str = "UTC"):
    """``time_col`` (an instant) formatted as wall-clock time in ``zone``, whatever the session zone."""
    wall = F.convert_timezone(F.lit(session_zone), F.lit(zone), F.col(time_col).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def write_time_buckets(
    lines: DataFrame, path: str, time_col: str, pattern: str = "yyyy-MM-dd HH", value: str = "value",
    zone: str = "UTC",
) -> None:
    """UTF-8 text files, one folder ``bucket=<time formatted in zone>`` per bucket of ``time_col``."""
    session_zone = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    bucket = format_in_zone(time_col, pattern, session_zone, zone)
    out = lines.select(F.col(value).alias("value"), bucket.alias("bucket"))
    out.write.mode("overwrite").partitionBy("bucket").text(path)


def read_time_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Text written by ``write_time_buckets``, with the bucket read back from the folder names."""
    return spark.read.schema("value string, bucket string").option("lineSep", "\n").text(path)


def write_rolled_text(
    batch: DataFrame, path: str, order: str = "seq", value: str = "value", max_bytes: int = 1 << 20
) -> None:
    """Write ``value`` lines as UTF-8 text files of about ``max_bytes`` each.

    A running byte offset in ``order`` assigns each line a file number; one
    task writes each file, so no file passes ``max_bytes`` by more than one line.
    """
    sized = batch.select(order, value, (F.octet_length(value) + 1).alias("_bytes"))
    offsets = running_aggregates(sized, [], [order], [RunningSum("_end", F.col("_bytes"))])
    numbered = offsets.withColumn("_file", F.floor((F.col("_end") - F.col("_bytes")) / max_bytes).cast("int"))
    files = numbered.agg(F.max("_file")).first()[0]
    n_files = 1 if files is None else int(files) + 1
    placed = numbered.repartitionById(n_files, F.col("_file")).sortWithinPartitions(order)
    placed.select(value).write.mode("overwrite").text(path)


def topic_records(df: DataFrame, key: str, value: str, topic: str) -> DataFrame:
    """Rows as message records: ``key`` and ``value`` as UTF-8 bytes, plus the topic name."""
    return df.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def _jdbc_writer(rows: DataFrame, url: str, table: str, properties: dict | None, batch_size: int, column_types: str | None):
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    return writer


class JdbcBatches:
    """Inserts named batches into a table over JDBC, each once, however often it is tried.

    The tasks write a batch to a table of its own.  Then one transaction in the database
    moves its rows to ``table`` and notes its name in the table ``ledger``.  A write that
    fails halfway has therefore changed nothing that readers see, and a batch whose name is in
    the ledger is skipped.  Missing tables are created.  The rows never pass through the driver.
    """

    def __init__(self, url: str, table: str, job: str, properties: dict | None = None, batch_size: int = 100, retries: int = 3,
                 column_types: str | None = None, ledger: str = "keyflow_batches"):
        self.url, self.table, self.properties, self.ledger = url, table, properties, ledger
        self.job, self.batch_size, self.retries, self.column_types = uuid.uuid5(uuid.NAMESPACE_URL, job).hex[:16], batch_size, retries, column_types

    def insert(self, rows: DataFrame, name: str | int) -> None:
        """Insert a batch; after a failure, try up to ``retries`` times more."""
        for attempt in range(self.retries + 1):
            try:
                return self._insert(rows, f"{self.job}-{name}")
            except Exception:
                if attempt == self.retries:
                    raise
                log.warning("JDBC insert into %s failed, retry %d of %d", self.table, attempt + 1, self.retries)
                time.sleep(1.0 * (attempt + 1))

    def _insert(self, rows: DataFrame, name: str) -> None:
        spark, incoming = rows.sparkSession, f"{self.table}_{self.job}"
        write = lambda df, table: _jdbc_writer(df, self.url, table, self.properties, self.batch_size, self.column_types)
        connection = self._connect(spark)
        try:
            if self._noted(connection, name):
                return
            write(rows.limit(0), self.table).mode("append").save()
            write(rows, incoming).mode("overwrite").save()
            self._move(spark, connection, incoming, name)
            self._execute(connection, f"DROP TABLE {incoming}")
        finally:
            connection.close()

    def _move(self, spark: SparkSession, connection, incoming: str, name: str) -> None:
        """Move the rows and note the batch in one transaction."""
        quoted = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier
        names = {table: {c.lower(): quoted(c) for c in self._columns(spark, table)} for table in (self.table, incoming)}
        columns = [(names[self.table][c], own) for c, own in names[incoming].items()]
        connection.setAutoCommit(False)
        try:
            self._execute(connection, f"INSERT INTO {self.ledger} VALUES ('{name}')")
            self._execute(connection, f"INSERT INTO {self.table} ({', '.join(c for c, _ in columns)}) SELECT {', '.join(c for _, c in columns)} FROM {incoming}")
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        connection.setAutoCommit(True)

    def _columns(self, spark: SparkSession, table: str) -> list[str]:
        return self.read(spark, table).columns

    def read(self, spark: SparkSession, table: str | None = None) -> DataFrame:
        """The rows of the table, with its own column names."""
        return spark.read.format("jdbc").options(**(self.properties or {})).option("url", self.url).option("dbtable", table or self.table).load()

    def _connect(self, spark: SparkSession):
        """A connection made as Spark makes its own, with the same drivers and login."""
        jvm = spark._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, jvm.org.apache.spark.api.python.PythonUtils.toScalaMap(
                {k: str(v) for k, v in (self.properties or {}).items()}))
        return jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)

    def _noted(self, connection, name: str) -> bool:
        """Whether the batch has been inserted.  The ledger is created if it isn't there."""
        statement = connection.createStatement()
        try:
            try:
                return statement.executeQuery(f"SELECT batch FROM {self.ledger} WHERE batch = '{name}'").next()
            except Py4JJavaError:
                statement.execute(f"CREATE TABLE {self.ledger} (batch VARCHAR(200) NOT NULL PRIMARY KEY)")
                return False
        finally:
            statement.close()

    @staticmethod
    def _execute(connection, sql: str) -> None:
        statement = connection.createStatement()
        try:
            statement.execute(sql)
        finally:
            statement.close()
