"""JDBC reads and writes for relational databases, and SQL execution over named tables."""

import bisect
import itertools
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import is_local

JDBC_PREFIX = "spark.tallyhouse.jdbc."

_ROWS_PER_FETCH = 10_000
# Concurrent Derby writers finish much faster with table-level locking than with row-level locking.
_DERBY_PROPERTIES = {
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}
_DERBY_DATABASE_CLOSED = "08006"
_DERBY_COMPARABLE_TEXT = "VARCHAR(32672)"


@dataclass(frozen=True)
class Database:
    """Connection settings. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``text_type`` is the column type for text of any length, used when Spark's default type is unsuitable.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str | None = None

    def read(self, spark: SparkSession, **source: object) -> DataFrame:
        """Read a ``dbtable`` or a ``query``, fetching rows in batches."""
        options = {"fetchsize": _ROWS_PER_FETCH, **self.options, **source}
        return spark.read.load(format="jdbc", **options, url=self.url)

    def append(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Append rows to a table, creating it if needed; ``column_types`` overrides a new table's default types.

        Each task commits its rows in one transaction.
        """
        options = {
            "batchsize": 10_000,
            "numPartitions": self.connections,
            **self.options,
        }
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.save(
            format="jdbc", mode="append", **options, url=self.url, dbtable=table
        )

    def append_once(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        column_types: str | None = None,
    ) -> None:
        """Like :meth:`append`, but atomic and exactly-once even if tasks are retried. ``keys`` must be a unique key.

        Tasks write to a per-load staging table, then a single statement inserts its distinct rows into the target.
        """
        spark = df.sparkSession
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        self.append(df.limit(0), table, column_types)
        # The digest distinguishes keys that would compare equal under the database's collation.
        with_digest = df.withColumn("key_digest", F.sha1(F.to_json(F.struct(*keys))))
        staging_types = ", ".join(
            filter(None, [column_types, "key_digest VARCHAR(40)"])
        )
        self.append(with_digest.limit(0), staging_table, staging_types)
        try:
            self.append(with_digest, staging_table)
            column_list = ", ".join(self.quote(spark, name) for name in df.columns)
            distinct_subquery = f"(SELECT DISTINCT * FROM {staging_table}) staged"
            self._execute(
                spark,
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {distinct_subquery}",
            )
        finally:
            self._execute(spark, f"DROP TABLE {staging_table}")

    def comparable_text_type(self) -> str | None:
        """Return a text type that supports comparisons, or None to use Spark's default for the dialect."""
        return self.text_type or (
            _DERBY_COMPARABLE_TEXT if self.url.startswith("jdbc:derby:") else None
        )

    def quote(self, spark: SparkSession, name: str) -> str:
        """Quote a column name in the database's dialect."""
        return self._dialect(spark).quoteIdentifier(name)

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        settings = spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "url": self.url, "query": statement}
        )
        options = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
                settings
            )
        )
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            connection.createStatement().execute(statement)


def configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by the session's ``spark.tallyhouse.jdbc.*`` settings, if any.

    ``url`` is required, ``connections`` limits the parallelism, ``textType`` is the type for long text, and all
    other settings are passed through as JDBC options.
    """
    settings = {
        key.removeprefix(JDBC_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_PREFIX)
    }
    if "url" not in settings:
        return None
    url = settings.pop("url")
    connections = int(settings.pop("connections", Database.connections))
    text_type = settings.pop("textType", None)
    return Database(url, settings, connections, text_type)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new embedded, in-memory Derby database and drop it on exit.

    It runs in the driver JVM, so tasks can access it only in local mode.
    """
    if not is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {JDBC_PREFIX}url"
        )
    url = f"jdbc:derby:memory:tallyhouse_{uuid.uuid4().hex}"
    connect = spark._jvm.java.sql.DriverManager.getConnection

    def close_database(action: str) -> None:
        try:
            connect(f"{url};{action}=true")
        except Py4JJavaError as error:
            # Derby signals a successful shutdown or drop by raising an exception.
            if error.java_exception.getSQLState() != _DERBY_DATABASE_CLOSED:
                raise

    with closing(connect(f"{url};create=true")) as connection:
        for key, value in _DERBY_PROPERTIES.items():
            connection.createStatement().execute(
                f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{key}', '{value}')"
            )
    # The properties take effect when the next connection restarts the database.
    close_database("shutdown")
    try:
        # Disable predicate pushdown: Derby cannot compare CLOBs and ignores trailing spaces in VARCHARs.
        yield Database(url, {"pushDownPredicate": "false"})
    finally:
        close_database("drop")


def scan_db_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: str | None = None,
    date_col: str | None = None,
) -> DataFrame:
    """Read a full table, casting ``date_col`` to a date. Supports predicate pushdown and column pruning.

    The read is partitioned across the database's connections: by ranges of the integer column ``split_by`` if
    given, otherwise by ranges of ``date_col`` with roughly equal row counts.
    """
    df = database.read(spark, dbtable=table)
    column_names = {name.lower(): name for name in df.columns}
    if split_by is not None:
        partition_col = column_names.get(split_by.lower(), split_by)
        quoted_col = database.quote(spark, partition_col)
        bounds_query = f"SELECT MIN({quoted_col}) AS least_key, MAX({quoted_col}) AS greatest_key FROM {table}"
        lower_bound, upper_bound = database.read(spark, query=bounds_query).first()
        if lower_bound is not None and lower_bound < upper_bound:
            partition_options = {
                "partitionColumn": partition_col,
                "lowerBound": int(lower_bound),
                "upperBound": int(upper_bound),
            }
            df = database.read(
                spark,
                dbtable=table,
                numPartitions=database.connections,
                **partition_options,
            )
    elif date_col is not None:
        predicates = _build_date_partition_predicates(
            spark, database, table, column_names.get(date_col.lower(), date_col)
        )
        options = {"fetchsize": str(_ROWS_PER_FETCH), **database.options}
        df = (
            spark.read.jdbc(
                database.url, table, predicates=predicates, properties=options
            )
            if predicates
            else df
        )
    return (
        df
        if date_col is None
        else df.withColumn(date_col, F.col(date_col).cast("date"))
    )


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame] | None = None,
    database: Database | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Run a SQL query as written, against ``database`` if one is given, otherwise on Spark.

    On Spark, ``tables`` are registered as temporary views under their names. A database result is read
    over one connection, unless ``split_by`` names an integer result column to partition the read by.
    """
    statement = query.strip().removesuffix(";")
    if database is not None and split_by is not None:
        return scan_db_table(spark, database, f"({statement}) answer", split_by)
    if database is not None:
        return database.read(spark, query=statement)
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)


def _build_date_partition_predicates(
    spark: SparkSession, database: Database, table: str, date_col: str
) -> list[str]:
    """Return predicates that split a table into similarly sized date ranges, collecting only one count per date."""
    quoted_col = database.quote(spark, date_col)
    count_query = f"SELECT {quoted_col}, COUNT(*) AS n FROM {table} WHERE {quoted_col} IS NOT NULL GROUP BY {quoted_col}"
    counts = database.read(spark, query=count_query).toDF("date", "n")
    counts = sorted(
        counts.groupBy(F.col("date").cast("date").cast("string"))
        .agg(F.sum("n").cast("long"))
        .collect()
    )
    if not counts:
        return []
    cumulative_counts = list(itertools.accumulate(count for _, count in counts))
    row_offsets = (
        cumulative_counts[-1] * partition / database.connections
        for partition in range(1, database.connections)
    )
    boundaries = sorted(
        {
            counts[bisect.bisect_right(cumulative_counts, offset)][0]
            for offset in row_offsets
        }
    )
    if not boundaries:
        return []
    inner_predicates = [
        f"{quoted_col} >= '{start}' AND {quoted_col} < '{end}'"
        for start, end in itertools.pairwise(boundaries)
    ]
    return [
        f"{quoted_col} < '{boundaries[0]}' OR {quoted_col} IS NULL",
        *inner_predicates,
        f"{quoted_col} >= '{boundaries[-1]}'",
    ]
