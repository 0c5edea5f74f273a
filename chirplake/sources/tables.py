"""Time-partitioned tables with an explicit schema."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import KW_ONLY, dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.operators.groups import filter_by_keys
from chirplake.session import PARALLEL_WRITE_SETTINGS, defaults, configure_session
from chirplake.sources import folders
from chirplake.sources.extracts import rate_limit_options

PERIOD_DATE = "period_date"
BUCKET = "bucket"
NUM_BUCKETS = 16
MAX_SCATTERED_TASKS = 200

# A partition's column values, as they appear in its directory names.
Partition = tuple[str, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table at `path`, partitioned by the date of the `dated_by` column.

    If that column is a timestamp, its date is stored in the extra partition column `period_date`, which `read`
    omits. To reduce write amplification, each date can be subpartitioned: by hour with `by_hour`, if the column is
    truncated to the hour, or into `NUM_BUCKETS` buckets by a hash of the `bucketed_by` column.

    With `clustered`, writes first rebalance by the partition columns, splitting large partitions into evenly sized
    chunks. This suits aggregates, whose rows are spread across all tasks after the shuffle. Files are sorted by
    `oldest_first` ascending, then `largest_first` descending, so that filters on these columns skip most pages.
    """

    path: str
    schema: StructType
    dated_by: str
    format: str = "parquet"
    _: KW_ONLY
    by_hour: bool = False
    bucketed_by: str | None = None
    clustered: bool = False
    oldest_first: str | None = None
    largest_first: str | None = None

    @property
    def partition(self) -> str:
        """The name of the date partition column."""
        return (
            self.dated_by
            if self.schema[self.dated_by].dataType == schemas.DATE
            else PERIOD_DATE
        )

    @property
    def partitioning(self) -> dict[str, str]:
        """The partition columns mapped to their SQL expressions, outermost first."""
        partition_exprs = {self.partition: f"to_date({self.dated_by})"}
        if self.by_hour:
            partition_exprs[self.dated_by] = self.dated_by
        elif self.bucketed_by:
            partition_exprs[BUCKET] = f"pmod(hash({self.bucketed_by}), {NUM_BUCKETS})"
        return partition_exprs

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus the hidden partition columns."""
        hidden = {PERIOD_DATE: schemas.DATE, BUCKET: schemas.INT}
        return schemas.struct(
            self.schema,
            **{name: hidden[name] for name in hidden if name in self.partitioning},
        )

    @property
    def date_folders(self) -> folders.DatePartitions:
        """The table's date partition directories."""
        return folders.DatePartitions(self.path, self.partition)

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table path exists."""
        return folders.exists(spark, self.path)

    def note_path(self, name: str) -> str:
        """Return the path of a metadata entry, stored outside the table directory so that it survives overwrites."""
        parent, separator, table_name = self.path.rpartition("/")
        return f"{parent}{separator}_notes/{table_name}/{name}"

    def last_rewrite(self, spark: SparkSession) -> str | None:
        """Return the rewrite token, which changes just before existing files are replaced."""
        return folders.read_text(spark, self.note_path("rewrite"))

    def read(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read unexpired rows, optionally limited to `dates`. The result is empty before the first write.

        Columns added after a file was written read as null, so the schema can evolve without
        rewriting old files or merging the footers of all files.
        """
        if dates is None or (dates and self.format == "delta"):
            df = self._load(spark, [self.path] if self.exists(spark) else [])
        else:
            # Load the partition paths directly so that Spark does not list the files of other partitions.
            df = self._load(spark, self.date_folders.existing(spark, dates))
        df = df.filter(self._is_one_of(dates) if dates else "true")
        return df.filter(self.date_folders.is_kept(spark)).selectExpr(
            *self.schema.names
        )

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read the rows dated on or after `start_date`."""
        return self.read(
            spark, [day for day in self.date_folders.dates(spark) if day >= start_date]
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match `keys_df`, which must include `dated_by`. Only their partitions are listed."""
        return filter_by_keys(self._touched_by(keys_df)[0], keys_df)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and newly appended rows. Rewritten rows are emitted again; see `last_rewrite`."""
        reader = (
            configure_session(spark)
            .readStream.format(self.format)
            .options(**rate_limit_options(spark))
        )
        df = (
            reader if self.format == "delta" else reader.schema(self.stored_schema)
        ).load(self.path)
        return df.filter(self.date_folders.is_kept(spark)).selectExpr(
            *self.schema.names
        )

    def dates_of(self, df: DataFrame) -> list[date]:
        """Return the sorted partition dates in `df`. Collects one value per day, regardless of the row count."""
        dates_df = df.select(F.to_date(self.dated_by)).dropna().distinct()
        return sorted(day for (day,) in dates_df.collect())

    def after_shuffle(self, spark: SparkSession) -> "Table":
        """Return a copy of this table configured for writing shuffled rows that span many dates.

        After a shuffle, every task writes one file per date. With many tasks, these small files cost more than a
        second shuffle that clusters the rows by date.
        """
        num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return replace(
            self, clustered=self.clustered or num_tasks > MAX_SCATTERED_TASKS
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""
        self._write(df, "append", mergeSchema="true")
        self.announce(df.sparkSession)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append idempotently, skipping rows whose unique `keys` already exist in the target partitions."""
        spark = df.sparkSession
        if self.exists(spark):
            df = df.join(self.read(spark, self.dates_of(df)), list(keys), "left_anti")
        self.append(df)

    def overwrite(self, df: DataFrame, partition_date: date | None = None) -> None:
        """Overwrite the whole table with `df`, or only the partition for `partition_date` if given."""
        if partition_date:
            self.replace_dates(df, [partition_date])
            return
        spark = df.sparkSession
        retention_cutoff = self.date_folders.kept_from(spark)
        if self.exists(spark):
            self._note_rewrite(spark)
        self._write(df, "overwrite", partitionOverwriteMode="static")
        if retention_cutoff:
            self.date_folders.keep_from(spark, retention_cutoff)
        for name in self.sql_names(spark):
            spark.sql(f"REPAIR TABLE {name} DROP PARTITIONS")
        self.announce(spark)

    def replace_dates(self, df: DataFrame, dates: Collection[date]) -> None:
        """Overwrite the partitions for `dates` with `df`, which may be derived from those same partitions."""
        self._replace(df, dates, self._partitions(df.sparkSession, dates))

    def replace_matching(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace the existing rows that match `keys_df` with `df`. `keys_df` must include `dated_by`.

        Only the partitions covered by `keys_df` are read and rewritten, and all rows of `df` must belong to them.
        """
        if not self.exists(df.sparkSession):
            self.append(df)
            return
        existing_df, dates, partitions = self._touched_by(keys_df)
        if (
            self.format == "delta"
            or not set(keys_df.columns) <= self.partitioning.keys()
        ):
            df = filter_by_keys(existing_df, keys_df, "left_anti").unionByName(
                df.selectExpr(*self.schema.names)
            )
        self._replace(df, dates, partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same `keys`. Cache `df`, as it is evaluated more than once."""
        self.replace_matching(df, df.select(*keys))

    def is_known_as(self, spark: SparkSession, name: str) -> bool:
        """Return whether `name` is registered in the catalog as an external table at this path."""
        if not spark.catalog.tableExists(name):
            return False
        details = {
            row.col_name: row.data_type
            for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        location = folders.qualify_path(spark, details.get("Location", "/"))
        return details["Type"] == "EXTERNAL" and location == folders.qualify_path(
            spark, self.path
        )

    def sql_names(self, spark: SparkSession) -> list[str]:
        """Return the names under which the session catalog tracks this table's partitions. Delta tracks its own."""
        names = (
            []
            if self.format == "delta"
            else folders.list_entry_names(spark, self.note_path("names"))
        )
        return [name for name in names if self.is_known_as(spark, name)]

    def announce(
        self, spark: SparkSession, dates: Collection[date] | None = None
    ) -> None:
        """Sync catalog partitions for `dates`, or sync all and drop the expired ones. Called after every write."""
        for name in self.sql_names(spark):
            active = self._partitions(
                spark,
                [
                    day
                    for day in self.date_folders.dates(spark)
                    if not dates or day in dates
                ],
            )
            if folders.exists(spark, self._folder((_NULL_PARTITION,))):
                active.append((_NULL_PARTITION,) * len(self.partitioning))
            if active:
                spark.sql(
                    f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(self._specification, active))}"
                )
            if expired := self._partitions(
                spark, self.date_folders.expired_dates(spark) if dates is None else []
            ):
                spark.sql(
                    f"ALTER TABLE {name} DROP IF EXISTS {', '.join(map(self._specification, expired))}"
                )
            spark.catalog.refreshTable(name)

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return schemas.empty_dataframe(configure_session(spark), self.stored_schema)
        reader = configure_session(spark).read.format(self.format)
        if self.format != "delta":
            reader = reader.schema(self.stored_schema).option("basePath", self.path)
        return reader.load(paths)

    def _touched_by(
        self, keys_df: DataFrame
    ) -> tuple[DataFrame, set[date], list[Partition]]:
        """Return the rows of the existing partitions covered by `keys_df`, its dates, and those partitions."""
        spark = keys_df.sparkSession
        exprs = list(self.partitioning.values())
        if self.bucketed_by and self.bucketed_by not in keys_df.columns:
            exprs.pop()
        affected = set(
            keys_df.selectExpr(*(f"CAST({expr} AS string)" for expr in exprs))
            .distinct()
            .collect()
        )
        dates = {date.fromisoformat(day) for day, *_ in affected if day}
        if self.format == "delta":
            return self.read(spark, dates), dates, []
        existing = self._partitions(
            spark, dates.intersection(self.date_folders.dates(spark))
        )
        partitions = [
            partition for partition in existing if partition[: len(exprs)] in affected
        ]
        return (
            self._load(spark, list(map(self._folder, partitions))).selectExpr(
                *self.schema.names
            ),
            dates,
            partitions,
        )

    def _partitions(
        self, spark: SparkSession, dates: Collection[date]
    ) -> list[Partition]:
        if len(self.partitioning) == 1:
            return [(day.isoformat(),) for day in dates]
        entries = (
            (day, name)
            for day in dates
            for name in folders.list_entry_names(spark, self.date_folders.of(day))
        )
        return [
            (day.isoformat(), unquote(name.partition("=")[2]))
            for day, name in entries
            if "=" in name
        ]

    def _folder(self, partition: Partition) -> str:
        values = (value.replace(":", "%3A") for value in partition)
        return "/".join([self.path, *map("{}={}".format, self.partitioning, values)])

    def _specification(self, partition: Partition) -> str:
        values = (
            "NULL" if value == _NULL_PARTITION else f"'{value}'" for value in partition
        )
        return (
            f"PARTITION ({', '.join(map('{} = {}'.format, self.partitioning, values))})"
        )

    def _is_one_of(self, dates: Collection[date]) -> str:
        date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
        return f"{self.partition} IN ({date_literals})"

    def _replace(
        self, df: DataFrame, dates: Collection[date], partitions: list[Partition]
    ) -> None:
        if not dates:
            return
        spark = df.sparkSession
        self._note_rewrite(spark)
        if self.format == "delta":
            self._write(df, "overwrite", replaceWhere=self._is_one_of(dates))
            return
        old_entries = {
            folder: folders.find_any_entry(spark, folder)
            for folder in map(self._folder, partitions)
        }
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic partition overwrite skips partitions that receive no rows, so clear their stale files.
        for folder, entry in old_entries.items():
            if entry and folders.exists(spark, entry):
                empty_df = schemas.empty_dataframe(spark, self.stored_schema).drop(
                    *self.partitioning
                )
                empty_df.write.format(self.format).mode("overwrite").save(folder)
        self.announce(spark, dates)

    def _note_rewrite(self, spark: SparkSession) -> None:
        folders.write_text(spark, self.note_path("rewrite"), uuid.uuid4().hex)

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        spark = configure_session(df.sparkSession)
        partitioning = self.partitioning
        output_df = df.selectExpr(
            *(
                f"{partitioning.get(name, name)} AS {name}"
                for name in self.stored_schema.names
            )
        )
        if self.clustered:
            output_df = output_df.hint("rebalance", *partitioning)
        order = [F.asc(name) for name in partitioning]
        if self.oldest_first:
            order.append(F.asc(self.oldest_first))
        if self.largest_first:
            order.append(F.desc(self.largest_first))
        with defaults(spark, PARALLEL_WRITE_SETTINGS if len(partitioning) > 1 else {}):
            output_df.sortWithinPartitions(*order).write.save(
                self.path, self.format, mode, [*partitioning], **options
            )
