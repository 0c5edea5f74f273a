"""Storage layout of the bronze, silver and gold layers."""

from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from chirplake import schemas
from chirplake.schemas import DATE, STRING, TIMESTAMP, struct
from chirplake.sources.bronze import JsonLines
from chirplake.sources.tables import Table


@dataclass(frozen=True)
class Lake:
    """Root paths and table definitions for the three layers, which may be in separate buckets."""

    bronze: str
    silver: str
    gold: str
    format: str = "parquet"

    @classmethod
    def under(cls, root: str, table_format: str = "parquet") -> "Lake":
        """Return a lake with all three layers under `root`."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", table_format)

    @property
    def landed(self) -> JsonLines:
        """Raw JSON documents, partitioned by date and hour."""
        return JsonLines(f"{self.bronze}/landed")

    @property
    def compacted(self) -> JsonLines:
        """Documents compacted into large files."""
        return JsonLines(f"{self.bronze}/compacted")

    @property
    def bronze_tweets(self) -> Table:
        """Flattened tweets that have not been validated."""
        return Table(
            f"{self.bronze}/tweets", schemas.BRONZE, "partition_date", self.format
        )

    @property
    def rejected_messages(self) -> Table:
        """Dead-letter table of messages rejected during landing, with the rejection reason."""
        schema = struct(schemas.MESSAGE, reason=STRING)
        return Table(
            f"{self.bronze}/rejected_messages",
            schema,
            "arrived_at",
            self.format,
            clustered=True,
        )

    @property
    def corrupt_files(self) -> Table:
        """Stored documents that do not parse as a single JSON object, with their raw text."""
        return Table(
            f"{self.bronze}/corrupt_files",
            schemas.DOCUMENT,
            "folder_date",
            self.format,
            clustered=True,
        )

    @property
    def commits(self) -> Table:
        """Message log offsets committed by the batch landing job."""
        return Table(
            f"{self.bronze}/commits",
            schemas.COMMIT,
            "committed_at",
            self.format,
            clustered=True,
        )

    @property
    def silver_tweets(self) -> Table:
        """Validated, typed and flattened tweets."""
        return Table(
            f"{self.silver}/tweets",
            schemas.SILVER,
            "processing_date",
            self.format,
            oldest_first="created_at",
        )

    @property
    def silver_tweets_with_origin(self) -> Table:
        """`silver_tweets` plus stored_at and object_key, which streaming jobs use to pick the earliest duplicate."""
        return replace(
            self.silver_tweets,
            schema=struct(schemas.SILVER, stored_at=TIMESTAMP, object_key=STRING),
        )

    @property
    def rejected_records(self) -> Table:
        """Full records rejected during cleaning, with the rejection reason."""
        schema = struct(schemas.RECORD, reason=STRING, kept_object_key=STRING)
        return Table(
            f"{self.silver}/rejected_records",
            schema,
            "folder_date",
            self.format,
            clustered=True,
        )

    @property
    def gold_sources(self) -> Table:
        """Index from event hour to silver partitions, used for partition pruning during a gold refresh."""
        return self.gold_table(
            "upkeep/sources", struct(hour=TIMESTAMP, processing_date=DATE)
        )

    @property
    def due_in_gold(self) -> Table:
        """Silver rows updated or deleted since the last gold refresh."""
        return Table(
            f"{self.gold}/upkeep/due",
            schemas.CHANGE,
            "processing_date",
            self.format,
            clustered=True,
        )

    @property
    def too_old_for_gold(self) -> Table:
        """Silver rows excluded from gold because their gold period has expired, with the exclusion reason."""
        schema = struct(schemas.CHANGE, reason=STRING)
        return Table(
            f"{self.silver}/too_old_for_gold",
            schema,
            "processing_date",
            self.format,
            clustered=True,
        )

    def gold_table(
        self,
        name: str,
        schema: StructType,
        sort_desc_by: str | None = None,
        split: bool = False,
    ) -> Table:
        """Return a gold aggregate table, partitioned by the date of its first column.

        If `split` is set, each date is subpartitioned by hour or, for daily tables, by a hash of the second column.
        """
        period_col, key_col, *_ = schema.names
        return Table(
            f"{self.gold}/{name}",
            schema,
            period_col,
            self.format,
            by_hour=split and period_col == "hour",
            bucketed_by=key_col if split and period_col != "hour" else None,
            clustered=True,
            oldest_first=period_col,
            largest_first=sort_desc_by,
        )
