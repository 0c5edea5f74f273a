"""Per-group row ranking, generated as SQL so that it can be stored as a catalog view."""

from collections.abc import Sequence
from dataclasses import dataclass

RANGE_BITS = 8


@dataclass(frozen=True)
class Rank:
    """A 1-based rank column `name` per `group`, ordered by the count `measure` descending, then `ties`, nulls last.

    A plain window sorts each group in a single task. Set `split` to distribute arbitrarily large groups across tasks.
    """

    name: str
    group: str
    measure: str
    ties: Sequence[str]
    split: bool = False

    def sql(self, source: str, columns: Sequence[str], typical: str = "true") -> str:
        """Return SQL that selects `columns` and the rank from the table `source`.

        A split rank samples its range boundaries from the rows matching the predicate `typical`. Boundaries only
        affect load balancing, never the ranks, so sampling a few partitions of a large table is enough.
        """
        select_list = ", ".join(columns)
        if not self.split:
            return self._plain_sql(source, select_list)
        null_sql = f"{self._plain_sql(source, select_list)} WHERE {self.group} IS NULL"
        return f"{self._split_sql(source, select_list, typical)} WHERE {self.group} IS NOT NULL UNION ALL {null_sql}"

    def _plain_sql(self, source: str, select_list: str) -> str:
        window = (
            f"PARTITION BY {self.group} ORDER BY {self.measure} DESC, {self._tie_order}"
        )
        return f"SELECT {select_list}, CAST(row_number() OVER ({window}) AS bigint) AS {self.name} FROM {source}"

    def _split_sql(self, source: str, select_list: str, typical: str) -> str:
        """Return SQL that ranks each group in ordered blocks of rows sharing a measure and a tie-breaker range.

        Rows are numbered within each block, then offset by the total size of the preceding blocks. An equi-join
        allows predicate pushdown, and an outer join lets Spark eliminate it when the rank column is unused.
        """
        keys = f"{self.group}, {self.measure}, tie_range"
        offset_window = (
            f"PARTITION BY {self.group} ORDER BY {self.measure} DESC, tie_range"
        )
        return f"""
            WITH ranged AS ({self._ranged_sql(source, select_list, typical)}),
                 sizes AS (SELECT {keys}, count(*) AS size FROM ranged GROUP BY {keys}),
                 blocks AS (SELECT {keys}, sum(size) OVER ({offset_window}) - size AS ahead FROM sizes)
            SELECT {select_list}, ahead + row_number() OVER (PARTITION BY {keys} ORDER BY {self._tie_order}) AS {self.name}
            FROM ranged LEFT JOIN blocks USING ({keys})
        """

    def _ranged_sql(self, source: str, select_list: str, typical: str) -> str:
        """Return SQL that adds tie_range, each row's range index, by binary search over hash-sampled boundary keys."""
        tie_key = f"struct({', '.join(f'{column} IS NULL, {column}' for column in self.ties)})"
        sample_sql = f"SELECT {tie_key} AS cut FROM {source} WHERE {typical} ORDER BY xxhash64({self.group}, cut), cut"
        boundaries_sql = f"SELECT sort_array(collect_list(cut)) FROM ({sample_sql} LIMIT {2**RANGE_BITS - 1})"
        steps = ", ".join(str(2**bit) for bit in reversed(range(RANGE_BITS)))
        search_lambda = "(passed, step) -> IF(get(cuts, passed + step - 1) <= tie_key, passed + step, passed)"
        return f"""
            SELECT {select_list}, coalesce(aggregate(array({steps}), 0, {search_lambda}), 0) AS tie_range
            FROM (SELECT *, {tie_key} AS tie_key, ({boundaries_sql}) AS cuts FROM {source})
        """

    @property
    def _tie_order(self) -> str:
        return ", ".join(f"{column} ASC NULLS LAST" for column in self.ties)
