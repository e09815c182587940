"""Time range scans by key prefix over the salted, time-ordered event store."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldscan.functions.columns import sql_text
from foldscan.functions.keys import TIME_DIGITS
from foldscan.sources.files import require_columns

# Writers distribute rows by using one of these salts as the first key segment, so every scan must cover them all.
SALTS = tuple("0123456789")

# Up to this many ranges are checked linearly, which is as fast as a binary search and generates less code.
_UNGUARDED_RANGES = 4


@dataclass(frozen=True)
class KeyScan:
    """A lexicographic row key scan from ``salt-prefix-start`` (inclusive) to ``salt-prefix-end`` (exclusive)."""

    start: str
    end: str
    prefixes: tuple[str, ...]
    salts: tuple[str, ...] = SALTS

    def __post_init__(self):
        for bound in (self.start, self.end):
            if not re.fullmatch(f"[0-9]{{1,{TIME_DIGITS}}}", bound):
                raise ValueError(f"times must be epoch milliseconds, not {bound!r}")
        if len(self.start) != len(self.end):
            raise ValueError(
                "start and end must have equally many digits, because keys are ordered as text"
            )
        if self.start > self.end:
            raise ValueError("start must not lie after end")
        if not self.prefixes or not self.salts:
            raise ValueError("a scan needs at least one prefix and one salt")

    @classmethod
    def of(
        cls,
        start: int | str,
        end: int | str,
        prefixes: str | Iterable[str] | None,
        salts: Iterable[int | str] = SALTS,
    ) -> "KeyScan":
        """Build a scan from raw arguments, trimming and deduplicating the prefixes."""
        raw_prefixes = (
            prefixes.split(",") if isinstance(prefixes, str) else prefixes or ()
        )
        unique_prefixes = dict.fromkeys(filter(None, map(str.strip, raw_prefixes)))
        return cls(str(start), str(end), tuple(unique_prefixes), tuple(map(str, salts)))

    def ranges(self) -> list[tuple[str, str]]:
        """Return the half-open key ranges, one per salt and prefix."""
        return [
            (f"{salt}-{prefix}-{self.start}", f"{salt}-{prefix}-{self.end}")
            for salt in self.salts
            for prefix in self.prefixes
        ]

    def select(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the key ranges. Plain comparisons let predicate pushdown skip files and row groups."""
        require_columns(df, {"rowkey": ("string", "binary")}, "the event store")
        return df.filter(_key_range_predicate(sorted(self.ranges())))


def _key_range_predicate(ranges: list[tuple[str, str]]) -> str:
    """Build a SQL predicate that checks whether ``rowkey`` falls in any of the sorted ranges.

    The predicate is structured as a binary search, so each row needs few comparisons even with many ranges.
    """
    if len(ranges) == 1:
        ((low, high),) = ranges
        return f"rowkey >= {sql_text(low)} AND rowkey < {sql_text(high)}"
    lower_ranges = ranges[: len(ranges) // 2]
    upper_ranges = ranges[len(ranges) // 2 :]
    lower_predicate = _key_range_predicate(lower_ranges)
    upper_predicate = _key_range_predicate(upper_ranges)
    if len(lower_ranges) > _UNGUARDED_RANGES:
        lower_predicate = f"rowkey < {sql_text(max(high for _, high in lower_ranges))} AND ({lower_predicate})"
        upper_predicate = (
            f"rowkey >= {sql_text(upper_ranges[0][0])} AND ({upper_predicate})"
        )
    return f"({lower_predicate}) OR ({upper_predicate})"
