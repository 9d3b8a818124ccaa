"""Load configuration: column projection, keys, batching and version validity rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.keys import null_safe_comparison_key, row_hash
from tidemark.functions.metadata import ROW_HASH
from tidemark.functions.times import day_before, millisecond_before, timestamp_type

Names = str | Sequence[str]

# Internal columns kept on each source row throughout a load, regardless of the projection.
TIME = "_time"
LINE_ID = "_line"


def normalize_names(names: Names | None) -> tuple[str, ...]:
    """Convert a single name, a sequence of names or None to a tuple."""
    return (names,) if names and isinstance(names, str) else tuple(names or ())


def validate_choice(option: str, value: str, *choices: str) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{option} must be one of {', '.join(choices)}; got {value!r}")


@dataclass(frozen=True, kw_only=True)
class Projection:
    """The source columns that a load selects, and their target names.

    Attributes:
        columns: Columns to select, in order. Defaults to all source columns.
        exclude: Columns to drop. Matching is case-sensitive, and unknown names are ignored.
        rename: Mapping from source names to target names.
        expressions: SQL expressions over the source that replace values, keyed by source name.
    """

    columns: Names = ()
    exclude: Names = ()
    rename: Mapping[str, str] = field(default_factory=dict)
    expressions: Mapping[str, str] = field(default_factory=dict)

    def carried(self, source: DataFrame) -> list[str]:
        """Return the source names of the selected columns."""
        candidates = normalize_names(self.columns) or source.columns
        return [
            name for name in candidates if name not in normalize_names(self.exclude)
        ]

    def renamed(self, names: Names) -> list[str]:
        """Map source column names to their target names."""
        return [self.rename.get(name, name) for name in normalize_names(names)]

    def select_list(self, source: DataFrame) -> list[Column]:
        """Return the projection as column expressions for ``source.select``."""
        names = self.carried(source)
        exprs = [
            F.expr(self.expressions[n]) if n in self.expressions else F.col(n)
            for n in names
        ]
        return [expr.alias(name) for expr, name in zip(exprs, self.renamed(names))]


@dataclass(frozen=True, kw_only=True)
class LoadSpec:
    """Configuration for loading a batched source. Columns are specified by their source names.

    Attributes:
        time_column: The batch time column. Rows with the same value form one batch.
        keys: The natural key, compared exactly. Omit it for keyless loads.
        line_id: Identifies a source line. Rows with the same ID are duplicates. If a key has
            multiple lines in a batch, the highest ID wins; if unset, such batches are rejected.
        hash_column: The hash provided by the source system for change detection.
        tracked: Columns to compare for change detection instead of the hash.
        by_day: Whether to treat all batches of a calendar day as one batch.
        projection: The columns to select.
        surrogate_key: The name of the surrogate key column to generate, if any.
        stamp: Whether to record each row's write time in ``meta_exec_date``.
    """

    time_column: str
    keys: Names = ()
    line_id: str | None = None
    hash_column: str = ROW_HASH
    tracked: Names = ()
    by_day: bool = False
    projection: Projection = field(default_factory=Projection)
    surrogate_key: str | None = None
    stamp: bool = True

    def __post_init__(self) -> None:
        self.require("time_column")

    def require(self, option: str) -> None:
        """Raise ``ValueError`` if ``option`` is not set."""
        if not getattr(self, option):
            raise ValueError(f"this load requires {option}")

    @property
    def key_columns(self) -> list[str]:
        """The target names of the natural key columns."""
        self.require("keys")
        return self.projection.renamed(self.keys)

    @property
    def change_columns(self) -> list[str]:
        """The target names of the columns compared for change detection."""
        return self.projection.renamed(self.tracked or self.hash_column)

    @property
    def deciding_columns(self) -> list[str]:
        """The key and change columns, which are sufficient to detect changes."""
        return list(dict.fromkeys([*self.key_columns, *self.change_columns]))

    def change_marker(self, df: DataFrame) -> Column:
        """Return the value used to compare two versions of a key, or null if it is unknown."""
        if self.tracked:
            return null_safe_comparison_key(df, self.change_columns)
        return F.col(self.change_columns[0])

    def time_type(self, source: DataFrame) -> str:
        """Return the data type of this source's batch time and derived metadata timestamps."""
        return timestamp_type(source, self.time_column)

    def batch_type(self, source: DataFrame) -> str:
        """Return the data type of this source's batch identifiers."""
        return "date" if self.by_day else self.time_type(source)

    def source_batch(self, source: DataFrame) -> Column:
        """Return the batch identifier of a source row."""
        return F.col(self.time_column).cast(self.batch_type(source))

    def batch(self) -> Column:
        """Return the batch identifier of a prepared row."""
        return F.col(TIME).cast("date") if self.by_day else F.col(TIME)

    def rank(self) -> Column:
        """Return a prepared row's deduplication rank. The highest per key and batch is kept."""
        return F.struct(TIME, LINE_ID) if self.by_day else F.col(LINE_ID)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the projection and add the internal time and line ID columns."""
        batch_time = F.col(self.time_column).cast(self.time_type(source))
        line_id = (
            F.col(self.line_id) if self.line_id else row_hash(source, source.columns)
        )
        projected_columns = self.projection.select_list(source)
        return source.select(
            *projected_columns, batch_time.alias(TIME), line_id.alias(LINE_ID)
        )


@dataclass(frozen=True, kw_only=True)
class Deletes:
    """Soft-delete policy: a key missing from a full snapshot is end-dated but stays current.

    Attributes:
        dated: ``same_day`` ends the version one millisecond before the snapshot; ``day_before``
            ends it one day before.
        on_return: ``reopen`` creates a new version when a deleted key reappears; ``ignore``
            leaves the key deleted.
        guard: With ``write_time``, a snapshot deletes only versions written before it was taken,
            so a delayed catch-up cannot delete what it has just written. ``none`` always deletes.
    """

    dated: str = "same_day"
    on_return: str = "reopen"
    guard: str = "none"

    def __post_init__(self) -> None:
        validate_choice("dated", self.dated, "same_day", "day_before")
        validate_choice("on_return", self.on_return, "reopen", "ignore")
        validate_choice("guard", self.guard, "none", "write_time")
        if self.guard == "write_time" and self.on_return == "reopen":
            raise ValueError("guard 'write_time' requires on_return 'ignore'")

    def end(self, snapshot: Column) -> Column:
        """Return the end time of a version deleted by ``snapshot``."""
        return (
            day_before(snapshot)
            if self.dated == "day_before"
            else millisecond_before(snapshot)
        )


@dataclass(frozen=True, kw_only=True)
class Versioning:
    """Rules for the validity intervals of an SCD Type 2 history.

    Attributes:
        grain: ``day`` starts a version at the start of its batch date, ``instant`` at the batch
            time. At day grain, versions from the same day share a start time and a surrogate key.
        bounds: ``inclusive`` ends a version one day or one millisecond before the next version
            starts; ``half_open`` ends it exactly when the next version starts.
        deletes: The delete policy. Set it if batches are full snapshots, in which a missing key
            means a deletion.
    """

    grain: str = "day"
    bounds: str = "inclusive"
    deletes: Deletes | None = None

    def __post_init__(self) -> None:
        validate_choice("grain", self.grain, "day", "instant")
        validate_choice("bounds", self.bounds, "inclusive", "half_open")

    def start(self, batch_time: Column, dtype: str) -> Column:
        """Return the start time of a version loaded at ``batch_time``."""
        return (
            batch_time.cast("date").cast(dtype) if self.grain == "day" else batch_time
        )

    def end(self, next_start: Column) -> Column:
        """Return the end time of a version, given the start time of the next version."""
        if self.bounds == "half_open":
            return next_start
        to_inclusive_end = day_before if self.grain == "day" else millisecond_before
        return to_inclusive_end(next_start)
