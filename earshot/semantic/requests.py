"""Query requests for the semantic view, with names resolved to metrics and dimensions."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, lower

from earshot.semantic.model import (
    DIMENSIONS,
    METRICS,
    TABLES,
    Dimension,
    Metric,
    VocabularyError,
    resolve_term,
)

# Maps a dimension name to a value, a list of values, or a predicate function on its column.
Filters = Mapping[str, object]


def mentions(phrase: str) -> Callable[[Column], Column]:
    """Build a case-insensitive substring filter for `phrase`."""
    return lambda column: lower(column).contains(phrase.lower())


def between(first: object = None, last: object = None) -> Callable[[Column], Column]:
    """Build an inclusive range filter from `first` to `last`. Either bound may be omitted."""

    def predicate(column: Column) -> Column:
        meets_lower_bound = (
            column.isNotNull() if first is None else column >= lit(first)
        )
        return (
            meets_lower_bound
            if last is None
            else meets_lower_bound & (column <= lit(last))
        )

    return predicate


@dataclass(frozen=True)
class Request:
    """A query defined by metrics, named grouping sets and dimension filters."""

    metrics: Sequence[Metric]
    groupings: Mapping[str, Sequence[Dimension]] = field(default_factory=dict)
    filters: Sequence[tuple[Dimension, object]] = ()

    @classmethod
    def by_name(
        cls,
        metrics: Sequence[str],
        groupings: Mapping[str, Sequence[str]] | None = None,
        where: Filters | None = None,
        table: str | None = None,
    ) -> "Request":
        """Resolve names and synonyms, raising `VocabularyError` for unknown or ambiguous ones.

        Synonyms shared across tables are disambiguated by `table`, or else by the metrics' table.
        """
        resolved_metrics = _deduplicate(resolve_term(name, METRICS) for name in metrics)
        if not resolved_metrics:
            raise VocabularyError("Ask for at least one metric.")
        candidate_tables = (
            {resolve_term(table, TABLES).name}
            if table
            else {metric.table for metric in resolved_metrics}
        )
        preferred_table = candidate_tables.pop() if len(candidate_tables) == 1 else None
        return cls(
            resolved_metrics,
            {
                label: _deduplicate(
                    resolve_term(name, DIMENSIONS, preferred_table) for name in names
                )
                for label, names in (groupings or {}).items()
            },
            [
                (resolve_term(name, DIMENSIONS, preferred_table), filter_spec)
                for name, filter_spec in (where or {}).items()
            ],
        )

    @property
    def dimensions(self) -> list[Dimension]:
        """The distinct dimensions across all groupings, in order of first use."""
        return _deduplicate(
            dimension for grouping in self.groupings.values() for dimension in grouping
        )

    @property
    def touched(self) -> list[Dimension]:
        """The dimensions referenced by any grouping or filter."""
        return _deduplicate(
            [*self.dimensions, *(dimension for dimension, _ in self.filters)]
        )

    @property
    def tables(self) -> set[str]:
        """The tables that the request reads."""
        return {term.table for term in (*self.metrics, *self.touched)}

    def touches(self, *names: str) -> bool:
        """Check whether a grouping or filter references any of the named dimensions."""
        return any(dimension.name in names for dimension in self.touched)

    def condition(self, table: str, names: Collection[str] | None = None) -> Column:
        """Combine a table's filters with AND, optionally limited to the dimensions in `names`."""
        predicate = lit(True)
        for dimension, filter_spec in self.filters:
            if dimension.table == table and (names is None or dimension.name in names):
                predicate &= _build_predicate(col(dimension.name), filter_spec)
        return predicate


def _build_predicate(column: Column, filter_spec: object) -> Column:
    if callable(filter_spec):
        return filter_spec(column)
    values = (
        list(filter_spec)
        if isinstance(filter_spec, list | tuple | set)
        else [filter_spec]
    )
    in_values = column.isin([value for value in values if value is not None])
    return in_values | column.isNull() if None in values else in_values


def _deduplicate(items) -> list:
    return list(dict.fromkeys(items))
