"""Parse a natural-language question into metrics, dimensions and filters by keyword matching.

Complaints are negative calls, "recent" and "this month" are relative to the latest call, and a
question without a period covers all the data. Ambiguous questions and those with unrecognized
words are rejected, because guessing could answer a different question.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from earshot.semantic.keywords import Keyword, extract_keywords
from earshot.semantic.model import (
    CALL_METRICS,
    CUSTOMER_METRICS,
    METRICS,
    TIME_DIMENSIONS,
    VocabularyError,
    resolve_term,
)
from earshot.semantic.requests import Filters, mentions
from earshot.semantic.spoken_periods import Period
from earshot.semantic.view import SemanticView

_CUSTOMER_KEYWORD = Keyword("dimension", "customer_name")
_UNKNOWN_COUNT_KEYWORD = Keyword("unknown", "how many")
_METRIC_BY_DIMENSION = {
    "overall_sentiment": "avg_sentiment",
    "customer_name": "total_customers",
}
_SENTIMENT_BY_METRIC = {
    "negative_call_count": "negative",
    "positive_call_count": "positive",
}
_LOWER_IS_BETTER_METRICS = {
    "negative_call_count",
    "total_negative_calls",
    "complaint_percent",
}
# These metrics cover a customer's entire history, so they cannot be computed for a period.
_LIFETIME_METRICS = set(CUSTOMER_METRICS) - {"total_customers"}


@dataclass(frozen=True)
class ParsedQuestion:
    """A query parsed from a question. `order` is "ascending", "descending", or None if unranked."""

    metrics: Sequence[str] = CALL_METRICS
    by: Sequence[str] = ()
    values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    period: Period | None = None
    mention: str | None = None
    order: str | None = None
    limit: int | None = None
    summarize: bool = False

    @property
    def reads_text(self) -> bool:
        """Whether the query needs the transcript text rather than just the labels."""
        return self.summarize or self.mention is not None or "transcript" in self.by

    def filters(self, as_of: date | None) -> Filters:
        """Build semantic view filters from the dimension values, period and mention."""
        filters: dict[str, object] = dict(self.values)
        if self.period:
            filters["call_date"] = lambda date_col: self.period.contains(
                date_col, as_of
            )
        if self.mention:
            filters["transcript"] = mentions(self.mention)
        return filters

    def ranking(self, result_df: DataFrame) -> list[Column | str]:
        """Return the sort keys for a ranked result: the first metric, then the grouping columns."""
        direction = asc_nulls_last if self.order == "ascending" else desc_nulls_last
        return [
            direction(result_df.columns[len(self.by)]),
            *result_df.columns[: len(self.by)],
        ]


def interpret(question: str, categories: Sequence[str]) -> ParsedQuestion:
    """Parse a question, raising `VocabularyError` if it is unsupported or ambiguous."""
    tokens = _drop_redundant_keywords(list(extract_keywords(question, categories)))
    keywords = list(
        _resolve_count_metrics(token for token in tokens if token.role != "filler")
    )
    terms_by_role = defaultdict(list)
    for role, meaning in dict.fromkeys(keywords):
        terms_by_role[role].append(meaning)
    if unknown := terms_by_role["unknown"] or (
        not terms_by_role["order"] and terms_by_role["number"]
    ):
        raise VocabularyError(f"Cannot take {unknown} into account.")
    if not any(
        terms_by_role[role]
        for role in ("metric", "calls", "dimension", "value", "summary")
    ):
        raise VocabularyError("No metric, dimension or value is named.")

    def get_one_or_none(role: str):
        if len(terms_by_role[role]) > 1:
            raise VocabularyError(f"Expected one {role}, not {terms_by_role[role]}.")
        return next(iter(terms_by_role[role]), None)

    group_by = terms_by_role["dimension"]
    order = get_one_or_none("order")
    period = get_one_or_none("period")
    metrics, sentiments = _split_metrics_and_sentiments(keywords)
    if not metrics:
        metrics, group_by = _infer_metrics(keywords, group_by, ranked=bool(order))
    if order:
        metrics, group_by, order = _resolve_ranking(
            terms_by_role, metrics, group_by, order
        )
    if _LIFETIME_METRICS & set(metrics) and (
        period or set(group_by) & set(TIME_DIMENSIONS)
    ):
        raise VocabularyError(
            "Averages per customer cover all time; ask for the total instead."
        )
    if "total_spend" in metrics and {"product_name", "call_category"} & set(group_by):
        raise VocabularyError(
            "Spend is known by customer, not by the product or category bought."
        )

    filter_values = defaultdict(list)
    for dimension, value in [
        *terms_by_role["value"],
        *(("overall_sentiment", label) for label in sentiments),
    ]:
        filter_values[dimension].append(value)
    return ParsedQuestion(
        metrics=metrics or CALL_METRICS,
        by=(
            list(dict.fromkeys(["customer_id", *group_by]))
            if "customer_name" in group_by
            else group_by
        ),
        values=dict(filter_values),
        period=period,
        mention=get_one_or_none("mention"),
        order=order,
        limit=get_one_or_none("number"),
        summarize=bool(terms_by_role["summary"]),
    )


def execute_question(
    parsed: ParsedQuestion, view: SemanticView, as_of: date | None
) -> DataFrame:
    """Run a parsed question against the view. Ranked results are sorted by the first metric."""
    result_df = view.query(parsed.metrics, parsed.by, parsed.filters(as_of))
    if parsed.order is None:
        return result_df
    sort_metric = result_df.columns[len(parsed.by)]
    if (
        parsed.order == "descending"
        and resolve_term(sort_metric, METRICS).kind == "count"
    ):
        result_df = result_df.where(col(sort_metric) > 0)
    ranked_df = result_df.dropna(subset=result_df.columns[:1]).orderBy(
        *parsed.ranking(result_df)
    )
    return ranked_df if parsed.limit is None else ranked_df.limit(parsed.limit)


def _drop_redundant_keywords(keywords: Sequence[Keyword]) -> Iterator[Keyword]:
    """Drop keywords that only connect or qualify filter values, as in "gold or silver tier"."""

    def get_value_dimension(index: int) -> str | None:
        is_value = 0 <= index < len(keywords) and keywords[index].role == "value"
        return keywords[index].meaning[0] if is_value else None

    for index, keyword in enumerate(keywords):
        prev_dimension = get_value_dimension(index - 1)
        if (
            keyword.role in ("or", "and")
            and prev_dimension
            and prev_dimension == get_value_dimension(index + 1)
        ):
            continue
        if keyword.role == "or":
            yield Keyword("unknown", "or")
        elif prev_dimension and keyword == _CUSTOMER_KEYWORD:
            # "Gold customers" filters calls; it implies grouping by customer only in a ranking.
            yield Keyword("whose", True)
        elif (
            prev_dimension
            and keyword.meaning in _SENTIMENT_BY_METRIC
            and ("share", True) in keywords
        ):
            # Reject "what share are billing complaints": the value must not filter the denominator.
            yield Keyword("unknown", "share")
        elif keyword != ("dimension", prev_dimension) and not _is_sentiment_phrase(
            keywords[index - 1 : index + 1]
        ):
            yield keyword


def _is_sentiment_phrase(pair: Sequence[Keyword]) -> bool:
    """Check whether two keywords form a single phrase such as "negative sentiment"."""
    return (
        len(pair) == 2
        and pair[0].meaning in _SENTIMENT_BY_METRIC
        and pair[1].meaning == "overall_sentiment"
    )


def _resolve_count_metrics(keywords: Iterable[Keyword]) -> Iterator[Keyword]:
    """Convert the keyword after "how many", and any joined to it by "and", into metrics."""
    count_pending = count_resolved = False
    for keyword in keywords:
        if keyword.role == "count":
            count_pending = True
        elif not count_pending or keyword.role == "value":
            count_pending = count_pending or (count_resolved and keyword.role == "and")
            count_resolved = False
            yield keyword
        else:
            count_pending, count_resolved = False, True
            if keyword == _CUSTOMER_KEYWORD or keyword.role == "whose":
                yield Keyword("metric", "total_customers")
            elif keyword.role == "calls":
                yield Keyword("metric", "total_calls")
            else:
                yield (
                    keyword
                    if keyword.role in ("metric", "share", "unknown")
                    else _UNKNOWN_COUNT_KEYWORD
                )
    if count_pending:
        yield _UNKNOWN_COUNT_KEYWORD


def _infer_metrics(
    keywords: Sequence[Keyword], group_by: list[str], ranked: bool
) -> tuple[list[str], list[str]]:
    """Infer a metric from a dimension when none is specified, as in "sentiment by region"."""
    nouns = [meaning for role, meaning in keywords if role in ("calls", "dimension")]
    if ranked:
        metric_dimension = "overall_sentiment" if len(nouns) == len(group_by) else None
    else:
        metric_dimension = nouns[0] if len(group_by) > 1 else None
    if metric_dimension not in group_by or metric_dimension not in _METRIC_BY_DIMENSION:
        return [], group_by
    return [_METRIC_BY_DIMENSION[metric_dimension]], [
        name for name in group_by if name != metric_dimension
    ]


def _split_metrics_and_sentiments(
    keywords: Sequence[Keyword],
) -> tuple[list[str], list[str]]:
    """Return the requested metrics and the sentiments that act as filters rather than counts.

    "Calls and complaints" requests two metrics. Within a single clause, as in "how many customers
    complained", the sentiment filters the calls.
    """
    metrics, sentiments = [], []
    role_sequence = " ".join(
        role for role, _ in keywords if role in ("metric", "value", "and")
    )
    if re.search(
        "value.*metric.*and.*metric|metric.*(value.*and|and.*value).*metric",
        role_sequence,
    ):
        raise VocabularyError("Cannot tell which of the metrics a value applies to.")
    for _, group in groupby(keywords, key=lambda keyword: keyword.role == "and"):
        clause = list(group)
        roles = {keyword.role for keyword in clause}
        clause_metrics = list(
            dict.fromkeys(meaning for role, meaning in clause if role == "metric")
        )
        sentiment_metrics = [
            name for name in clause_metrics if name in _SENTIMENT_BY_METRIC
        ]
        other_metrics = [
            name
            for name in clause_metrics
            if name not in (*sentiment_metrics, "total_calls")
        ]
        if "share" in roles:
            if (
                sentiment_metrics != ["negative_call_count"]
                or other_metrics
                or not _is_share_of_calls(clause)
            ):
                raise VocabularyError(
                    "The only share on offer is that of complaints among calls."
                )
            metrics.append("complaint_percent")
        elif sentiment_metrics and (other_metrics or "summary" in roles):
            metrics += other_metrics
            sentiments += map(_SENTIMENT_BY_METRIC.get, sentiment_metrics)
        elif "metric" in role_sequence and not clause_metrics and "calls" in roles:
            metrics.append("total_calls")
        else:
            metrics += sentiment_metrics or clause_metrics
    if sentiments and len(metrics) > 1:
        raise VocabularyError(f"Cannot tell which of {metrics} the mood applies to.")
    return list(dict.fromkeys(metrics)), sentiments


def _is_share_of_calls(clause: Sequence[Keyword]) -> bool:
    """Check whether the denominator is calls ("share of calls", not "share of complaints")."""
    roles = [keyword.role for keyword in clause if keyword.role != "value"]
    return roles[roles.index("share") + 1 :][:1] == ["calls"]


def _resolve_ranking(
    terms_by_role: Mapping[str, list],
    metrics: list[str],
    group_by: list[str],
    order: str,
) -> tuple[list[str], list[str], str]:
    """Infer a ranking's missing metric and dimension, and map best/worst to a sort direction."""
    is_best_or_worst = order in ("worst", "best")
    if not metrics and (is_best_or_worst or terms_by_role["calls"]):
        metrics = ["avg_sentiment" if is_best_or_worst else "total_calls"]
    if not group_by and (terms_by_role["whose"] or metrics == ["negative_call_count"]):
        group_by = ["customer_name" if terms_by_role["whose"] else "call_category"]
    if not metrics or len(group_by) != 1 or terms_by_role["summary"]:
        raise VocabularyError("A ranking needs a metric and exactly one thing to rank.")
    if is_best_or_worst:
        is_descending = (order == "worst") == (metrics[0] in _LOWER_IS_BETTER_METRICS)
        order = "descending" if is_descending else "ascending"
    return metrics, group_by, order
