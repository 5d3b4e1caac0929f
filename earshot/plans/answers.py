"""Jobs that answer natural-language questions.

`as_of` is the reference date for "this month" and "recent"; it defaults to the latest call date.
`interpret` maps a question and the category names to a `ParsedQuestion`. The default interpreter
only matches keywords; it can be replaced with a language model.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from earshot.cluster.joins import union_all
from earshot.cluster.ordering import rank_small_table, rank_within_groups
from earshot.cluster.storage import materialize
from earshot.plans.tables import Data, Tables
from earshot.schemas import CALL_COLUMNS, TOTAL_TYPE
from earshot.semantic import questions, reports
from earshot.semantic.model import CALLS, VocabularyError
from earshot.semantic.requests import Request
from earshot.semantic.view import SemanticView, with_dimensions

Interpreter = Callable[[str, Sequence[str]], questions.ParsedQuestion]

_ANSWER_SCHEMA = "question_id bigint, rank bigint, subject string, metric string, value decimal(20, 2)"
_MAX_CONCURRENT_QUESTIONS = 6


def answer_free_text_question(
    spark: SparkSession,
    data: Data,
    question: str = "What are the most common complaints this month?",
    as_of: date | None = None,
    interpret: Interpreter = questions.interpret,
) -> DataFrame:
    """Answer a natural-language question using the semantic layer's metrics and dimensions."""
    tables = Tables.of(spark, data)
    parsed = interpret(question, tables.category_names)
    if parsed.period and as_of is None:
        as_of = tables.latest_call_day()
    if not parsed.summarize:
        return questions.execute_question(parsed, tables.view(), as_of)

    request = Request.by_name(
        ["total_calls"], {"all": parsed.by}, parsed.filters(as_of)
    )
    if request.tables != {CALLS}:
        raise VocabularyError("A summary can filter and group by call dimensions only.")
    needs_product = request.touches("product_name")
    calls = tables.enriched(
        request.condition(CALLS, CALL_COLUMNS), product=needs_product
    )
    filtered_calls = with_dimensions(calls, CALLS).where(request.condition(CALLS))
    return reports.summary(
        filtered_calls, tables.content, [dim.name for dim in request.dimensions]
    )


def answer_staff_questions(
    spark: SparkSession,
    data: Data,
    as_of: date | None = None,
    interpret: Interpreter = questions.interpret,
) -> DataFrame:
    """Answer each row of the `questions` table with metric values or a refusal reason.

    An answer has one row per `subject` (a group, or null if ungrouped) and `metric`, with its
    `value` and, for rankings, its `rank`. An unsupported question has one row with the `refusal`.
    The calls are labelled once, but each question runs as a separate query.
    """
    tables = Tables.of(spark, data)
    as_of, categories = as_of or tables.latest_call_day(), tables.category_names
    parsed_by_id, refusals = {}, []
    for question_id, question in tables["questions"].toLocalIterator():
        try:
            parsed_by_id[question_id] = _to_metric_query(
                interpret(question or "", categories)
            )
        except VocabularyError as error:
            refusals.append((question_id, str(error)))
    view = tables.shared_view(
        any(parsed.reads_text for parsed in parsed_by_id.values())
    )

    def answer_question(question_id: int) -> DataFrame:
        metrics_df = _compute_answer_metrics(parsed_by_id[question_id], view, as_of)
        return materialize(metrics_df.withColumn("question_id", lit(question_id)))

    with ThreadPoolExecutor(_MAX_CONCURRENT_QUESTIONS) as pool:
        answers = list(pool.map(answer_question, parsed_by_id))
    refusals_df = spark.createDataFrame(refusals, "question_id bigint, refusal string")
    results = union_all(
        [spark.createDataFrame([], _ANSWER_SCHEMA), *answers, refusals_df]
    )
    return tables["questions"].join(results, "question_id", "left")


def _to_metric_query(parsed: questions.ParsedQuestion) -> questions.ParsedQuestion:
    if parsed.summarize:
        raise VocabularyError("A summary is text, not figures; ask for it on its own.")
    return parsed


def _compute_answer_metrics(
    parsed: questions.ParsedQuestion, view: SemanticView, as_of: date | None
) -> DataFrame:
    result = questions.execute_question(parsed, view, as_of)
    dimensions = result.columns[: len(parsed.by)]
    metrics = result.columns[len(parsed.by) :]
    if parsed.order is None:
        ranked = result.withColumn("rank", lit(None))
    elif parsed.limit is None and "customer_id" in dimensions:
        single_group = result.withColumn("all", lit(0))
        ranked = rank_within_groups(single_group, "all", parsed.ranking(result), "rank")
    else:
        ranked = rank_small_table(result, parsed.ranking(result))
    labels = (coalesce(col(name).cast("string"), lit("unknown")) for name in dimensions)
    subject = when(lit(bool(dimensions)), concat_ws(", ", *labels)).alias("subject")
    values = [col(name).cast(TOTAL_TYPE) for name in metrics]
    metrics_df = ranked.select(col("rank").cast("long"), subject, *values)
    return metrics_df.unpivot(["rank", "subject"], metrics, "metric", "value")
