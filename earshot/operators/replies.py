"""Extract labels from the logged JSON replies of an external text model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from earshot.cluster.evaluation import compute_once
from earshot.cluster.joins import skew_aware_join

# For each task: the JSON path of the label in the reply, and the call column it populates.
LABEL_PATHS = {"sentiment": "categories[0].sentiment", "classify": "labels[0]"}
TASK_COLUMNS = {"sentiment": "overall_sentiment", "classify": "call_category"}
SOURCE_COLUMNS = {"sentiment": "sentiment_source", "classify": "category_source"}

_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace each reply's `body` with a `status` and a `label`. Duplicate rows are kept.

    The status is 'invalid' unless the entire body is JSON, 'empty' if it has no label, else 'ok'.
    """
    # Spark's JSON parsers ignore trailing content after the first value. To detect it, wrap the
    # body in an array followed by a sentinel: the body is valid only if the sentinel is parsed.
    sentinel = "string(xxhash64(body))"
    wrapped_body = f"concat('[', body, ',', {sentinel}, ']')"
    parsed = compute_once(replies, _json=f"try_parse_json({wrapped_body})")

    def build_task_case(template: str) -> str:
        cases = (
            f"WHEN '{task}' THEN {template.format(LABEL_PATHS[task])}"
            for task in LABEL_PATHS
        )
        return f"CASE task {' '.join(cases)} END"

    # The variant parser also rejects objects with duplicate keys, which are valid JSON. Fall back
    # to string-based parsing for the few bodies it rejects.
    parsed_sentinel = f"""if(_json IS NULL,
        get(from_json({wrapped_body}, 'array<string>', {_STRICT_JSON}), 1),
        try_variant_get(_json, '$[1]', 'string'))"""
    label_expr = f"""if(_json IS NULL,
        nullif({build_task_case("get_json_object(body, '$.{}')")}, 'null'),
        {build_task_case("try_variant_get(_json, '$[0].{}', 'string')")})"""
    extracted = compute_once(
        parsed, _whole=f"{parsed_sentinel} <=> {sentinel}", _value=label_expr
    )
    return extracted.selectExpr(
        "* EXCEPT (body, _json, _whole, _value)",
        "CASE WHEN NOT _whole THEN 'invalid' WHEN _value IS NULL THEN 'empty' ELSE 'ok' END status",
        "if(_whole, _value, NULL) AS label",
    )


def deduplicate_replies(replies: DataFrame) -> DataFrame:
    """Return one parsed row per reply. Parsing first keeps the bodies out of the shuffle."""
    return parse_replies(replies).drop("replied_at").distinct()


def get_latest_labels(replies: DataFrame) -> DataFrame:
    """Return one row per call, with a column per task holding the latest valid reply's label."""
    reply = struct("replied_at", "reply_id", "label")
    latest = (
        F.max(when(col("task") == t, reply))["label"].alias(t) for t in LABEL_PATHS
    )
    return parse_replies(replies).where("status = 'ok'").groupBy("call_id").agg(*latest)


def prefer_model_labels(
    labelled: DataFrame, replies: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Override rule-based labels with model labels where available, and record each source."""
    joined = skew_aware_join(
        labelled, get_latest_labels(replies), "call_id", keys_like=keys_like
    )
    columns = {}
    for task, column in TASK_COLUMNS.items():
        columns[column] = coalesce(task, column)
        columns[SOURCE_COLUMNS[task]] = when(col(task).isNull(), "rule").otherwise(
            "model"
        )
    return joined.withColumns(columns).drop(*TASK_COLUMNS)
