"""Run a user-supplied Python model over a text column in Arrow batches.

A model is passed as a loader: a zero-argument function that returns the model. The loader runs
once per task, so weights and clients are never pickled or initialized per row.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnotnull, lit, pandas_udf, to_json, when

from earshot.cluster.storage import create_scratch_folder
from earshot.operators.labels import CALLER_WORDS

# Maps a batch of non-null texts to one (label, score) pair each.
Scorer = Callable[[Sequence[str]], Sequence[tuple[str | None, float | None]]]
# Maps a batch of non-null prompts to one summary each.
Summarizer = Callable[[Sequence[str]], Sequence[str]]

SUMMARY_INSTRUCTION = (
    "Summarize these support calls in two or three sentences. "
    "Give the numbers and use only the facts in the JSON below."
)


def score_with_model(
    rows: DataFrame,
    load_scorer: Callable[[], Scorer],
    column: str = "transcript",
    score_type: str = "double",
) -> DataFrame:
    """Add `model_label` and `model_score`. Null text yields nulls and is not sent to the model."""

    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = load_scorer()
        for texts in batches:
            non_null = texts.dropna()
            results = list(scorer(non_null.tolist())) if len(non_null) else []
            results_pdf = pd.DataFrame(
                results, non_null.index, ["label", "score"], dtype=object
            )
            yield results_pdf.reindex(texts.index)

    # Marked nondeterministic so that a downstream filter cannot make Spark call the model twice.
    score_udf = pandas_udf(
        score_batches, f"label string, score {score_type}"
    ).asNondeterministic()
    return rows.withColumn("_result", score_udf(column)).selectExpr(
        "* EXCEPT (_result)",
        "_result.label AS model_label",
        "_result.score AS model_score",
    )


@dataclass(frozen=True)
class ScorerLabeller:
    """A labeller for the enriched table that writes a user-supplied scorer's label to `output`.

    Change the `signature` whenever the model changes, so that stored calls are relabelled.
    """

    load_scorer: Callable[[], Scorer]
    output: str
    signature: str

    def __call__(self, rows: DataFrame) -> DataFrame:
        # `CALLER_WORDS` is null for calls that need no label, so skip scoring them.
        model_input = rows.withColumn(
            "_due", when(isnotnull(CALLER_WORDS), col("transcript"))
        )
        scored = score_with_model(model_input, self.load_scorer, "_due")
        return scored.select(*rows.columns, col("model_label").alias(self.output))


def summarize_with_model(
    briefs: DataFrame,
    load_summarizer: Callable[[], Summarizer],
    instruction: str = SUMMARY_INSTRUCTION,
) -> DataFrame:
    """Replace each `brief` with the model's `summary`. The prompt's last line is the brief as JSON."""

    def summarize_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        summarizer = load_summarizer()
        for prompts in batches:
            yield pd.Series(summarizer(prompts.tolist()), dtype=object)

    summarize_udf = pandas_udf(summarize_batches, "string").asNondeterministic()
    prompt = concat(lit(instruction + "\n"), to_json("brief"))
    return briefs.withColumn("summary", summarize_udf(prompt)).drop("brief")


def make_lexicon_scorer_loader(lexicon: DataFrame) -> Callable[[], Scorer]:
    """Return a loader for an example model that sums the lexicon strengths of a text's words.

    Like real model weights, the strengths are stored in a shared file that each task reads.
    """
    weights_dir = create_scratch_folder(lexicon.sparkSession, "model") / "strengths"
    lexicon.where("strength <> 0").select("word", "strength").write.parquet(
        weights_dir.path
    )
    weights_uri = weights_dir.arrow_uri()

    def load_scorer() -> Scorer:
        strengths = dict(
            zip(*pq.read_table(weights_uri).to_pydict().values(), strict=True)
        )
        tokenize = re.compile(r"[\w']+").findall

        def score_text(text: str) -> tuple[str | None, int | None]:
            words = tokenize(text.replace("_", " ").replace("’", "'"))
            if not words:
                return None, None
            total = sum(map(strengths.get, map(str.lower, words), repeat(0)))
            return (
                "positive" if total > 0 else "negative" if total < 0 else "neutral"
            ), total

        return lambda texts: [score_text(text) for text in texts]

    return load_scorer
