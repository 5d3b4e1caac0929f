"""A quality classifier built from a short list of weighted, interpretable rules.

Shallow trees are trained on statistics of labelled texts. Every path from a root is a candidate
rule, a lasso logistic regression selects a sparse subset (Friedman and Popescu, "Predictive
learning via rule ensembles", 2008), and those are compiled into one Spark column expression.
Scoring a corpus therefore needs no Spark ML model, Python UDF or shuffle.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    exp,
    get,
    length,
    lit,
    size,
    xxhash64,
)

from earshot.cluster.joins import unique_column_name
from earshot.cluster.membership import bloom_filter_predicate
from earshot.cluster.storage import ScratchScope, materialize
from earshot.llm.columns import with_struct_fields, array_sum, let, record, share
from earshot.llm.text_statistics import (
    CHARACTER_CLASSES,
    ScannedText,
    class_shares,
    compute_text_metrics,
)

# Words of up to this many characters are mostly function words, which lists and spam lack.
_SHORT_WORD_LENGTH = 3


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Column) -> Column:
        """Evaluate the condition on a struct of statistics."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A rule that adds its weight to the log odds of good quality when all its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted classifier. Printing it lists its rules by descending absolute weight."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f} always", *map(str, self.rules)])

    def score(self, text: Column) -> Column:
        """Return the probability, from 0 to 1, that a text is of good quality."""

        def compute_log_odds(statistics: Column) -> Column:
            terms = [
                _rule_indicator(rule.conditions, statistics) * rule.weight
                for rule in self.rules
            ]
            return array_sum(array(lit(self.intercept), *terms), "double")

        return 1 / (1 + exp(-let(text_statistics(text), compute_log_odds)))

    def to_json(self) -> str:
        """Serialize the model to a JSON string that `from_json` can load."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model from the output of `to_json`."""
        payload = json.loads(text)
        rules = (
            Rule(
                tuple(Condition(**condition) for condition in rule["conditions"]),
                rule["weight"],
            )
            for rule in payload["rules"]
        )
        return cls(payload["intercept"], tuple(rules))


def text_statistics(text: Column) -> Column:
    """Return a struct of the statistics used as features. All are 0 for a null or empty text."""

    def compute_statistics(text: ScannedText) -> Column:
        def word_share(words: Column) -> Column:
            return share(size(words), text.n_words)

        short_words = F.filter(
            text.words, lambda word: length(word) <= _SHORT_WORD_LENGTH
        )
        consecutive_repeats = F.filter(
            text.words, lambda word, index: word == get(text.words, index - 1)
        )
        shares_by_class = zip(
            CHARACTER_CLASSES, class_shares(text.characters), strict=True
        )
        return record(
            n_words=text.n_words.cast("double"),
            mean_word_length=share(text.word_chars, text.n_words),
            words_per_line=share(text.n_words, text.n_lines),
            duplicate_line_share=share(text.duplicate_lines(), text.n_lines),
            distinct_word_share=word_share(array_distinct(text.words)),
            short_word_share=word_share(short_words),
            echoed_word_share=word_share(consecutive_repeats),
            **{f"{name}_share": value for name, value in shares_by_class},
        )

    return compute_text_metrics(text, compute_statistics)


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 24,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 1,
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    At most `max_training_rows` labelled documents are used, sampled by a hash of their ids. A
    higher `l1_penalty` selects fewer rules. Features are derived from the text only.

    Null ids, other label values and labels with no matching document are ignored. Duplicate ids
    count once, with their lowest label. With no labels, or only one class, the model has no rules
    and scores every text as the smoothed fraction of positive labels.
    """
    with ScratchScope():
        examples = materialize(
            _sample_training_examples(documents, labels, max_training_rows, seed)
        )
        n_examples, n_positive = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        prior = RuleEnsemble(math.log((n_positive + 1) / (n_examples - n_positive + 1)))
        if n_positive in (0, n_examples):
            return prior
        # The sample is bounded, so use one sorted partition for a reproducible fit on any cluster.
        examples = examples.coalesce(1).sortWithinPartitions("doc_id")
        candidates = _generate_candidate_rules(examples, n_trees, max_depth, seed)
        return _fit_lasso(examples, candidates, l1_penalty) if candidates else prior


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Add `score` and `predicted`, replacing columns of the same names.

    `predicted` is 1 for a score at or above the threshold, otherwise 0. Texts are never truncated,
    a null text is treated as empty, and identical texts get the same score.
    """
    fields = let(
        model.score(col("text")),
        lambda score: record(score=score, predicted=(score >= threshold).cast("int")),
    )
    return with_struct_fields(documents, fields)


def filter_by_quality_score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Return the documents scoring at or above the threshold, with the input columns unchanged."""
    score_col = unique_column_name("score", documents)
    scored = with_struct_fields(
        documents, record(**{score_col: model.score(col("text"))})
    )
    return scored.where(col(score_col) >= threshold).drop(score_col)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    grouped_labels = labels.where(col("label").isin(0, 1)).groupBy("doc_id")
    matched_labels = grouped_labels.agg(
        F.min("label").cast("double").alias("label")
    ).join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(max_rows)
    )
    texts = documents.select("doc_id", "text").where(
        bloom_filter_predicate(documents, sampled_labels.select("doc_id"))
    )
    featurized = with_struct_fields(
        texts, record(statistics=text_statistics(col("text")))
    )
    deduplicated = featurized.groupBy("doc_id").agg(
        F.min("statistics").alias("statistics")
    )
    return deduplicated.join(sampled_labels, "doc_id")


def _generate_candidate_rules(
    examples: DataFrame, n_trees: int, max_depth: int, seed: int
) -> list[tuple[Condition, ...]]:
    feature_names = examples.schema["statistics"].dataType.names
    features = array_to_vector(
        array(*(col("statistics")[name] for name in feature_names))
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=256,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    forest = classifier.fit(examples.select("label", features.alias("features")))
    roots = (tree._call_java("rootNode") for tree in forest.trees)
    return sorted(
        {path for root in roots for path in _descendant_paths(root, (), feature_names)}
    )


def _descendant_paths(
    node, path: tuple[Condition, ...], feature_names: Sequence[str]
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions on the path to each descendant of a Spark ML tree node."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    statistic = feature_names[split.featureIndex()]
    threshold = split.threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        # A deeper split on the same statistic and direction is tighter, so drop the earlier one.
        inherited = (
            condition
            for condition in path
            if (condition.statistic, condition.above) != (statistic, above)
        )
        child_path = tuple(sorted([*inherited, Condition(statistic, above, threshold)]))
        yield child_path
        yield from _descendant_paths(child, child_path, feature_names)


def _fit_lasso(
    examples: DataFrame, candidates: list[tuple[Condition, ...]], l1_penalty: float
) -> RuleEnsemble:
    indicators = let(
        col("statistics"),
        lambda s: array(*(_rule_indicator(path, s) for path in candidates)),
    )
    # Without standardization, rules with low support are penalized more than broad ones.
    regression = LogisticRegression(
        elasticNetParam=1.0,
        regParam=l1_penalty,
        standardization=False,
        maxIter=50,
        tol=1e-5,
    )
    model = regression.fit(
        examples.select("label", array_to_vector(indicators).alias("features"))
    )
    weighted_paths = zip(candidates, model.coefficients.toArray().tolist(), strict=True)
    rules = [Rule(path, weight) for path, weight in weighted_paths if weight]
    return RuleEnsemble(
        model.intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _rule_indicator(conditions: Sequence[Condition], statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in conditions)).cast(
        "double"
    )
