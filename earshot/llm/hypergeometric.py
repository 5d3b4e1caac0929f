"""Seeded sampling without replacement, implemented as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    flatten,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    xxhash64,
)

from earshot.llm.columns import array_sum, let, record

# By Hoeffding's inequality, outcomes more than _TAIL_CUTOFF * sqrt(smallest marginal total) from
# the mean have a combined probability below 1e-21.
_TAIL_CUTOFF = 5
_CATEGORIES_PER_CHUNK = 512


def hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement.

    Iterates over the outcomes in order, deriving each probability from the previous one, and
    selects the outcome that maximizes log probability plus Gumbel noise (the Gumbel-max trick).
    """
    failures = population - successes
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    max_deviation = _TAIL_CUTOFF * sqrt(
        least(successes, failures, draws, population - draws)
    )
    lower = greatest(floor(mean - max_deviation), draws - failures, lit(0))
    upper = least(ceil(mean + max_deviation), draws, successes)

    def score_outcome(acc: Column, outcome: Column) -> Column:
        gumbel_score = acc["log_weight"] - log(-log(_uniform(seed, outcome)))
        pmf_ratio = (successes - outcome) / (outcome + 1)
        pmf_ratio *= (draws - outcome) / (failures - draws + outcome + 1)
        return record(
            log_weight=acc["log_weight"] + log(pmf_ratio),
            best=greatest(acc["best"], record(noisy=gumbel_score, outcome=outcome)),
        )

    initial_best = lit(None).cast("struct<noisy: double, outcome: long>")
    initial = record(log_weight=lit(0.0), best=initial_best)
    return aggregate(sequence(lower, upper), initial, score_outcome)["best"]["outcome"]


def multivariate_hypergeometric(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample how many of `draws` items fall in each category, given an array of category `counts`.

    Draws are allocated first across chunks of categories, then within each chunk. This has the
    same distribution as a single pass, but keeps the arrays copied for each category small.
    """

    def split_into_chunks(sizes: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(sizes), lit(1)), lit(_CATEGORIES_PER_CHUNK)
        )
        return transform(
            starts, lambda start: F.slice(sizes, start, _CATEGORIES_PER_CHUNK)
        )

    def allocate_draws(chunks: Column) -> Column:
        def sample_chunk(chunk_draws: Column, index: Column) -> Column:
            return _sample_sequentially(
                chunks[index], chunk_draws, xxhash64(index, seed)
            )

        totals = transform(chunks, lambda chunk: array_sum(chunk))
        return flatten(
            transform(_sample_sequentially(totals, draws, seed), sample_chunk)
        )

    return let(let(counts, split_into_chunks), allocate_draws)


def _sample_sequentially(counts: Column, draws: Column, seed: Column) -> Column:
    """Sample each category from the remaining population, so the result sums to exactly `draws`."""

    def sample_category(acc: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, size(acc["drawn"]))
        return let(
            hypergeometric(acc["population"], count, acc["draws"], category_seed),
            lambda drawn: record(
                population=acc["population"] - count,
                draws=acc["draws"] - drawn,
                drawn=array_append(acc["drawn"], drawn),
            ),
        )

    initial = record(
        population=array_sum(counts),
        draws=draws.cast("long"),
        drawn=array().cast("array<long>"),
    )
    return aggregate(counts, initial, sample_category)["drawn"]


def _uniform(*keys: Column) -> Column:
    """Hash the keys to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52
