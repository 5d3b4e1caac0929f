"""Generate synthetic customers, purchases and calls at any scale, for demos and load tests.

Each customer has a latent satisfaction level that drives their tier, purchase volume and call
tone. Internal columns are prefixed with an underscore, so CSV exports exclude them. Output is
deterministic for a given seed on any cluster.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    expr,
    format_string,
    lit,
    lower,
    replace,
    when,
)

from earshot import schemas
from earshot.cluster.joins import skew_aware_join
from earshot.cluster.ordering import rank_within_groups
from earshot.functions.draws import KeyedRandom, map_values
from earshot.sources import phrasebook

TONES = ("positive", "neutral", "negative")


@dataclass(frozen=True)
class SatisfactionProfile:
    """Distributions for one satisfaction level. Weights are percentages and ranges are inclusive.

    `tones` holds the `TONES` weights for each call, starting from the last and working backwards.
    Its final entry applies to all earlier calls.
    """

    share: int
    tiers: tuple[int, ...]
    purchases: tuple[int, int]
    calls: tuple[int, int]
    tones: tuple[tuple[int, int, int], ...]


# Distribution parameters for the synthetic data.
SATISFACTION_PROFILES = {
    "high": SatisfactionProfile(40, (5, 20, 40, 35), (18, 28), (3, 5), ((85, 15, 0),)),
    "medium": SatisfactionProfile(
        40, (25, 40, 25, 10), (12, 18), (2, 4), ((55, 30, 15),)
    ),
    "low": SatisfactionProfile(
        20, (45, 35, 15, 5), (10, 13), (2, 3), ((0, 0, 100), (0, 40, 60), (30, 30, 40))
    ),
}
AGE_GROUP_WEIGHTS = {
    "18-24": 10,
    "25-34": 30,
    "35-44": 27,
    "45-54": 18,
    "55-64": 10,
    "65+": 5,
}
AMOUNT_RANGE_BY_TIER = {
    "bronze": (15, 60),
    "silver": (30, 120),
    "gold": (50, 200),
    "platinum": (80, 350),
}
FIRST_SIGNUP = date(2023, 1, 1)
SIGNUP_DAYS = (0, 365)
PURCHASE_DAYS = (0, 700)
CALL_DAYS = (30, 600)
QUANTITIES = (1, 4)
DAYS_PER_EARLIER_CALL = 60

# Each customer is allocated an ID range of this size, which avoids a global counter.
_IDS_PER_CUSTOMER = 32


def generate_catalog(spark: SparkSession) -> DataFrame:
    """Generate a small product catalog with the `products` schema."""
    rows = [
        (name, category)
        for category, names in phrasebook.PRODUCTS.items()
        for name in names
    ]
    return spark.createDataFrame(rows, schemas.TABLES["products"])


def generate_customers(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate customers with IDs 1 to `count` and an internal `_satisfaction` column."""
    rng = KeyedRandom(seed, "customer_id")
    first_name = rng.choice("first name", phrasebook.FIRST_NAMES)
    last_name = rng.choice("last name", phrasebook.LAST_NAMES)
    email = format_string("%s.%s%d@example.com", first_name, last_name, "customer_id")
    signup_date = date_add(lit(FIRST_SIGNUP), rng.integer("day", *SIGNUP_DAYS))
    weights = [profile.share for profile in SATISFACTION_PROFILES.values()]
    tiers = {
        level: rng.weighted("tier", schemas.LOYALTY_TIERS, profile.tiers)
        for level, profile in SATISFACTION_PROFILES.items()
    }
    return (
        spark.range(1, count + 1)
        .toDF("customer_id")
        .withColumn(
            "_satisfaction",
            rng.weighted("satisfaction", list(SATISFACTION_PROFILES), weights),
        )
        .select(
            "customer_id",
            concat_ws(" ", first_name, last_name).alias("customer_name"),
            lower(email).alias("email"),
            rng.weighted(
                "age", list(AGE_GROUP_WEIGHTS), list(AGE_GROUP_WEIGHTS.values())
            ).alias("age_group"),
            rng.choice("region", schemas.REGIONS).alias("region"),
            map_values("_satisfaction", tiers).alias("loyalty_tier"),
            signup_date.alias("signup_date"),
            "_satisfaction",
        )
    )


def generate_purchases(
    customers: DataFrame, products: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate purchases. Counts increase with satisfaction, and amounts with loyalty tier."""
    rng = KeyedRandom(seed, "transaction_id")
    count_ranges = {
        level: profile.purchases for level, profile in SATISFACTION_PROFILES.items()
    }
    cents = {
        tier: rng.integer("amount", 100 * low, 100 * high)
        for tier, (low, high) in AMOUNT_RANGE_BY_TIER.items()
    }
    columns = {
        "purchase_date": date_add("signup_date", rng.integer("day", *PURCHASE_DAYS)),
        "amount": (map_values("loyalty_tier", cents) * expr("0.01BD")).cast(
            "decimal(10,2)"
        ),
        "quantity": rng.integer("quantity", *QUANTITIES).cast("bigint"),
    }
    df = _explode_customers(customers, "transaction_id", count_ranges, seed)
    return (
        _with_product(df, products, rng)
        .withColumns(columns)
        .select(*schemas.PURCHASES.names)
    )


def generate_calls(
    customers: DataFrame, products: DataFrame, seed: int = 0
) -> DataFrame:
    """Generate four-turn calls with internal `_tone`, `_topic` and `_product` columns."""
    rng = KeyedRandom(seed, "call_id")
    count_ranges = {
        level: profile.calls for level, profile in SATISFACTION_PROFILES.items()
    }
    tones = {
        level: _tone(profile, rng) for level, profile in SATISFACTION_PROFILES.items()
    }
    df = _with_product(
        _explode_customers(customers, "call_id", count_ranges, seed), products, rng
    )
    df = df.withColumns(
        {
            "_tone": map_values("_satisfaction", tones),
            "_topic": rng.choice("topic", list(phrasebook.REQUESTS)),
            "_product": col("product_name"),
        }
    )

    def sample_line(column: str, lines: dict[str, tuple[str, ...]]) -> Column:
        return map_values(
            column, {key: rng.choice(column, texts) for key, texts in lines.items()}
        )

    transcript = format_string(
        "Agent: %s\nCustomer: %s\nAgent: %s\nCustomer: %s",
        rng.choice("greeting", phrasebook.GREETINGS),
        replace(
            sample_line("_topic", phrasebook.REQUESTS), lit("{product}"), "_product"
        ),
        rng.choice("reply", phrasebook.REPLIES),
        sample_line("_tone", phrasebook.CLOSINGS),
    )
    offset_days = rng.integer("day", *CALL_DAYS) + DAYS_PER_EARLIER_CALL * col(
        "_earlier"
    )
    columns = {
        "call_date": date_add("signup_date", offset_days),
        "transcript": transcript,
    }
    return df.withColumns(columns).select(
        *schemas.CALLS.names, "_tone", "_topic", "_product"
    )


def _explode_customers(
    customers: DataFrame,
    id_col: str,
    count_ranges: dict[str, tuple[int, int]],
    seed: int,
) -> DataFrame:
    """Explode each customer into rows with a unique `id_col` and `_earlier`/`_later` row counts."""
    rng = KeyedRandom(seed, "customer_id")
    count = map_values(
        "_satisfaction",
        {level: rng.integer(id_col, *count_ranges[level]) for level in count_ranges},
    )
    return (
        customers.withColumn("_count", count)
        .withColumn("_earlier", expr("explode(sequence(0, _count - 1))"))
        .selectExpr(
            "*",
            "_count - 1 - _earlier AS _later",
            f"customer_id * {_IDS_PER_CUSTOMER} + _earlier AS {id_col}",
        )
    )


def _with_product(df: DataFrame, products: DataFrame, rng: KeyedRandom) -> DataFrame:
    ranked_products = rank_within_groups(
        products.withColumn("_all", lit(0)), "_all", ["product_name"], "_item"
    )
    keyed_df = df.withColumn(
        "_item", rng.integer("product", 1, products.count()).cast("bigint")
    )
    return skew_aware_join(keyed_df, ranked_products, "_item")


def _tone(profile: SatisfactionProfile, rng: KeyedRandom) -> Column:
    *recent_tones, default = (
        rng.weighted("tone", TONES, weights) for weights in profile.tones
    )
    return coalesce(
        *(when(col("_later") == i, tone) for i, tone in enumerate(recent_tones)),
        default,
    )
