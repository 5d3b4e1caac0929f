"""A small default English vocabulary for datasets with no `lexicon` or `call_categories` table."""

from pyspark.sql import DataFrame, SparkSession

from earshot import schemas

# The ten standard call categories, in order, mapped to their cue phrases.
CATEGORY_CUES = {
    "Order Status": "status, my order, order number, dispatched, confirmation, backorder",
    "Product Issue": "broken, damaged, defective, faulty, warranty, doesn't work, stopped working",
    "Return or Exchange": "return, returns, returning, exchange, swap, different size, wrong item",
    "Billing or Refund": "refund, charge, charged, charges, invoice, bill, payment, money back",
    "Shipping or Tracking": "shipping, shipped, tracking, delivery, parcel, package, courier",
    "Loyalty or Rewards": "loyalty, points, reward, rewards, voucher, membership",
    "Product Inquiry": "in stock, available, colors, sizes, accessories, compatible, dimensions",
    "Cancellation": "cancel, canceled, cancelled, canceling, cancelling, cancellation",
    "Feedback or Complaint": "feedback, complaint, complain, supervisor, manager, compliment",
    "Website Issue": "website, site, app, login, password, checkout, promo code, error message",
}

# Lexicon words, keyed by scoring role and strength.
LEXICON_WORDS = {
    (
        "positive",
        3,
    ): "amazing awesome brilliant delighted excellent fantastic love perfect superb",
    (
        "positive",
        2,
    ): "friendly generous great happy helpful impressed pleased wonderful",
    ("positive", 1): "easy good nice recommend reliable responsive satisfied smooth",
    (
        "negative",
        -3,
    ): "awful furious horrible nightmare outrageous terrible unacceptable worst",
    (
        "negative",
        -2,
    ): "angry disappoint disappointed frustrated poorly rude upset useless wasted",
    ("negative", -1): "annoyed bad broken damaged invalid late mistake poor slow wrong",
    (
        "negator",
        0,
    ): "aren't can't didn't doesn't don't hardly isn't never no not wasn't won't",
    ("stop", 0): """
        a about after again all also am an and any are as at be because been before but by call
        calling can could did do does for from get got had has have hello here hi how i i'd i'll
        i'm i've if in is it it's just like me more my need now of okay on one or out please
        really so some than thank thanks that that's the them then there they this to too up very
        want wanted was we were what when where which will with would yes you your
    """,
}


def starter_categories(spark: SparkSession) -> DataFrame:
    """Return the standard categories as a DataFrame with the `call_categories` schema."""
    rows = [
        (position, category, cues.split(", "))
        for position, (category, cues) in enumerate(CATEGORY_CUES.items(), start=1)
    ]
    return spark.createDataFrame(rows, schemas.TABLES["call_categories"])


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return the starter words as a DataFrame with the `lexicon` schema."""
    rows = [
        (word, kind, strength)
        for (kind, strength), words in LEXICON_WORDS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(rows, schemas.TABLES["lexicon"])
