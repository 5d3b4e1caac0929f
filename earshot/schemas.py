"""Table schemas and the allowed values of their categorical columns."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampType()

SCORE_TYPE = DecimalType(4, 2)
TOTAL_TYPE = DecimalType(20, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_change_schema(table_schema: StructType) -> StructType:
    cdc_metadata = _build_schema(change_id=_LONG, changed_at=_TIME, change_type=_TEXT)
    return StructType(cdc_metadata.fields + table_schema.fields)


CUSTOMERS = _build_schema(
    customer_id=_LONG,
    customer_name=_TEXT,
    email=_TEXT,
    age_group=_TEXT,
    region=_TEXT,
    loyalty_tier=_TEXT,
    signup_date=_DATE,
)
PURCHASES = _build_schema(
    transaction_id=_LONG,
    customer_id=_LONG,
    purchase_date=_DATE,
    product_category=_TEXT,
    product_name=_TEXT,
    amount=DecimalType(10, 2),
    quantity=_LONG,
)
CALLS = _build_schema(
    call_id=_LONG, customer_id=_LONG, call_date=_DATE, transcript=_TEXT
)

# The three raw tables ingested from CSV feeds, and the expected primary key of each.
FEEDS = {"customers": CUSTOMERS, "purchases": PURCHASES, "call_transcripts": CALLS}
FEED_KEYS = {
    "customers": "customer_id",
    "purchases": "transaction_id",
    "call_transcripts": "call_id",
}

TABLES = {
    **FEEDS,
    "staged_files": _build_schema(
        file_name=_TEXT, feed=_TEXT, landed_at=_TIME, content=_TEXT
    ),
    "call_changes": _build_change_schema(CALLS),
    "customer_changes": _build_change_schema(CUSTOMERS),
    "call_reviews": _build_schema(
        review_id=_LONG,
        call_id=_LONG,
        reviewed_at=_TIME,
        review_set=_TEXT,
        sentiment=_TEXT,
        category=_TEXT,
    ),
    "model_replies": _build_schema(
        reply_id=_LONG, call_id=_LONG, task=_TEXT, replied_at=_TIME, body=_TEXT
    ),
    "products": _build_schema(product_name=_TEXT, product_category=_TEXT),
    "call_categories": _build_schema(
        category_id=_LONG, category=_TEXT, cues=ArrayType(_TEXT)
    ),
    "lexicon": _build_schema(word=_TEXT, kind=_TEXT, strength=IntegerType()),
    "questions": _build_schema(question_id=_LONG, question=_TEXT),
}

CALL_COLUMNS = tuple(CALLS.names)
PROFILE_COLUMNS = ("customer_name", "region", "loyalty_tier")
LABEL_COLUMNS = ("overall_sentiment", "call_category")
ENRICHED_COLUMNS = CALL_COLUMNS + PROFILE_COLUMNS + LABEL_COLUMNS

# The accepted sentiment labels, sales regions and loyalty tiers (lowest tier first).
SENTIMENTS = ("positive", "negative", "neutral", "mixed")
REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West")
LOYALTY_TIERS = ("bronze", "silver", "gold", "platinum")
