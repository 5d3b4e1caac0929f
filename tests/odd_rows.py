"""Edge-case rows appended to the sample data. All text is synthetic."""

from decimal import Decimal

from tests.support import day, timestamp_at_minute

TWIN = -1
SILENT = -2
UNKNOWN = -3
LARGEST = 2**63 - 1

NEGATIVE_TRANSCRIPT = (
    "Agent: Lovely!\nCustomer: The Zed refund was terrible. Parcel courier depot gone!"
)
POSITIVE_TRANSCRIPT = "customer:the ZED-Pro 2 invoice wasn’t bad\r\n\tAGENT: awful"
LONG_TRANSCRIPT = (
    "Customer: not not good, bad and never really very good. Zad pro 2 refund\n" * 300
)

CUSTOMER_HEADER = (
    "CUSTOMER_ID,CUSTOMER_NAME,EMAIL,AGE_GROUP,REGION,LOYALTY_TIER,SIGNUP_DATE\n"
)

EDGE_CASE_ROWS = {
    "products": [
        ("Zed", "books"),
        ("Zed Pro 2", "sports"),
        ("ZED (pro) 2", "beauty"),
        ("+ & +", "books"),
    ],
    "customers": [
        (TWIN, "Émile", None, None, "West", "gold", None),
        (TWIN, "Zoë", None, None, None, "bronze", None),
        (TWIN, "Zoë", None, None, None, "bronze", None),
        (SILENT, "", "", "", " west", "GOLD", day("2024-01-01")),
        (LARGEST, None, None, None, None, None, None),
        (None, None, None, None, None, None, None),
    ],
    "purchases": [
        (-1, TWIN, day("2025-03-01"), "books", "Zed", Decimal("99999999.99"), 1),
        (-1, TWIN, day("2025-03-01"), None, "Zed", Decimal("99999999.98"), -4),
        (None, TWIN, day("2025-03-02"), "books", "zed", None, None),
        (-2, TWIN, None, "books", None, Decimal("-0.01"), 0),
        (-3, SILENT, day("2024-01-01"), None, None, None, None),
        (None, None, None, None, None, None, None),
    ],
    "call_transcripts": [
        (-1, TWIN, day("2025-03-01"), NEGATIVE_TRANSCRIPT),
        (-1, TWIN, day("2025-03-01"), NEGATIVE_TRANSCRIPT),
        (-1, TWIN, day("2025-03-01"), POSITIVE_TRANSCRIPT),
        (None, TWIN, day("2025-03-01"), LONG_TRANSCRIPT),
        (-2, TWIN, day("2025-03-08"), NEGATIVE_TRANSCRIPT),
        (-3, TWIN, None, NEGATIVE_TRANSCRIPT),
        (-4, SILENT, day("2024-02-29"), "Agent: only me, great"),
        (-5, SILENT, None, " \t\r\n"),
        (-6, UNKNOWN, None, NEGATIVE_TRANSCRIPT),
        (-7, UNKNOWN, None, 'He said "hi",\r \\ #bye\\'),
        (LARGEST, LARGEST, day("1999-12-31"), ""),
        (None, None, None, None),
    ],
    "call_changes": [
        (-1, timestamp_at_minute(2), "upsert", -1, SILENT, None, NEGATIVE_TRANSCRIPT),
        (-1, timestamp_at_minute(2), "upsert", -1, SILENT, None, NEGATIVE_TRANSCRIPT),
        (-2, timestamp_at_minute(2), "delete", -1, None, None, None),
        (-3, timestamp_at_minute(1), "upsert", -2, None, None, None),
        (-4, timestamp_at_minute(1), "delete", -99, None, None, None),
    ],
    "customer_changes": [
        (
            -1,
            timestamp_at_minute(1),
            "delete",
            TWIN,
            None,
            None,
            None,
            None,
            None,
            None,
        ),
        (
            -2,
            timestamp_at_minute(1),
            "upsert",
            UNKNOWN,
            "Late",
            None,
            None,
            "West",
            None,
            None,
        ),
    ],
    "call_reviews": [
        (-1, -1, timestamp_at_minute(1), "test", "negative", None),
        (-2, -1, timestamp_at_minute(2), "train", "positive", "Cancellation"),
        (-3, -4, timestamp_at_minute(3), "test", "neutral", "Cancellation"),
    ],
    "model_replies": [
        (-1, -1, "classify", timestamp_at_minute(1), '{"labels": ["Other"]}'),
        (
            -2,
            -1,
            "classify",
            timestamp_at_minute(2),
            '{"labels": ["Cancellation"]} and more',
        ),
        (
            -3,
            -1,
            "sentiment",
            timestamp_at_minute(1),
            '{"categories": [{"sentiment": "Gr\\u00fcn"}]}',
        ),
        (-4, -2, "sentiment", timestamp_at_minute(1), "null"),
        (-5, -2, "classify", timestamp_at_minute(1), ""),
    ],
    "staged_files": [
        ("odd_empty.csv", "customers", timestamp_at_minute(1), ""),
        ("odd_blank.csv", "customers", timestamp_at_minute(1), "\n\r\n"),
        (
            "odd_quotes.csv",
            "customers",
            timestamp_at_minute(1),
            CUSTOMER_HEADER + '+7,"""", ,"","a,b",\\,\n\n',
        ),
        (
            "odd_padded.csv",
            "customers",
            timestamp_at_minute(1),
            CUSTOMER_HEADER + " 7,,,,,,\n8,,,,,,2024-2-1",
        ),
        (
            "odd_cents.csv",
            "purchases",
            timestamp_at_minute(1),
            "h\r\n1,7,2024-02-29,,,-1.005,0\r\n",
        ),
        (
            "odd_huge.csv",
            "purchases",
            timestamp_at_minute(1),
            "h\n1,7,,,,99999999.995,9223372036854775808\n \n",
        ),
        (
            "odd_lines.csv",
            "call_transcripts",
            timestamp_at_minute(1),
            'h\n1,7,," bad\n\n""refund""\n"\n,,,',
        ),
    ],
}
