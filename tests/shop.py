"""A synthetic retail dataset small enough to compute expected results by hand.

The sentiment terms are "great" and "awful". The keyword "refund" maps to the Billing category
and "courier" to Shipping.
"""

from decimal import Decimal
from pathlib import Path

from tests.support import append_parquet_files, day

VOCABULARY = {
    "lexicon": [
        ("great", "positive", 2),
        ("awful", "negative", -2),
        ("the", "stop", 0),
    ],
    "call_categories": [(1, "Billing", ["refund"]), (2, "Shipping", ["courier"])],
    "products": [("Kettle", "Kitchen"), ("Lamp", "Home")],
}


def call(
    call_id: int | None,
    customer_id: int | None,
    call_date: str | None,
    transcript: str | None,
) -> tuple:
    return call_id, customer_id, call_date and day(call_date), transcript


def customer(
    customer_id: int, name="Al", region="West", tier="gold", since=None
) -> tuple:
    return customer_id, name, None, None, region, tier, since and day(since)


def make_purchase(
    customer_id: int, purchase_date: str | None, amount, product=None, purchase_id=1
) -> tuple:
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        purchase_id,
        customer_id,
        purchase_date and day(purchase_date),
        None,
        product,
        decimal_amount,
        1,
    )


def shop(folder: Path, calls=(), customers=(), purchases=(), **extra_tables) -> str:
    """Write the test vocabulary and the given rows as Parquet tables in a data folder."""
    tables = {"call_transcripts": calls, "customers": customers, "purchases": purchases}
    return append_parquet_files(folder, **{**VOCABULARY, **tables, **extra_tables})


# The latest call is on Wednesday, 12 March 2025.
CUSTOMERS = [
    customer(1, "Ann", "West", "gold"),
    customer(2, "Bob", "West", "gold"),
    customer(3, "Cy", "Midwest", "silver"),
    customer(4, "Di", "Midwest", "gold"),
]
CALLS = [
    call(1, 1, "2024-12-31", "awful refund kettle"),
    call(2, 1, "2025-03-02", "great refund lamp"),
    call(3, 2, "2025-03-03", "awful courier kettle"),
    call(4, 2, "2025-03-09", "awful refund lamp"),
    call(5, 3, "2025-03-10", "great courier"),
    call(6, 3, "2025-03-12", "awful"),
    call(None, None, None, None),
]
PURCHASES = [
    make_purchase(1, "2023-05-05", 900),
    make_purchase(1, "2024-12-30", 10),
    make_purchase(2, "2024-12-01", 50),
    make_purchase(3, "2025-03-03", -7),
    make_purchase(3, None, 2),
    make_purchase(4, "2024-06-01", 5_000),
]
