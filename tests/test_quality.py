"""Each data quality check passes on valid rows and detects injected bad records."""

from earshot.operators import quality
from tests.support import to_multiset, day, frame

SCHEMA = "id bigint, color string, seen date"
VALID_ROWS = [(1, "red", day("2024-01-01")), (2, None, None)]


def test_distinguishes_exact_duplicates_from_conflicting_rows(spark):
    df = frame(
        spark,
        [*VALID_ROWS, *VALID_ROWS, (2, "", None), *[(None, None, None)] * 2],
        SCHEMA,
    )
    assert to_multiset(quality.profile_duplicate_keys(df, "id")) == to_multiset(
        [(1, 2, 1), (2, 3, 2)]
    )


def test_null_check_fails_only_for_key_column(spark):
    df = frame(spark, [*VALID_ROWS, (None, "", None)], SCHEMA)
    assert to_multiset(quality.profile_nulls(df, "id")) == to_multiset(
        [
            ("id", 3, 1, True, False),
            ("color", 3, 1, False, True),
            ("seen", 3, 2, False, True),
        ]
    )


def test_accepted_values_require_exact_match(spark):
    df = frame(
        spark,
        [*VALID_ROWS, (3, "Red", None), (4, "Red", None), (5, "red ", None)],
        SCHEMA,
    )
    invalid_df = quality.find_unaccepted_values(
        df, "color", frame(spark, [("red",)], "name string")
    )
    assert to_multiset(invalid_df) == to_multiset([("Red", 2), ("red ", 1)])


def test_orphan_check_ignores_null_keys(spark):
    child_df = frame(spark, [*VALID_ROWS, (1, None, None), (None, None, None)], SCHEMA)
    parent_df = frame(spark, [(2,), (2,), (None,)], "id bigint")
    expected = [(1, 2, day("2024-01-01"), day("2024-01-01"))]
    assert to_multiset(
        quality.find_orphan_keys(child_df, parent_df, "id", "seen")
    ) == to_multiset(expected)
