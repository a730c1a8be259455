"""Small hand-built inputs. All rows here are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from shopstream.schema import EVENT_SCHEMA

# Edge cases for dedup, NULL handling, offsets and zero denominators, one
# event per row (nine fields). The comments say what each row exercises.
EDGE_EVENTS = [
    ("2025-11-18T14:00:00Z", "u_1", "s_1", "page_view", "p_1", None, None, "books", None),  # base row
    ("2025-11-18T14:00:00Z", "u_1", "s_1", "page_view", "p_1", None, None, "books", None),  # exact copy: removed
    ("2025-11-18T14:00:00+00:00", "u_1", "s_1", "page_view", "p_1", None, None, "books", None),  # same instant, other text
    ("2025-11-18T14:05:00.123Z", "u_1", "s_1", "add_to_cart", "p_1", 2, Decimal("29.99"), "books", None),  # amount 0
    ("2025-11-18T14:10:00Z", "u_1", "s_1", "purchase", "p_1", 2, Decimal("29.99"), "books", None),  # loses to next
    ("2025-11-18T14:10:00Z", "u_1", "s_1", "purchase", "p_1", 3, Decimal("29.99"), "books", None),  # conflicting copy
    ("2025-11-18T14:20:00Z", "u_2", "s_2", "search", None, None, None, None, "tent"),  # NULL in the key
    ("2025-11-18T14:20:00Z", "u_2", "s_2", "search", None, None, None, None, "kettle"),  # loses to 'tent'
    ("2025-11-18T23:59:59.999999Z", "u_2", "s_2", "purchase", "p_2", 1, Decimal("9.99"), "toys", None),  # day edge
    ("2025-11-18T23:30:00-08:00", "u_3", "s_2", "page_view", "p_3", None, None, "home", None),  # offset moves the day
    ("2025-11-19T08:00:00Z", "u_3", "s_2", "remove_from_cart", "p_3", 1, Decimal("10.00"), "home", None),  # totals only
    ("2025-11-19T09:00:00Z", "u_4", "s_2", "purchase", "p_3", 1, None, "home", None),  # NULL amount; shared session
    ("not-a-time", "u_5", "s_5", "page_view", "p_1", None, None, "books", None),  # NULL date group
]


def edge_bronze(spark):
    return spark.createDataFrame(EDGE_EVENTS, EVENT_SCHEMA)
