"""Resolving and coercing ids that arrive under several key spellings and types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Key spellings of the member id in activity documents, in priority order.
ACTIVITY_MEMBER_KEYS = ("member_id", "userId", "userID")
#: Onboarding documents are read with the first two spellings only.
ONBOARDING_MEMBER_KEYS = ("member_id", "userId")
#: Key spellings of the customer id in activity documents, in priority order.
CUSTOMER_KEYS = ("customer_id", "customerId")

_DIGITS = r"^[0-9]+$"


def first_present(fields: Column, keys: Sequence[str]) -> Column:
    """First non-null value among ``fields[key]`` for ``keys`` in order (case-sensitive keys)."""
    return F.coalesce(*[fields.getItem(k) for k in keys])


def digits_to_long(raw: Column) -> Column:
    """Integer value of a number or text of digits (spaces trimmed); anything else is null."""
    text = F.trim(raw)
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def truncate_to_long(raw: Column) -> Column:
    """Numeric value of ``raw`` truncated toward zero; junk text (``n/a``, ``NaN``, ``''``) is null.

    Going through a decimal keeps large ids exact.  A fraction is cut off as text
    first, since the cast would round one of many digits.
    """
    return F.regexp_replace(F.trim(raw), r"^([+-]?[0-9]+)\.[0-9]*$", "$1").try_cast("decimal(38,9)").try_cast("bigint")


def member_id(fields: Column, keys: Sequence[str] = ACTIVITY_MEMBER_KEYS) -> Column:
    return digits_to_long(first_present(fields, keys))


def customer_id(fields: Column, keys: Sequence[str] = CUSTOMER_KEYS) -> Column:
    """The key is chosen before coercion: junk under ``customer_id`` does not fall through."""
    return truncate_to_long(first_present(fields, keys))
