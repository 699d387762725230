"""Detect email addresses and phone numbers in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

# Patterns for email addresses and international phone numbers. One character before the @ is
# enough to detect an email; matching the full local part would be quadratic on long words.
EMAIL_PATTERN = "[A-Za-z0-9._+-]@[A-Za-z0-9.-]+[.][A-Za-z]{2}"
PHONE_PATTERN = "[+][0-9][0-9 -]{6,}[0-9]"


def has_email(text_col: str) -> Column:
    """Check whether ``text_col`` contains an email address."""
    return col(text_col).contains("@") & col(text_col).rlike(EMAIL_PATTERN)


def has_phone(text_col: str) -> Column:
    """Check whether ``text_col`` contains a phone number."""
    return col(text_col).contains("+") & col(text_col).rlike(PHONE_PATTERN)
