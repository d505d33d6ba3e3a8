"""Normalization of identifiers, codes, names and contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    length,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from trustlake.functions.reuse import built_once

# Loose email format check: exactly one @, with a dot inside the domain.
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"

# Length of a phone number excluding country and trunk prefixes.
PHONE_DIGITS = 9


@built_once
def trimmed(text: Column | str) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are preserved."""
    stripped = trim(text)
    return when(stripped != "", stripped)


@built_once
def upper_code(text: Column | str) -> Column:
    return upper(trimmed(text))


@built_once
def lower_code(text: Column | str) -> Column:
    return lower(trimmed(text))


def capitalised(text: Column | str) -> Column:
    """Trim the text and convert each space-separated word to title case."""
    return initcap(trimmed(text))


def valid_email(email: Column) -> Column:
    """Replace malformed emails with null, so that placeholders such as 'n/a' never match."""
    return when(email.rlike(rf"\A{EMAIL_PATTERN}\z"), email)


@built_once
def phone_key(phone: Column | str) -> Column:
    """Return the last nine digits, or null if there are fewer or they are all the same (a placeholder)."""
    digits = substring(
        regexp_replace(phone, "[^0-9]+", ""), -PHONE_DIGITS, PHONE_DIGITS
    )
    return when((length(digits) == PHONE_DIGITS) & ~digits.rlike(r"\A(.)\1*\z"), digits)


@built_once
def address_key(address: Column | str) -> Column:
    """The address's words in upper case; null without a digit, which rules out 'No fixed address'."""
    normalized = upper(trim(regexp_replace(address, "[^A-Za-z0-9]+", " ")))
    return when(regexp_like(address, lit("[0-9]")), normalized)
