"""Text normalisation for record matching. Case folding applies only to ASCII letters."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, replace, translate, trim


def ascii_lower(text: str | Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_email(email: str | Column) -> Column:
    """Trim and lowercase an email, returning null if the result is empty."""
    return nullif(ascii_lower(trim(email)), lit(""))


def normalise_postcode(postcode: str | Column) -> Column:
    """Lowercase a postcode and remove all spaces."""
    return ascii_lower(replace(postcode, lit(" ")))


def normalise_name(name: str | Column) -> Column:
    """Trim and lowercase a name, collapsing repeated spaces."""
    return ascii_lower(regexp_replace(trim(name), " +", " "))
