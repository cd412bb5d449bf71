"""Code tables of the source systems and the labels the warehouse publishes.

Codes are compared after trimming spaces and upper-casing.  Each table maps
a normalised code to its label; what happens to codes outside the table is
decided by the caller of :func:`decode`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CRM marital status codes and their labels.
MARITAL_LABELS = {"M": "Married", "S": "Single"}

# CRM gender codes and their labels.
GENDER_LABELS = {"F": "Female", "M": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings and their labels.
ERP_GENDER_LABELS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes that are expanded to names; other countries keep their text.
COUNTRY_NAMES = {"US": "United States", "USA": "United States", "DE": "Germany"}

# ERP maintenance flags and their labels; other spellings pass through untouched.
MAINTENANCE_LABELS = {"Y": "Yes", "N": "No"}

# Label for a missing or unknown code.
UNKNOWN = "N/A"


def decode(c: Column, labels: dict[str, str], fallback: Column | str | None = UNKNOWN) -> Column:
    """Map ``upper(trim(c))`` through ``labels``; other values get ``fallback``.

    ``fallback`` may be a label, a column (for example the raw or trimmed
    value) or None for NULL.
    """
    code = F.upper(F.trim(c))
    expr = None
    for key, label in labels.items():
        expr = (F.when(code == key, F.lit(label)) if expr is None
                else expr.when(code == key, F.lit(label)))
    other = fallback if isinstance(fallback, Column) else F.lit(fallback).cast("string")
    return expr.otherwise(other)
