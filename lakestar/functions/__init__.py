"""Column expressions with the warehouse's arithmetic, date and text rules.

Every helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation.
"""

from lakestar.functions.codes import (
    COUNTRY_NAMES,
    ERP_GENDER_LABELS,
    GENDER_LABELS,
    MAINTENANCE_LABELS,
    MARITAL_LABELS,
    PRODUCT_LINE_LABELS,
    decode,
)
from lakestar.functions.semantics import (
    as_of_literal,
    audit_stamp,
    concat_text,
    int_div,
    int_mean,
    match_key,
    month_span,
    percent_text,
    text_length,
    year_span,
)

__all__ = [
    "COUNTRY_NAMES",
    "ERP_GENDER_LABELS",
    "GENDER_LABELS",
    "MAINTENANCE_LABELS",
    "MARITAL_LABELS",
    "PRODUCT_LINE_LABELS",
    "as_of_literal",
    "audit_stamp",
    "concat_text",
    "decode",
    "int_div",
    "int_mean",
    "match_key",
    "month_span",
    "percent_text",
    "text_length",
    "year_span",
]
