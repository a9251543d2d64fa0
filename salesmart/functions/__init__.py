"""Column rules: each takes and returns a ``Column`` and runs inside whole-stage codegen."""

from salesmart.functions.headers import normalize_header, normalize_headers
from salesmart.functions.text import (
    clean_name,
    normalize_email,
    normalize_phone,
    trim_spaces,
)
from salesmart.functions.numbers import (
    amount_or_zero,
    cents,
    discount_or_zero,
    from_cents,
    list_price_or_zero,
    postal_code_or_null,
    quantity_or_zero,
    round_money,
)
from salesmart.functions.dates import day_first_date

__all__ = [
    "normalize_header",
    "normalize_headers",
    "trim_spaces",
    "normalize_email",
    "clean_name",
    "normalize_phone",
    "list_price_or_zero",
    "postal_code_or_null",
    "amount_or_zero",
    "quantity_or_zero",
    "discount_or_zero",
    "round_money",
    "cents",
    "from_cents",
    "day_first_date",
]
