"""Exact decimal arithmetic that behaves the same whether or not the session is in ANSI mode."""

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Multiplying this price by the largest int stays below the 10^16 limit of MONEY_TYPE.
_OVERFLOW_SAFE_PRICE = 4_000_000


def line_amount(quantity: str, unit_price: str) -> str:
    """Return quantity times unit price, or null if either is null or the product overflows `MONEY_TYPE`."""
    return f"try_cast({quantity} * {unit_price} AS {MONEY_TYPE})"


def amount_overflows(quantity: str, unit_price: str) -> str:
    """Check whether an int quantity times a price overflows `MONEY_TYPE`. Short-circuits for overflow-safe prices."""
    may_overflow = f"({unit_price} > {_OVERFLOW_SAFE_PRICE}.00 OR {unit_price} < -{_OVERFLOW_SAFE_PRICE}.00)"
    return f"({may_overflow} AND {quantity} IS NOT NULL AND {line_amount(quantity, unit_price)} IS NULL)"


def cast_to_total_type(amount: str) -> str:
    """Cast an amount to the higher-precision decimal type used for report totals."""
    return f"cast({amount} AS {MONEY_TOTAL_TYPE})"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount with an optional row filter, returning zero if there are no values."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return cast_to_total_type(f"coalesce(sum({amount}){filter_clause}, 0)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles to avoid the limited scale of decimal division. Return null if the denominator is zero."""
    return f"try_divide(double({numerator}), double({denominator}))"
