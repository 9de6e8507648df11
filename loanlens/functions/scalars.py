"""Row-level expressions for ratios, flags, binning and predicates."""

from collections.abc import Iterable, Mapping, Sequence

from loanlens.functions.quoting import literal

DAYS_PER_MONTH = 30
DAYS_PER_YEAR = 365


def safe_divide(numerator: str, denominator: str, infinite: bool = False) -> str:
    """Divide, returning null for a zero denominator so that infinities don't propagate into downstream means.

    If ``infinite`` is set, a non-zero numerator divided by zero returns signed infinity instead.
    """
    quotient = f"try_divide({numerator}, {denominator})"
    if not infinite:
        return quotient
    return f"IF(({denominator}) = 0 AND ({numerator}) != 0, sign({numerator}) * DOUBLE('inf'), {quotient})"


def product(factors: Iterable[str]) -> str:
    """Return the product of the factors, or null if any factor is null."""
    return " * ".join(f"({factor})" for factor in factors)


def weighted_sum(weights: Mapping[str, float]) -> str:
    """Return the weighted sum of the terms, or null if any term is null."""
    return (
        "("
        + " + ".join(
            f"({term}) * {literal(weight)}" for term, weight in weights.items()
        )
        + ")"
    )


def simple_interest(payment: str, periods: str, principal: str) -> str:
    """Return the simple interest rate per period implied by repaying ``principal`` in equal payments."""
    repayment_ratio = safe_divide(product([payment, periods]), principal)
    return safe_divide(f"{repayment_ratio} - 1", periods)


def positive_part(value: str) -> str:
    """Clip negative values to zero. Unlike ``greatest``, this preserves nulls."""
    return f"IF(({value}) <= 0, 0, {value})"


def flag(condition: str) -> str:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return value_or_zero(condition, "1")


def value_or_zero(condition: str, value: str) -> str:
    """Return the value if the condition is true, or 0 if it is false or null."""
    return f"IF({condition}, {value}, 0)"


def is_in(column: str, *values: str | float) -> str:
    """Check whether the column exactly matches any of the values."""
    return f"{column} IN ({', '.join(map(literal, values))})"


def indicator(column: str, *values: str | float) -> str:
    """Return a 0/1 flag for the given categories. Its group mean is the fraction of rows in those categories."""
    return flag(is_in(column, *values))


def nullify_placeholders(column: str, *placeholders: str | float) -> str:
    """Replace sentinel values that mean "unknown" with null."""
    return f"IF({is_in(column, *placeholders)}, NULL, {column})"


def within_months(
    offset: str, months: int, units_per_month: int = DAYS_PER_MONTH
) -> str:
    """Check whether an offset (negative for the past) is at most ``months`` old. Future offsets also match."""
    return f"{offset} >= {-units_per_month * months}"


def days_from(reference_date: str, timestamp: str) -> str:
    """Return the day offset of a date or timestamp from an ISO reference date, negative for the past."""
    return (
        f"datediff(CAST({timestamp} AS DATE), CAST({literal(reference_date)} AS DATE))"
    )


def band(value: str, upper_edges: Sequence[float], above: int, missing: int) -> str:
    """Return the 1-based index of the first bin whose upper edge is greater than or equal to the value."""
    cases = " ".join(
        f"WHEN ({value}) <= {literal(edge)} THEN {index}"
        for index, edge in enumerate(upper_edges, 1)
    )
    return f"CASE WHEN ({value}) IS NULL THEN {missing} {cases} ELSE {above} END"
