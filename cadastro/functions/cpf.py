"""CPF (Brazilian taxpayer number) validation as a native column expression.

A CPF has nine base digits and two check digits.  With d1..d11 the digits:
r1 = (10*d1 + 9*d2 + ... + 2*d9) mod 11 and d10 must be 0 when r1 < 2, else
11 - r1; r2 = (11*d1 + 10*d2 + ... + 2*d10) mod 11 and d11 must follow the
same rule.  Repeated digits such as 00000000000 satisfy the rule and pass,
unless ``reject_repeated`` is set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cpf_digits(raw: Column) -> Column:
    """Every ASCII digit of the raw value, in order (punctuation dropped)."""
    return F.regexp_replace(raw, r"[^0-9]", "")


def _check_digit(digits: Column, count: int) -> Column:
    # 11 minus the remainder, with 10 and 11 as 0, is ten times the sum modulo 11 and then 10.
    weighted = sum(F.ascii(F.substring(digits, i + 1, 1)) * (count + 1 - i) for i in range(count))
    zeros = 48 * sum(range(2, count + 2))
    return (weighted - zeros) * 10 % 11 % 10


def cpf_from_digits(digits: Column, reject_repeated: bool = False) -> Column:
    """The 11-digit string when its check digits hold, else NULL.

    ``digits`` must already be digits only (see :func:`cpf_digits`).
    """
    d10 = F.ascii(F.substring(digits, 10, 1)) - 48
    d11 = F.ascii(F.substring(digits, 11, 1)) - 48
    ok = (
        (F.length(digits) == 11)
        & (_check_digit(digits, 9) == d10)
        & (_check_digit(digits, 10) == d11)
    )
    if reject_repeated:
        ok = ok & ~digits.rlike(r"^(\d)\1{10}$")
    return F.when(ok, digits)


def valid_cpf(raw: Column, reject_repeated: bool = False) -> Column:
    """Cleaned CPF of a raw value: its 11 digits when valid, else NULL.

    The digits are bound once through a one-element ``transform`` so the
    regular expression runs once per row however often the checksum refers
    to it, and a filter that Catalyst pushes below the projection copies one
    expression, not twenty.
    """
    bound = F.transform(F.array(cpf_digits(raw)), lambda d: cpf_from_digits(d, reject_repeated))
    return F.get(bound, 0)
