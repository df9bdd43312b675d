"""Column functions about people: pseudonyms, health cards, e-mail masking, display ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def pseudonymize(code: Column | str, salt: str) -> Column:
    """First 16 upper-case hex characters of SHA-256 over ``salt|code``.

    A NULL code hashes as empty text, so all visits without a code share one patient.
    The salt is an argument, never generated here, so reruns give the same hashes.
    """
    payload = F.concat(F.lit(f"{salt}|"), F.coalesce(_c(code), F.lit("")))
    return F.upper(F.substring(F.sha2(payload, 256), 1, 16))


def hcn_normalize(number: Column | str) -> Column:
    """Keep ASCII letters and digits only."""
    return F.regexp_replace(_c(number), "[^A-Za-z0-9]", "")


def hcn_valid(normalized: Column | str) -> Column:
    """Exactly 10 ASCII digits with a valid Luhn check digit."""
    n = _c(normalized)
    return F.coalesce(n.rlike("^[0-9]{10}$") & F.call_function("luhn_check", n), F.lit(False))


def hcn_version_valid(version: Column | str) -> Column:
    """NULL, empty, or one or two upper-case letters."""
    v = _c(version)
    return F.coalesce(v.rlike("^[A-Z]{0,2}$"), F.lit(True))


def mask_email(email: Column | str) -> Column:
    """First character, '***', then the text from the first '@'; unchanged if '@' is at index <= 1."""
    e = _c(email)
    at = F.locate("@", e) - 1  # 0-based, -1 when absent
    masked = F.concat(F.substring(e, 1, 1), F.lit("***"), e.substr(at + 1, F.length(e)))
    return F.when(at <= 1, e).otherwise(masked)


def email_ok(email: Column | str) -> Column:
    """local@domain, both parts non-empty, no spaces, a dot in the domain, at most 254 chars (trimmed)."""
    e = F.trim(_c(email))
    return (
        e.rlike(r"^[^@\s]+@[^@\s]*\.[^@\s]*$")
        & (F.length(e) <= 254)
    )


def accession_no(year: Column, seq: Column) -> Column:
    """Accession number ``LF<yy>-<6-digit sequence>``."""
    return F.format_string("LF%02d-%06d", F.pmod(year, F.lit(100)), seq)


def record_no(seq: Column) -> Column:
    """Record number ``LF<7-digit sequence>``."""
    return F.format_string("LF%07d", seq)


def invoice_reference(seq: Column) -> Column:
    """Invoice reference ``LAB-INV-<6-digit sequence>``."""
    return F.format_string("LAB-INV-%06d", seq)


def retry_backoff_seconds(attempt: Column) -> Column:
    """Delay before the next send attempt: 10 s doubling per attempt, at most 30 minutes."""
    return F.least(F.lit(10) * F.pow(F.lit(2), attempt - 1), F.lit(1800)).cast("long")
