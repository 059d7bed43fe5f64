"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from pos_ledger.schemas import COMMISSION, MONEY

# Characters stripped from both ends of every landing text value.
WHITESPACE = " \t\n\r\f\x0b"

# Share of the fee that the agent earns.
COMMISSION_RATE = Decimal("0.70")

# Unverified customers: the status a missing KYC value defaults to.
DEFAULT_KYC = "UNREGISTERED"

# Published fee schedule, per transaction type code:
# (rate of the amount, cap, flat fee). 101 Deposit 0.5% capped at 500,
# 102 Withdrawal 1% capped at 1,000, 103 Bill Payment a flat 100;
# any other type is free.
FEE_SCHEDULE = {
    101: (Decimal("0.005"), Decimal("500"), None),
    102: (Decimal("0.01"), Decimal("1000"), None),
    103: (None, None, Decimal("100")),
}

# Tier order used for promotions and demotions.
TIER_ORDER = ("Bronze", "Silver", "Gold")

# Terminal ids are TERM- followed by agent_id + 6000.
TERMINAL_PREFIX = "TERM-"
TERMINAL_OFFSET = 6000

# Cluster labels are Cluster_ plus six characters of the upper-cased LGA,
# with spaces, slashes and hyphens removed.
CLUSTER_PREFIX = "Cluster_"
CLUSTER_DROP_CHARS = " /-"
CLUSTER_LABEL_LENGTH = 6


def clean_text(col: Column | str) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    trimmed = F.btrim(_col(col), F.lit(WHITESPACE))
    return F.when(trimmed != "", trimmed)


def normalize_phone(col: Column | str) -> Column:
    """Remove one trailing '.0' that float coercion appends to phone numbers."""
    stripped = F.regexp_replace(_col(col), r"\.0$", "")
    return F.when(stripped != "", stripped)


def parse_timestamp(col: Column | str) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' with no zone; anything else becomes NULL."""
    c = _col(col)
    return F.when(
        c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), c.try_cast("timestamp_ntz")
    )


def parse_whole_number(col: Column | str) -> Column:
    """An optionally signed run of digits as bigint; anything else becomes NULL."""
    c = _col(col)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))


def parse_money(col: Column | str) -> Column:
    """Decimal text rounded half-up to 2 places; NaN, infinities and text give NULL."""
    return _col(col).try_cast(MONEY)


def kyc_or_default(col: Column | str) -> Column:
    """A missing KYC status becomes UNREGISTERED."""
    return F.coalesce(_col(col), F.lit(DEFAULT_KYC))


def agent_commission(fee: Column | str, rate: Decimal = COMMISSION_RATE) -> Column:
    """The agent's share of the fee, exact to four places (never rounded here)."""
    return (_col(fee) * F.lit(rate)).cast(COMMISSION)


def scheduled_fee(txn_type: Column | str, amount: Column | str) -> Column:
    """Fee due under the published schedule, rounded half-up to 2 places.

    A NULL amount gives a NULL fee for the percentage types, since
    least(NULL, cap) would otherwise return the cap.
    """
    t, a = _col(txn_type), _col(amount)
    fee = F.lit(Decimal("0")).cast(MONEY)
    branches = None
    for code, (rate, cap, flat) in FEE_SCHEDULE.items():
        if flat is not None:
            value = F.lit(flat)
        else:
            value = F.when(a.isNotNull(), F.least(a * F.lit(rate), F.lit(cap)))
        branches = (F.when(t == code, value) if branches is None else branches.when(t == code, value))
    return F.round(branches.otherwise(fee), 2).cast(MONEY)


def cluster_label(lga: Column | str) -> Column:
    """Cluster label of an LGA: Cluster_ plus its first six cleaned, upper-cased characters."""
    cleaned = F.translate(F.upper(_col(lga)), CLUSTER_DROP_CHARS, "")
    return F.concat(F.lit(CLUSTER_PREFIX), F.substring(cleaned, 1, CLUSTER_LABEL_LENGTH))


def terminal_for(agent_id: Column | str) -> Column:
    """The terminal id an agent is issued: TERM- plus agent_id + 6000."""
    return F.concat(F.lit(TERMINAL_PREFIX), (_col(agent_id) + F.lit(TERMINAL_OFFSET)).cast("string"))


def month_start(date: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(date), "month")


def batch_key(date: Column | str) -> Column:
    """The YYYYMMDD key that names a day's landing files."""
    return F.date_format(_col(date), "yyyyMMdd")


def with_date_keys(df, timestamp: str = "transaction_timestamp"):
    """Add the date keys a row is filed under: its date, archive month and YYYYMMDD batch key."""
    day = F.to_date(_col(timestamp))
    return df.withColumns(
        {"transaction_date": day, "archive_month": month_start(day), "batch_key": batch_key(day)}
    )


def tier_rank(tier: Column | str) -> Column:
    """Position of a tier in Bronze < Silver < Gold; NULL for anything else."""
    t = _col(tier)
    rank = None
    for i, name in enumerate(TIER_ORDER):
        rank = F.when(t == name, F.lit(i)) if rank is None else rank.when(t == name, F.lit(i))
    return rank


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
