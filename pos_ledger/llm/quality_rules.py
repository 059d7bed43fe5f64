"""Quality rules kept as a ledger of failure bits.

Every text is read once: its measurements are taken and every rule is
judged, one bit per rule. A policy is a named, versioned choice of rules; to
apply another policy, or to ask what a single rule costs, only the small
ledger is read, never the texts.

A null or empty text has no words and fails ``few_words``. Repeated rows are
judged alike; texts of any length are measured whole.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Condition on the measurements under which a text fails; a rule's position is its bit, so only append.
RULES = {
    "few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "exclamations": "100 * n_exclamations > 50 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Policy version: the rules under which a text is rejected.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "full-1": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations")

SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found more than once in the text."""
    windows = list(zip(*(words[k:] for k in range(width)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if found[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text. Words end at ASCII white space only, as ``bytes.split`` has it."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, SPACES).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        text.count(b"!"),
    )


def measurements(text: Column) -> Column:
    """A struct of ``MEASURES``."""

    def batch(texts: pa.Array) -> pa.Array:
        rows = [measure(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts.cast(pa.large_binary())]
        columns = zip(*rows, strict=True) if rows else [[] for _ in MEASURES]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))

    kind = f"struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>"
    return F.arrow_udf(batch, kind).asNondeterministic()(text)


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``quality``: the measurements and ``failed``, one bit per rule.

    A column ``quality`` that the table already has is replaced.
    """
    failed = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES.values()):
        failed = failed + F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
    judged = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "quality")).alias("_doc"), measurements(docs[text]).alias("_m"))
    judged = judged.select("_doc", "_m.*").withColumn("failed", failed)
    return judged.select("_doc.*", F.struct(*MEASURES, "failed").alias("quality"))


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: Column | str = "quality.failed") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rows it fails, and rows that only it rejects.

    Rows are first counted by their failure bits (at most one group per
    combination of rules), so the ledger is aggregated before any shuffle.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("quality.failed").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(1 << bit).cast("bigint").alias("bit"))
            for bit, rule in enumerate(RULES)
            if mask >> bit & 1
        )
    )
    each = patterns.select("bits", "count", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed_rows"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"),
    )
