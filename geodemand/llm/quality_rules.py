"""Quality rules as a ledger: measure once, decide later.

``rule_ledger`` reads every text once and stores its measurements together with
one bit for each rule that it fails. A policy is a set of rules, so a new
version of it, or the effect of leaving a rule out, is a bitwise operation on
the stored bits and never reads a text again.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from geodemand.llm.words import Words, covered, mix, totals, with_columns

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_capitals long"
)

#: What a text fails, over its measurements. A rule's place is its bit: append, never reorder.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)",
    "capitals": "100 * n_capitals > 40 * word_chars",
}

#: The rules each policy version applies.
POLICIES: dict[str, Sequence[str]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


def measure_texts(texts: list[bytes | None]) -> dict[str, np.ndarray]:
    """The measurements of each text; a null text counts as empty."""
    words = Words(texts)
    data, at, first = words.data, words.at, words.first
    n_lines, n_dup_lines = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        lines = [line for line in (text or b"").split(b"\n") if line.strip()]
        n_lines[i], n_dup_lines[i] = len(lines), len(lines) - len(set(lines))
    begins, hashes = words.windows(3)
    keys = hashes ^ mix(words.text_of_word()[begins].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return {
        "n_words": words.counts(),
        "word_chars": totals(words.inside & ((data & 0xC0) != 0x80), at),
        "n_symbols": totals(_SYMBOLS[data], at),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": totals(covered(len(words), begins[again], 3), first),
        "n_capitals": totals((data >= ord("A")) & (data <= ord("Z")), at),
    }


def rule_ledger(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with each text's measurements and ``failed_rules``, one bit per failed rule.

    Words stand between ASCII white space. A line counts as repeated if it has
    a word and equals an earlier line. ``n_repeat_words`` counts the words in
    three-word runs that the text has twice or more. A null or empty text
    measures zero everywhere and fails only ``few_words``. Repeated rows are
    judged one by one; input columns named like a measurement are replaced.
    """
    measured = with_columns(docs, text, MEASURES, measure_texts, keep_text)
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed.cast("long"))


def policy_mask(rules: Sequence[str]) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in set(rules))


def fails(rules: Sequence[str]) -> Column:
    """Whether a ledger row fails any of ``rules``."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(rules)).cast("long")) != 0


def ablations(ledger: DataFrame, policies: Mapping[str, Sequence[str]] = POLICIES) -> DataFrame:
    """For each policy and rule: texts rejected, texts failing the rule, and texts only that rule rejects.

    The ledger is first counted by its distinct bit sets, so it is read once
    and at most ``2 ** len(RULES)`` rows travel, however many texts it holds.
    """
    sets = ledger.groupBy("failed_rules").count()
    rows = [
        F.struct(
            F.lit(version).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(policy_mask(rules)).cast("long").alias("mask"),
            F.lit(policy_mask([rule])).cast("long").alias("bit"),
        )
        for version, rules in policies.items()
        for rule in rules
    ]
    hit = F.col("failed_rules").bitwiseAND(F.col("r.mask"))
    return (
        sets.withColumn("r", F.explode(F.array(*rows)))
        .groupBy("r.policy", "r.rule")
        .agg(
            F.sum(F.when(hit != 0, F.col("count")).otherwise(0)).alias("rejected"),
            F.sum(F.when(hit.bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing_rule"),
            F.sum(F.when(hit == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_by_rule_alone"),
        )
    )
