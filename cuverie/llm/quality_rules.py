"""Heuristic quality rules, kept as a ledger of failure bits.

Reading the texts is the costly part, so ``ledger`` does it once and records every measurement and one bit per rule.
Store that, and any policy can be applied, compared or ablated later by bitwise operations alone. Everything here is a
built-in expression, and no text is shuffled.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cuverie.functions.sql import to_columns, literal, literal_list, named
from cuverie.llm.columns import pack_row, unpack_row, words

_NGRAM_SIZE = 3

# A text's windows with their positions. Sorting puts equal ones side by side, so long texts cost n log n.
_SORTED_NGRAMS = f"""sort_array(transform(
    slice(words, {_NGRAM_SIZE}, size(words)),
    (last, i) -> struct(xxhash64(words[i], words[i + 1], last) AS content, i AS start)))"""
_REPEATED_NGRAMS = "filter(windows, (w, i) -> w.content IN (get(windows, i - 1).content, get(windows, i + 1).content))"
_REPEATED_POSITIONS = f"flatten(transform({_REPEATED_NGRAMS}, w -> sequence(w.start, w.start + {_NGRAM_SIZE - 1})))"

# What is counted in each text. ``lines`` are those that hold a word, and ``trimmed`` lack the white space around them.
METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": f"size(array_distinct({_REPEATED_POSITIONS}))",
    "n_lines": "size(lines)",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_letterless_words": r"regexp_count(concat(' ', text), r'\s[^\s\p{L}]++(?!\S)')",
    "n_bullet_lines": "size(filter(trimmed, line -> left(line, 1) IN ('-', '*', '•', '‣', '◦')))",
    "n_ellipsis_lines": "size(filter(trimmed, line -> endswith(line, '...') OR endswith(line, '…')))",
    "n_finished_lines": "size(filter(trimmed, line -> contains('.!?\"»”。！？', right(line, 1))))",
}

# When each rule fails. A rule's bit is its place here, so new rules go at the end and stored ledgers stay readable.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}
RULE_BITS = {name: 1 << place for place, name in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum(RULE_BITS[name] for name in set(rules))


def decode_rule_mask(bits: str) -> str:
    """The names of the rules whose bits are set."""
    return f"filter(array({literal_list(RULES)}), (name, place) -> getbit({bits}, place) = 1)"


@dataclass(frozen=True)
class QualityPolicy:
    """Accepts a document that fails no ``fatal`` rule and at most ``tolerated`` of the ``minor`` ones."""

    version: int
    fatal: Sequence[str]
    minor: Sequence[str] = ()
    tolerated: int = 0

    def accepts(self, bits: str = "failed_bits") -> str:
        return f"(({bits}) & {build_rule_mask(self.fatal)} = 0 AND bit_count(({bits}) & {build_rule_mask(self.minor)}) <= {self.tolerated})"


# A published version never changes, so that a corpus can be rebuilt from its ledger.
POLICIES = (
    QualityPolicy(1, fatal=("too_short", "repetitive")),
    QualityPolicy(
        2,
        fatal=("too_short", "repetitive", "symbol_heavy", "shouting"),
        minor=(
            "odd_word_length",
            "repeated_lines",
            "few_letters",
            "bullet_list",
            "trailing_off",
            "unfinished_lines",
        ),
        tolerated=2,
    ),
)
BASE_POLICY = POLICIES[0]
CURRENT_POLICY = POLICIES[-1]


def _evaluate_rules(docs: DataFrame) -> DataFrame:
    """The packed documents with their measurements and ``failed_bits``."""
    trim = "btrim(line, " + literal(" \t\v\f\r") + ")"
    lines = f"filter(split(text, '\\n'), line -> {trim} <> '')"
    parts = pack_row(docs, text="coalesce(text, '')").withColumns(
        to_columns(words=words("text"), lines=lines)
    )
    parts = parts.withColumns(
        to_columns(windows=_SORTED_NGRAMS, trimmed=f"transform(lines, line -> {trim})")
    )
    figures = ", ".join(f"bigint({sql}) AS {name}" for name, sql in METRICS.items())
    # A generator keeps the optimizer from copying the measurements into later filters and so taking them again.
    measured = parts.selectExpr("row", f"inline(array(struct({figures})))")
    bits = " | ".join(
        f"if({fails}, {RULE_BITS[name]}L, 0L)" for name, fails in RULES.items()
    )
    return measured.withColumns(to_columns(failed_bits=bits))


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``MEASUREMENTS`` of each text and ``failed_bits``, which has the bit of each rule that it fails.

    A null or empty text measures 0 throughout and fails only ``too_short``. No text is too long, and a measurement
    exactly at a limit passes. Rows are judged one by one, so null ids, repeated rows and empty tables are nothing
    special. Other columns pass through, unless a result has their name and replaces them.
    """
    return unpack_row(
        _evaluate_rules(docs), **{name: name for name in (*METRICS, "failed_bits")}
    )


def apply_policy(
    entries: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the rows of a ledger."""
    return entries.withColumns(
        to_columns(kept=policy.accepts(), policy_version=str(policy.version))
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """The rows that the policy accepts, exactly as they were given."""
    return unpack_row(_evaluate_rules(docs).where(policy.accepts()))


def compute_rule_ablation(
    entries: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """What each rule costs under each policy, from a ledger. An empty ledger gives no rows.

    ``regained_docs`` and ``regained_words`` would be accepted if this rule alone were lifted. ``always_with`` names the
    rules that all of its failures fail too, which make it redundant, and ``ever_with`` those that any of them fails.
    """
    patterns = entries.groupBy("failed_bits").agg(
        *named(docs="count(*)", words="sum(n_words)")
    )
    cases = ", ".join(
        f"""struct({policy.version} AS policy_version, {literal(rule)} AS rule, {RULE_BITS[rule]}L AS bit,
            {policy.accepts()} AS kept, {policy.accepts(f"failed_bits & ~{RULE_BITS[rule]}")} AS kept_without)"""
        for policy in policies
        for rule in (*policy.fatal, *policy.minor)
    )
    other_failures = "if(failed_bits & bit = 0, NULL, failed_bits & ~bit)"
    per_rule = patterns.selectExpr("*", f"inline(array({cases}))").groupBy(
        "policy_version", "rule"
    )
    return per_rule.agg(
        *named(
            kept_docs="sum(if(kept, docs, 0))",
            failing_docs="sum(if(failed_bits & bit = 0, 0, docs))",
            regained_docs="sum(if(kept_without AND NOT kept, docs, 0))",
            regained_words="sum(if(kept_without AND NOT kept, words, 0))",
            always_with=decode_rule_mask(f"bit_and({other_failures})"),
            ever_with=decode_rule_mask(f"bit_or({other_failures})"),
        )
    )
