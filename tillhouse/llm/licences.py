"""Detect licences by sentence matching, in a single scan using built-in expressions and no shuffle.

Each text is split into sentences. Those containing a licence keyword are normalised and mapped to the ids of known
licence sentences, and rules are matched in order against the id sequence. This distinguishes BSD variants by their
clauses and avoids treating a mere mention of a licence as a grant. See German et al., "A Sentence-Matching
Method for Automatic License Identification of Source Code Files" (2010).
"""

import operator
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.licence_rules import (
    COPYLEFT,
    LICENCE_KEYWORDS,
    PERMISSIVE,
    PREAMBLE,
    RESTRICTED,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from tillhouse.llm.support.columns import let, named, unique_column_name
from tillhouse.operators.partitioning import with_optimizer_barrier

UNKNOWN = "unknown"

# A single line break doesn't end a sentence, since licence headers are wrapped. Nor does the full stop in "v. 2.0".
_SENTENCE_END_PATTERN = r"(?:[!?]|\.(?<!\b[vV]\.))\s|\n[ \t\r#*/;-]*\n"
_NORMALIZATION_STEPS = (
    ("licenc", "licens"),
    ("©", " c "),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))v(?:ersion)? *(?=\d)|\.0\b", " "),
    (" +", " "),
)
_NOT_NEGATED_PATTERN = "(?<! not| never| no longer| not be| isn t)"
_KINDS_BY_STRICTNESS = [PERMISSIVE, COPYLEFT, RESTRICTED]


def _contains_keyword(lower_text: Column, keywords: Sequence[str]) -> Column:
    return reduce(operator.or_, (lower_text.contains(keyword) for keyword in keywords))


def _normalize_sentence(sentence: Column) -> Column:
    padded = concat(lit(" "), sentence, lit(" "))
    return reduce(
        lambda text, step: regexp_replace(text, *step), _NORMALIZATION_STEPS, padded
    )


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids matched in a normalised sentence, in order. Lines without a full stop can yield several ids."""
    matches = [
        struct(
            regexp_instr(sentence, lit(f"{_NOT_NEGATED_PATTERN} {pattern} ")).alias(
                "at"
            ),
            lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    fallback = when(sentence.contains(" licens"), array(lit(UNKNOWN))).otherwise(
        array()
    )
    sentence_ids = sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))[
        "name"
    ]
    return let(sentence_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback))


def extract_licence_sentences(
    text: Column,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> Column:
    """Return a text's licence sentence ids in order, with `UNKNOWN` for unmatched sentences that mention licences."""

    def extract_ids(lower_text: Column) -> Column:
        candidates = F.filter(
            split(lower_text, _SENTENCE_END_PATTERN),
            lambda sentence: _contains_keyword(sentence, keywords),
        )
        ids = transform(
            transform(candidates, _normalize_sentence),
            lambda sentence: _match_sentence_ids(sentence, patterns),
        )
        return when(_contains_keyword(lower_text, keywords), flatten(ids)).otherwise(
            array()
        )

    return let(lower(text), extract_ids)


def _sequence_pattern(names: Sequence[str]) -> str:
    return "".join(
        f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
        for name in names
    )


def _rule_pattern(rule: LicenceRule) -> str:
    return f"(?:{_sequence_pattern(PREAMBLE)})?{_sequence_pattern(rule.sentences)}"


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the indices of the matching rules. Each rule sees only the sentences not consumed by earlier rules."""
    empty_array = array().cast("array<int>")
    patterns = lit([_rule_pattern(rule) for rule in rules])

    def apply_rule(state: Column, rule_idx: Column) -> Column:
        remaining = regexp_replace(state["left"], patterns[rule_idx], lit("<>"))
        next_state = struct(
            remaining.alias("left"),
            concat(state["found"], array(rule_idx)).alias("found"),
        )
        return when(
            regexp_like(state["left"], patterns[rule_idx]), next_state
        ).otherwise(state)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    # Collapse consecutive preambles from multiple copyright holders into one.
    collapsed = regexp_replace(sequence, f"({_sequence_pattern(PREAMBLE)})++", "$1")
    initial_state = struct(collapsed.alias("left"), empty_array.alias("found"))
    rule_indices = aggregate(
        F.sequence(lit(0), lit(len(rules) - 1)), initial_state, apply_rule
    )["found"]
    return when(size(sentence_ids) > 0, rule_indices).otherwise(empty_array)


def scan_licences(
    docs: DataFrame,
    text_column: str = "text",
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Add the ordered `licence_sentences`, the sorted distinct `licences` and a `licence_kind` to each row.

    The kind is the strictest of `permissive`, `copyleft` and `restricted` among the detected licences. It is `unknown`
    if there are licence sentences but no rule matches, and `none` if there are no licence sentences, as with null or
    empty text. Rows are processed independently, so duplicate rows get the same result and an empty input produces an
    empty result. Existing columns with the output names are overwritten, and all others are preserved. Each sentence
    in `patterns` must contain one of the `keywords`.
    """
    scan_column = unique_column_name(docs, "scan")
    licence_names = lit([rule.licence for rule in rules])
    strictness = lit([_KINDS_BY_STRICTNESS.index(rule.kind) for rule in rules])
    scan_result = let(
        extract_licence_sentences(named(text_column), patterns, keywords),
        lambda ids: struct(
            ids.alias("sentences"), _match_rules(ids, rules).alias("rules")
        ),
    )
    sentence_ids = col(scan_column)["sentences"]
    rule_indices = col(scan_column)["rules"]
    strictest = get(
        lit(_KINDS_BY_STRICTNESS),
        array_max(transform(rule_indices, lambda idx: strictness[idx])),
    )
    new_columns = {
        "licence_sentences": sentence_ids,
        "licences": sort_array(
            array_distinct(transform(rule_indices, lambda idx: licence_names[idx]))
        ),
        "licence_kind": coalesce(
            strictest, when(size(sentence_ids) > 0, UNKNOWN).otherwise("none")
        ),
    }
    return (
        docs.withColumn(scan_column, with_optimizer_barrier(scan_result))
        .withColumns(new_columns)
        .drop(scan_column)
    )
