"""Sentence-based licence detection using native Spark functions.

Each normalised sentence is mapped to the IDs of the licence sentence patterns it matches, and ordered rules then
match sequences of IDs (German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files", 2010). Licence terms that match no rule are reported as unknown.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwake.llm.decisions import temp_column_name
from logwake.llm.expressions import sanitise_text, evaluate_once
from logwake.llm.licence_rules import (
    LICENCE_KEYWORDS,
    NEGATION_PATTERN,
    FAMILIES,
    PREAMBLE,
    RULES,
    SENTENCE_PATTERNS,
    LICENCE_STATEMENT_PATTERN,
    LicenceRule,
)
from logwake.operators.columns import with_computed_columns

UNKNOWN = "unknown"

# A single line break does not end a sentence, because notices are usually wrapped. Split at closing punctuation
# (except in "v. 2"), at a colon before a list of conditions, at a line with no alphanumerics, and before a licence tag.
_SENTENCE_BREAK = r"(?<!\bv)[.!?]\s|:(?<=conditions:|met:|restrictions:)\s|\n[^\p{L}\p{N}\n]*+(?:\n|(?=spdx-|licen[cs]e:))"
_TAG_LINE = r"((?:spdx-license-identifier|licen[cs]e):[^\n]*)"


def scan_licences(
    documents: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    cues: Sequence[str] = LICENCE_KEYWORDS,
) -> DataFrame:
    """Add ``sentence_ids``, ``licences``, and the most restrictive ``licence`` with its ``family``.

    Licences are deduplicated and listed in rule order, which also breaks ties. Sentence IDs that no rule consumes
    add the licence ``unknown``. A text with no notice, including a null or empty text, gets empty arrays, a null
    licence and the family ``none``. Each row is scanned independently and in full, without a shuffle. Sentences
    are prefiltered on the lowercase keywords in ``cues``, so custom patterns may need additional keywords.
    """
    ids_col = temp_column_name()
    matches_col = temp_column_name()
    tagged = with_computed_columns(
        documents,
        **{ids_col: _match_sentence_ids(F.lower(sanitise_text()), patterns, cues)},
    )
    matched = with_computed_columns(
        tagged, **{matches_col: _match_rules(F.col(ids_col), rules)}
    )

    max_strictness = F.array_max(F.col(matches_col)["strictness"])
    strictest_rule = F.when(
        F.size(matches_col) > 0,
        F.filter(matches_col, lambda rule: rule["strictness"] == max_strictness)[0],
    )
    output_columns = {
        "sentence_ids": F.col(ids_col),
        "licences": F.array_distinct(F.col(matches_col)["licence"]),
        "licence": strictest_rule["licence"],
        "family": F.coalesce(strictest_rule["family"], F.lit("none")),
    }
    return matched.withColumns(output_columns).drop(ids_col, matches_col)


def _match_sentence_ids(
    lowercase_text: Column, patterns: Mapping[str, str], cues: Sequence[str]
) -> Column:
    def has_keyword(text: Column) -> Column:
        return reduce(or_, map(text.contains, cues))

    def classify_sentence(sentence: Column) -> Column:
        def matches(pattern: str) -> Column:
            return sentence.rlike(rf"\b(?:{pattern})\b")

        known_ids = F.array_compact(
            F.array(
                *(F.when(matches(pattern), name) for name, pattern in patterns.items())
            )
        )
        unknown = F.array(F.lit(UNKNOWN))
        return F.when(matches(NEGATION_PATTERN), unknown).otherwise(
            evaluate_once(
                known_ids,
                lambda ids: F.when(
                    (F.size(ids) == 0) & matches(LICENCE_STATEMENT_PATTERN), unknown
                ).otherwise(ids),
            )
        )

    def extract_ids(text: Column) -> Column:
        sentences = F.split(F.regexp_replace(text, _TAG_LINE, "$1\n"), _SENTENCE_BREAK)
        ids = F.flatten(
            F.transform(
                F.transform(F.filter(sentences, has_keyword), _normalise_sentence),
                classify_sentence,
            )
        )
        return F.when(has_keyword(text), ids).otherwise(F.array())

    return evaluate_once(lowercase_text, extract_ids)


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _match_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the matching rules in order. IDs are encoded as ``<a><b>`` so that sequences match as substrings."""

    def to_struct(rule: LicenceRule) -> Column:
        return F.struct(
            F.lit(rule.licence).alias("licence"),
            F.lit(rule.family).alias("family"),
            F.lit(FAMILIES.index(rule.family)).alias("strictness"),
            F.lit("".join(f"<{name}>" for name in rule.sentences)).alias("sequence"),
        )

    def build_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = acc["rest"]
        for sequence in (
            F.concat(F.lit(f"<{PREAMBLE}>"), rule["sequence"]),
            rule["sequence"],
        ):
            remaining = F.replace(remaining, sequence, F.lit(" "))
        is_match = acc["rest"].contains(rule["sequence"])
        return F.when(
            is_match, build_state(remaining, F.concat(acc["found"], F.array(rule)))
        ).otherwise(acc)

    def finalise_matches(acc: Column) -> Column:
        with_unknown = F.concat(
            acc["found"], F.array(to_struct(LicenceRule(UNKNOWN, UNKNOWN, ())))
        )
        return F.when(acc["rest"].contains("<"), with_unknown).otherwise(acc["found"])

    no_matches = F.array().cast(
        "array<struct<licence string, family string, strictness int, sequence string>>"
    )
    encoded_ids = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    matches = F.aggregate(
        F.array(*map(to_struct, rules)),
        build_state(encoded_ids, no_matches),
        apply_rule,
        finalise_matches,
    )
    return F.when(F.size(ids) > 0, matches).otherwise(no_matches)
