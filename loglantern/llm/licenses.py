"""Licence detection by sentence matching, in a single shuffle-free pass of Spark SQL functions.

Sentences are normalised and mapped to the ids of known licence sentences; ordered rules then match the
sequence of ids. The approach follows German, Manabe and Inoue, "A Sentence-Matching Method for
Automatic License Identification of Source Code Files" (ASE 2010).
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglantern.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    FALLBACK,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from loglantern.llm.text import document_id, document_text

# A sentence ends at a blank line, or at a full stop that is not inside a word or number and does not follow "v".
# A single line break is not a boundary, since licence headers are line-wrapped.
SENTENCE_END_PATTERN = r"\.(?![a-z0-9])(?<!\bv\.)|\n[ \t\r]*\n"

# A match is negated if it follows one of these terms with at most one word in between.
NEGATION_PATTERN = r" (?:not|never|no longer)(?: \w+)?$"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the sorted ``licenses``, their most restrictive ``category`` and ``sentence_ids`` per row.

    If no rule matches, the category is ``unknown`` for texts that mention a licence and ``none`` for all others,
    including null or empty texts. Texts are never truncated, and matching ignores case, line wrapping, comment
    markers and other punctuation. When several rules match the same sentence, the first takes precedence. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    lowercased = docs.select(document_id(), F.lower(document_text()).alias("text"))
    candidates = F.transform(
        F.filter(F.split("text", SENTENCE_END_PATTERN), _has_license_keyword),
        _normalise_sentence,
    )
    sentences = F.when(_has_license_keyword(F.col("text")), candidates).otherwise(
        F.array()
    )
    with_sentences = lowercased.select("doc_id", sentences.alias("sentences"))

    with_sentence_ids = with_sentences.select(
        "doc_id",
        F.flatten(F.transform("sentences", _extract_sentence_ids)).alias(
            "sentence_ids"
        ),
        F.exists("sentences", lambda sentence: sentence.contains(" license")).alias(
            "mentions_license"
        ),
    )
    with_matches = with_sentence_ids.withColumn(
        "matches", _match_rules(F.col("sentence_ids"), rules)
    )

    categories = F.array_intersect(F.lit(list(CATEGORIES)), "matches.category")
    default_category = F.when(
        F.col("mentions_license") | (F.size("sentence_ids") > 0), "unknown"
    ).otherwise("none")
    return with_matches.select(
        "doc_id",
        F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        F.coalesce(F.get(categories, 0), default_category).alias("category"),
        "sentence_ids",
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LICENSE_KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    """Pad with spaces, collapse non-alphanumeric runs to one space, and replace "licence" with "license"."""
    collapsed = F.regexp_replace(
        F.concat(F.lit(" "), sentence, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    return F.replace(collapsed, F.lit("licence"), F.lit("license"))


def _extract_sentence_ids(sentence: Column) -> Column:
    """Return the ids of the non-negated pattern matches in a sentence, ordered by position.

    There can be several, because a heading or a missing full stop merges sentences.
    """

    def is_valid_match(match: Column) -> Column:
        return (match["place"] > 0) & ~F.left(sentence, match["place"] - 1).rlike(
            NEGATION_PATTERN
        )

    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(f" {pattern} ")).alias("place"),
            F.lit(name).alias("name"),
        )
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    return F.sort_array(F.filter(F.array(*matches), is_valid_match))["name"]


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence ids, encoded as one string. Each rule consumes the ids it matches."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        fields = rule._asdict() | {
            "sentences": "".join(f"<{name}>" for name in rule.sentences)
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def make_state(remaining: Column, matches: Column) -> Column:
        return F.struct(remaining.alias("unused"), matches.alias("matches"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.replace(acc["unused"], rule["sentences"], F.lit("-"))
        updated = make_state(remaining, F.concat(acc["matches"], F.array(rule)))
        return F.when(remaining == acc["unused"], acc).otherwise(updated)

    def finish(acc: Column) -> Column:
        fallback_matches = F.filter(
            fallback, lambda rule: acc["unused"].contains(rule["sentences"])
        )
        return F.when(F.size(acc["matches"]) > 0, acc["matches"]).otherwise(
            fallback_matches
        )

    fallback = F.array(rule_to_struct(FALLBACK))
    no_matches = F.slice(fallback, 1, 0)
    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    matches = F.aggregate(
        F.array(*map(rule_to_struct, rules)),
        make_state(encoded_ids, no_matches),
        apply_rule,
        finish,
    )
    return F.when(F.size(sentence_ids) > 0, matches).otherwise(no_matches)
