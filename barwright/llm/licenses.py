"""Licence detection by sentence matching, using only DataFrame expressions and no shuffle.

Follows German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification
of Source Code Files" (2010): split a text into sentences, keep those with a legal keyword,
normalise them, map them to the ids of known sentences, and match the sequence of ids against
ordered rules.
"""

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm import license_catalog as catalog
from barwright.llm.columns import temp_column_name

_SENTENCE_END = r"(?<!\bv|\bver|\binc|\bltd|\be\.g|\bi\.e)[.!?]\s|\n[ \t\r*#/;-]*+\n"

# Regex replacements, applied in order, that normalise a lowercase sentence for catalogue matching.
_NORMALISATION = (
    ("licenc", "licens"),
    ("©", " © "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.©]+|^|$", " "),
    (r"(?: (?:version|ver|v) ?|(?<=gpl)v ?)(?=\d)", " v"),
    (r"(?<=\d)\.0(?= )", ""),
    (" creative ?commons(?: org licenses)?(?= )", " cc"),
    ("(?<=cc) attribution(?= )", " by"),
    (" non ?commercial(?= )", " nc"),
    (" no ?deriv(?:s|atives|ative works)(?= )", " nd"),
    (" share ?alike(?= )", " sa"),
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each row's full ``text`` and add ``sentence_ids``, ``licenses`` and ``license_kind``.

    ``sentence_ids`` lists the matched sentences in order, with ``unknown`` for any that mentions a
    licence but matches no pattern. ``licenses`` holds the distinct licence names matched by the
    rules, in order of appearance. ``license_kind`` is the first of ``license_catalog.KINDS`` among
    those licences, falling back to ``unknown`` if there is any licence sentence, else ``none``.

    Null and empty texts get empty arrays and the kind ``none``. Rows are scanned independently, so
    duplicate rows and null ids need no special handling. Other columns pass through unless they
    share a name with an added column. Empty input returns no rows.
    """
    temp_col = temp_column_name()
    lower_text = F.lower(F.coalesce("text", F.lit("")))
    sentences = F.when(_has_keyword(F.col(temp_col)), F.split(temp_col, _SENTENCE_END))
    candidates = F.filter(sentences, _has_keyword)
    ids = F.flatten(
        F.transform(F.transform(candidates, _normalise_sentence), _sentence_ids)
    )
    return (
        docs.withColumn(temp_col, lower_text)
        .withColumn("sentence_ids", F.coalesce(ids, F.array()))
        .withColumn("licenses", _match_licenses(F.col("sentence_ids")))
        .withColumn(
            "license_kind",
            _classify_license_kind(F.col("licenses"), F.col("sentence_ids")),
        )
        .drop(temp_col)
    )


def _has_keyword(text: Column) -> Column:
    """Check for any keyword by substring search, several times faster than a regex alternation."""
    return reduce(operator.or_, map(text.contains, catalog.KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALISATION:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _sentence_ids(sentence: Column) -> Column:
    """Return the ids a sentence matches, by position. A multi-clause sentence can match several."""

    def find_matches(patterns: Mapping[str, str], start: Column) -> Column:
        suffix = F.substr(sentence, start)
        matches = (
            F.struct(
                (start + F.regexp_instr(suffix, F.lit(f" {pattern} "))).alias("place"),
                F.lit(name).alias("id"),
            )
            for name, pattern in patterns.items()
        )
        return F.filter(F.array(*matches), lambda match: match["place"] > start)

    def find_granted_names(grant_pos: Column) -> Column:
        is_granted = (grant_pos > 0) & ~sentence.rlike(catalog.DENIAL)
        return F.when(is_granted, find_matches(catalog.NAMES, grant_pos)).otherwise(
            F.array()
        )

    name_matches = _evaluate_once(
        F.regexp_instr(sentence, F.lit(catalog.GRANT)), find_granted_names
    )
    ids = F.sort_array(
        F.concat(find_matches(catalog.SENTENCES, F.lit(1)), name_matches)
    )["id"]
    fallback = F.when(
        sentence.contains(" licens"), F.array(F.lit("unknown"))
    ).otherwise(F.array())
    return _evaluate_once(ids, lambda x: F.when(F.size(x) > 0, x).otherwise(fallback))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda.
    """
    return F.transform(F.array(value), func)[0]


def _match_licenses(sentence_ids: Column) -> Column:
    """Apply the rules in order, replacing matched ids with ``<name>``; return the distinct names."""
    joined_ids = F.concat(F.array_join(sentence_ids, ";"), F.lit(";"))
    sequence = F.when(F.size(sentence_ids) > 0, joined_ids)
    for rule in catalog.RULES:
        sequence = F.regexp_replace(
            sequence, f"(?<![^;>]){rule.sequence}", f"<{rule.name}>"
        )
    names = F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>")))
    return F.coalesce(names, F.array())


def _classify_license_kind(licenses: Column, sentence_ids: Column) -> Column:
    kind_expr = F.when(F.size(sentence_ids) == 0, "none")
    for kind in catalog.KINDS:
        license_names = sorted(
            {rule.name for rule in catalog.RULES if rule.kind == kind}
        )
        kind_expr = kind_expr.when(
            F.arrays_overlap(licenses, F.lit(license_names)), kind
        )
    return kind_expr.otherwise("unknown")
