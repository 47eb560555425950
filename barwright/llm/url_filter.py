"""Allow or block URLs using rules and character n-gram models trained on rule-labelled URLs.

One variable-order Markov model is trained on allowed URLs and another on blocked URLs. A URL that
matches no rule is classified by its per-character log-likelihood ratio, calibrated on held-out
labelled URLs. Implemented entirely with DataFrame expressions, aggregations and joins.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.columns import left_join_null_safe
from barwright.session import stage_as_parquet

# The alphabet is lowercased printable ASCII with all digits mapped to 0, plus an end marker and a
# placeholder for other characters. This bounds model size regardless of the number of URLs.
_START, _END, _OTHER = "\x02", "\x03", "\x01"
_ALPHABET_SIZE = len(string.ascii_lowercase + string.punctuation + "0" + _END + _OTHER)
_VERDICTS = ("allow", "block")
_CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """A verdict for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    max_order: int = 5,
    min_context: int = 3,
    block_above: float = 0.5,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance``.

    The longest matching rule applies; ties prefer the longer host, then block over allow. An
    unmatched URL is blocked if its ``block_chance`` exceeds ``block_above``. ``log_ratio`` is the
    mean natural log-likelihood under the block model minus that under the allow model. The models
    use every context of up to ``max_order`` characters seen at least ``min_context`` times.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule; null is
    scored as an empty string. URLs are deduplicated for training and never truncated. Training
    requires both allowed and blocked examples; otherwise ``block_chance`` is null and unmatched
    URLs are allowed. Other columns pass through unless they share a name with an added column.
    Empty input returns no rows.
    """
    url = F.coalesce("url", F.lit(""))
    urls = apply_rules(pages.select(url.alias("url")).distinct(), rules)
    urls = stage_as_parquet(urls.withColumn("key", F.xxhash64("url")))
    is_held_out = F.pmod("key", F.lit(_CALIBRATION_FOLDS)) == 0
    ngrams = urls.select(
        "key", "verdict", is_held_out.alias("held_out"), _grams(max_order)
    )
    counts = stage_as_parquet(ngrams.groupBy("gram", "verdict", "held_out").count())

    def score_urls(score_filter: Column, train_filter: Column) -> DataFrame:
        target_ngrams = counts.where(score_filter).select("gram").distinct()
        ratios = stage_as_parquet(
            _ngram_log_ratios(
                target_ngrams, counts.where(train_filter), max_order, min_context
            )
        )
        char_ratios = ngrams.where(score_filter).join(ratios, "gram")
        return char_ratios.groupBy("key", "verdict").agg(
            F.avg("ratio").alias("log_ratio")
        )

    is_labelled = F.col("verdict").isNotNull()
    held_out_scores = score_urls(
        is_labelled & F.col("held_out"), train_filter=is_labelled & ~F.col("held_out")
    )
    has_both_classes = counts.where(is_labelled).select(
        "verdict"
    ).distinct().count() == len(_VERDICTS)
    block_probability = (
        _calibrated_probability(held_out_scores)
        if has_both_classes
        else F.lit(None).cast("double")
    )
    predicted_verdict = F.when(F.col("block_chance") > block_above, "block").otherwise(
        "allow"
    )
    classified = (
        urls.join(
            score_urls(F.lit(True), train_filter=is_labelled).drop("verdict"), "key"
        )
        .withColumn("block_chance", block_probability)
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
    )
    return left_join_null_safe(pages, stage_as_parquet(classified.drop("key")), url=url)


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path``, plus ``rule`` and ``verdict`` (null if no rule matches)."""
    host = _ascii_lower(
        F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit(""))
    )
    path = F.coalesce(F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1), F.lit(""))
    decision = F.when(F.lit(False), F.array(F.lit(""), F.lit("")))
    for rule in sorted(
        rules, key=lambda r: (len(r.host + r.path), len(r.host), r), reverse=True
    ):
        if rule.verdict not in _VERDICTS or not rule.host:
            raise ValueError(
                f"A rule needs a host and one of the verdicts {_VERDICTS}: {rule}"
            )
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        outcome = F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        decision = decision.when(
            in_domain & F.col("path").startswith(rule.path), outcome
        )
    parsed_urls = urls.withColumns({"host": host, "path": path})
    return parsed_urls.withColumns({"rule": decision[0], "verdict": decision[1]})


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _grams(max_order: int) -> Column:
    """Emit one ``gram`` per URL character and end marker, with ``max_order`` preceding symbols."""
    symbols = F.regexp_replace(_ascii_lower(F.col("url")), "[^!-~]", _OTHER)
    symbols = F.regexp_replace(symbols, "[1-9]", "0")
    padded = F.concat(F.lit(_START * max_order), symbols, F.lit(_END))
    ngram_pattern = F.lit(f"(?=(.{{{max_order + 1}}}))")
    return F.explode(F.regexp_extract_all(padded, ngram_pattern)).alias("gram")


def _ngram_log_ratios(
    target_ngrams: DataFrame, counts: DataFrame, max_order: int, min_context: int
) -> DataFrame:
    """Return the block-to-allow log-likelihood ``ratio`` for each target ``gram``.

    Witten-Bell smoothing interpolates each order with the one below, starting from the uniform
    distribution. The lower order is weighted by the number of distinct symbols observed after the
    context.
    """
    order = F.explode(F.sequence(F.lit(0), F.lit(max_order))).alias("order")
    suffix = F.right("gram", F.col("order") + 1)
    context = F.left("ending", F.length("ending") - 1)
    suffix_counts = stage_as_parquet(
        counts.select("*", order)
        .groupBy(suffix.alias("ending"))
        .agg(
            *(
                F.sum(F.when(F.col("verdict") == v, F.col("count"))).alias(v)
                for v in _VERDICTS
            )
        )
    )
    context_counts = suffix_counts.groupBy(context.alias("context")).agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in _VERDICTS),
        *(F.count(verdict).alias(f"{verdict}_kinds") for verdict in _VERDICTS),
    )
    order_stats = F.struct("order", *_VERDICTS, *context_counts.columns[1:])
    ngram_stats = (
        target_ngrams.select("gram", order)
        .withColumn("ending", suffix)
        .withColumn("context", context)
        .join(suffix_counts, "ending", "left")
        .join(stage_as_parquet(context_counts), "context", "left")
        .groupBy("gram")
        .agg(F.sort_array(F.collect_list(order_stats)).alias("orders"))
    )

    def estimate_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, stats: Column) -> Column:
            total = stats[f"{verdict}_total"]
            n_distinct = stats[f"{verdict}_kinds"]
            smoothed = (
                F.coalesce(stats[verdict], F.lit(0)) + n_distinct * lower_order_prob
            ) / (total + n_distinct)
            return F.when(total >= min_context, smoothed).otherwise(lower_order_prob)

        return F.aggregate("orders", F.lit(1 / _ALPHABET_SIZE), interpolate)

    return ngram_stats.select(
        "gram",
        F.ln(estimate_probability("block") / estimate_probability("allow")).alias(
            "ratio"
        ),
    )


def _calibrated_probability(held_out_scores: DataFrame) -> Column:
    """Return the block probability given ``log_ratio``, assuming equal priors.

    Uses the logistic curve implied by normally distributed scores with equal variance in both
    classes. Falls back to the uncalibrated ratio if the held-out URLs are too few to separate
    the classes.
    """
    moments = (
        held_out_scores.groupBy("verdict")
        .agg(F.avg("log_ratio"), F.var_pop("log_ratio"))
        .collect()
    )
    slope, midpoint = 1.0, 0.0
    if len(moments) == len(_VERDICTS):
        (_, allowed_mean, allowed_variance), (_, blocked_mean, blocked_variance) = (
            sorted(moments)
        )
        variance = (allowed_variance + blocked_variance) / 2
        if blocked_mean > allowed_mean and variance > 1e-12:
            slope = (blocked_mean - allowed_mean) / variance
            midpoint = (blocked_mean + allowed_mean) / 2
    return 1 / (1 + F.exp(slope * (midpoint - F.col("log_ratio"))))
