"""URL filtering with host and path rules, falling back to logistic regression if none matches.

Everything runs in the JVM, using column expressions and Spark ML.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    flatten,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillscope.support.workspace import cached

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NGRAM_LENGTHS = 3, 4, 5
_RULE_MATCH_SCHEMA = "struct<rule: string, verdict: string>"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with `path`."""

    verdict: str
    host: str
    path: str


class UrlClassifier(NamedTuple):
    """A logistic regression model with one weight per hash bucket of character n-grams."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, url: Column | str) -> Column:
        def compute_logit(weights: Column) -> Column:
            def add_weight(acc: Column, ngram: Column) -> Column:
                # Use the same bucket that `HashingTF` assigns to a long value.
                return acc + get(weights, pmod(F.hash(ngram), lit(len(self.weights))))

            return aggregate(_hash_ngrams(url), lit(self.intercept), add_weight)

        # A single JSON literal, parsed once, is much faster to build than one literal per weight.
        weights = from_json(
            lit(json.dumps([list(self.weights)])), "array<array<double>>"
        )
        return 1 / (1 + exp(-transform(weights, compute_logit)[0]))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase ASCII letters.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: Column | str) -> Column:
    """Extract the path, up to `?` or `#`. It is empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule, or null. Block wins ties.

    The rules compile to a single expression, which is suitable for up to a few hundred rules.
    """
    matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_MATCH_SCHEMA
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return coalesce(*matches, lit(None).cast(_RULE_MATCH_SCHEMA))


def label_urls_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `url` and `verdict` for pages that match a rule, as classifier training data."""
    verdict = match_longest_rule(url_host("url"), url_path("url"), rules).verdict
    return pages.select("url", verdict.alias("verdict")).filter("verdict IS NOT NULL")


def fit_url_classifier(
    labelled: DataFrame,
    per_class: int = 2000,
    num_buckets: int = 1 << 14,
    reg_param: float = 1e-3,
) -> UrlClassifier:
    """Train on a deterministic sample of at most `per_class` distinct `url`s per `verdict`.

    Rows with nulls or unknown verdicts are ignored. If either class is empty, nothing is blocked.
    """
    urls = labelled.select("url", "verdict").dropna().distinct()
    allowed, blocked = (
        urls.filter(col("verdict") == verdict)
        .orderBy(xxhash64("url"), "url")
        .limit(per_class)
        for verdict in (ALLOW, BLOCK)
    )
    examples = allowed.union(blocked).select(
        _hash_ngrams("url").alias("grams"),
        (col("verdict") == BLOCK).cast("int").alias("label"),
    )
    with cached(examples):
        if not all(
            examples.agg(*(count_if(col("label") == n) for n in (0, 1))).first()
        ):
            return UrlClassifier([0.0], float("-inf"))
        hashing_tf = HashingTF(
            numFeatures=num_buckets, inputCol="grams", outputCol="features"
        )
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=40, standardization=False
        )
        model = estimator.fit(hashing_tf.transform(examples))
    return UrlClassifier(
        model.coefficients.toArray().round(6).tolist(), model.intercept
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_score` columns derived from `url`.

    A matching rule sets the verdict; otherwise a URL is blocked if it scores at least `threshold`.
    A null URL or one without `://` has an empty host and path and falls back to the classifier.
    No rows are dropped, regardless of URL length. Existing columns with these five names are
    overwritten, and all others are preserved.
    """
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    rule_match = match_longest_rule(col("host"), col("path"), rules)
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return parsed.withColumn(
        "block_score", classifier.block_probability("url")
    ).withColumns(
        {
            "rule": rule_match.rule,
            "verdict": coalesce(rule_match.verdict, model_verdict),
        }
    )


def _hash_ngrams(url: Column | str) -> Column:
    """Hash the distinct character n-grams of the host and path, including boundary markers."""

    def hash_part(characters: Column, part_index: Column) -> Column:
        def hash_ngrams_at(_: Column, position: Column) -> Column:
            ngrams = (
                F.slice(characters, position + 1, length) for length in _NGRAM_LENGTHS
            )
            return array(*(xxhash64(part_index, ngram) for ngram in ngrams))

        return flatten(transform(characters, hash_ngrams_at))

    padded = (
        concat(lit("^"), extract(url), lit("$")) for extract in (url_host, url_path)
    )
    parts = array(*(split(text, "") for text in padded))
    return array_distinct(flatten(transform(parts, hash_part)))
