"""Allow or block pages by URL using rules, falling back to a classifier when no rule matches."""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.expressions import let
from playmart.storage.scratch import cached

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hashed character n-grams of a URL's host and path.

    Each feature slot has a weight and, in `owners`, the hash of its most frequent training n-gram.
    Other n-grams in that slot are ignored, so a slot collision doesn't get a benign URL blocked.
    """

    intercept: float
    weights: tuple[float, ...] = (0.0,)
    owners: tuple[int | None, ...] = (None,)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return a URL's block probability. The model is embedded in the query plan as a literal."""

        def compute_margin(weights: Column) -> Column:
            def add_weight(acc: Column, ngram: Column) -> Column:
                return acc + F.get(weights, _feature_index(ngram, len(self.weights)))

            ngrams = _filter_known_ngrams(_hash_ngrams(host, path), self.owners)
            return F.aggregate(ngrams, F.lit(self.intercept), add_weight)

        return 1 / (
            1
            + F.exp(
                -let(compute_margin, weights=_array_literal(self.weights, "double"))
            )
        )


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 20_000,
    slots: int = 1 << 15,
    penalty: float = 0.001,
) -> UrlModel:
    """Fit a model with `slots` weights and an L2 `penalty` to `labelled` (url, verdict).

    Trains on at most `max_examples` distinct rows, sampled by lowest hash. Rows whose verdict is
    neither allow nor block are dropped. If only one class is present, the model always predicts
    it; with no examples, it allows everything.
    """
    valid_df = (
        labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    sample = valid_df.orderBy(F.xxhash64("url", "verdict")).limit(max_examples)
    label = (F.col("verdict") == BLOCK).cast("double").alias("label")
    with cached(
        sample.select(_hash_ngrams(*_extract_host_and_path()).alias("ngrams"), label)
    ) as examples:
        block_rate = examples.agg(F.avg("label")).first()[0] or 0
        if block_rate in (0, 1):
            return UrlModel(float("inf" if block_rate else "-inf"))
        top_ngrams = _get_top_ngram_per_slot(examples, slots)
        train_df = examples.withColumn(
            "ngrams", _filter_known_ngrams(F.col("ngrams"), top_ngrams)
        )
        hashing_tf = HashingTF(
            numFeatures=slots, inputCol="ngrams", outputCol="features"
        )
        classifier = LogisticRegression(
            regParam=penalty, standardization=False, tol=1e-4
        )
        model = classifier.fit(hashing_tf.transform(train_df))
    return UrlModel(
        model.intercept, tuple(model.coefficients.toArray().tolist()), top_ngrams
    )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the `host` and `path` of each `url` to `pages`, with the matching `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    follows it, up to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest
    matching rule takes precedence, with ties broken by list order. If none matches, `rule` and
    `verdict` are null. Existing columns with the same names are replaced.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns(dict(zip(("host", "path"), _extract_host_and_path())))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, add `block_probability` and use the model's verdict where no rule matches.

    The model blocks URLs scoring above `threshold`. Long URLs are not truncated, and null or empty
    ones are scored by the intercept alone. Rows are scored independently without a shuffle, so
    duplicate rows get the same result and empty input returns no rows.
    """
    probability = model.block_probability(F.col("host"), F.col("path"))
    scored = apply_rules(pages, rules).withColumn("block_probability", probability)
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", prediction))


def _extract_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Return the distinct n-gram hashes of the host and path, each padded with boundary markers."""

    def hash_component(component: str, text: Column) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        ngram_patterns = (
            F.lit(f"(?s)(?=(.{{{length}}}))") for length in _NGRAM_LENGTHS
        )
        ngrams = F.concat(
            *(F.regexp_extract_all(padded, pattern) for pattern in ngram_patterns)
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(component), ngram))

    return F.array_union(hash_component("host", host), hash_component("path", path))


def _feature_index(ngram: Column, slots: int) -> Column:
    """Return the feature index that `HashingTF` assigns to an integer term."""
    return F.pmod(F.hash(ngram), slots)


def _get_top_ngram_per_slot(examples: DataFrame, slots: int) -> tuple[int | None, ...]:
    """Return each slot's most frequent n-gram, skipping those seen only once as uninformative."""
    ngram_counts = (
        examples.select(F.explode("ngrams").alias("ngram")).groupBy("ngram").count()
    )
    per_slot = ngram_counts.filter("count > 1").groupBy(
        _feature_index(F.col("ngram"), slots)
    )
    top_ngrams = dict(
        per_slot.agg(F.max_by("ngram", F.struct("count", "ngram"))).collect()
    )
    return tuple(map(top_ngrams.get, range(slots)))


def _filter_known_ngrams(ngrams: Column, top_ngrams: Sequence[int | None]) -> Column:
    """Keep only the n-grams that match the `top_ngrams` entry for their slot."""

    def filter_ngrams(listed: Column) -> Column:
        return F.filter(
            ngrams,
            lambda ngram: F.get(listed, _feature_index(ngram, len(top_ngrams)))
            == ngram,
        )

    return let(filter_ngrams, listed=_array_literal(top_ngrams, "int"))


def _array_literal(values: Sequence, element_type: str) -> Column:
    """Build a large array literal with a single JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
