"""Allowing or blocking URLs: listed rules first, a classifier trained on labelled URLs for the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
FEATURES = 1 << 16
MOST_TRAINING_ROWS = 20_000
ALLOW, BLOCK = "allow", "block"


def with_url_parts(urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` (without query or fragment); both empty without a scheme."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return urls.withColumns({"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path})


def matching_rule(rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null where none fits.

    A rule such as ``example.com/en/`` fits that host and all of its
    subdomains where the path starts with ``/en/``.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, outcome in sorted(rules, key=lambda x: len(x[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, outcome).otherwise(verdict)
    return rule, verdict


def grams(text: Column, mark: str) -> Column:
    """The character n-grams of a text between end marks, told apart from those of other fields by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - GRAM + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(framed, i, F.lit(GRAM))))


def with_features(urls: DataFrame) -> DataFrame:
    """Add hashed counts of the n-grams of host and path as ``features``."""
    terms = urls.withColumn("_grams", F.concat(grams(F.col("host"), "h"), grams(F.col("path"), "p")))
    return HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="features").transform(terms).drop("_grams")


def train_url_classifier(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked") -> LogisticRegressionModel | None:
    """Fit a logistic regression on at most ``MOST_TRAINING_ROWS`` labelled URLs (1: block), drawn by hash.

    Rows without a URL or label are left out. Without URLs of both kinds there
    is nothing to learn and the result is None.
    """
    known = labelled.filter(F.col(url_col).isNotNull() & F.col(label_col).isNotNull())
    sample = known.select(url_col, F.col(label_col).cast("double").alias("label")).orderBy(F.xxhash64(url_col)).limit(MOST_TRAINING_ROWS)
    features = with_features(with_url_parts(sample, url_col)).select("features", "label").cache()
    try:
        if features.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(features)
    finally:
        features.unpersist()


def filter_urls(urls: DataFrame, model: LogisticRegressionModel | None, rules: Sequence[tuple[str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that settles a URL (or null), ``blocked_probability`` and the ``verdict``.

    The rule's verdict counts where there is a rule, the classifier's where
    not. A null URL, or one without a scheme, has an empty host and path, and
    no rule; it is judged like any other. Columns of these names are replaced.
    Without a model, URLs are allowed unless a rule blocks them.
    """
    rule, ruled = matching_rule(rules)
    scored = with_url_parts(urls.drop("features", "rule", "verdict", "rawPrediction", "probability", "prediction"), url_col)
    chance = F.lit(None).cast("double")
    if model:
        scored = model.transform(with_features(scored))
        chance = vector_to_array("probability")[1]
    judged = scored.withColumns({"rule": rule, "blocked_probability": chance, "verdict": F.coalesce(ruled, F.when(chance > 0.5, BLOCK).otherwise(ALLOW))})
    return judged.drop("features", "rawPrediction", "probability", "prediction")
