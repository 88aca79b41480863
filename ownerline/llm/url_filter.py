"""URL-based page filtering using explicit rules, with a trained classifier as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Parsing, hashing and scoring all
run in the JVM, and pages are not shuffled, so skewed hosts need no special handling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ownerline.sources.scratch import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.5
MAX_TRAINING_EXAMPLES = 5000

_NGRAM_LENGTHS = (3, 4, 5)
_SCORE_DIGITS = 6


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_host_and_path(url_col: str) -> list[Column]:
    host, path = (
        regexp_extract(coalesce(url_col, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _char_ngrams(column: str) -> Column:
    """Return a column's character n-grams, including boundary markers, each prefixed with the column name."""
    padded = concat(lit("^"), lower(column), lit("$"))
    ngrams = concat(
        *[
            regexp_extract_all(padded, lit(f"(?s)(?=(.{{{length}}}))."))
            for length in _NGRAM_LENGTHS
        ]
    )
    return transform(ngrams, lambda ngram: concat(lit(f"{column} "), ngram))


def _with_features(urls: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        urls.withColumn("grams", concat(_char_ngrams("host"), _char_ngrams("path")))
    )


@dataclass(frozen=True)
class UrlModel:
    """A fitted logistic regression, or a constant ``blocked_share`` if training saw fewer than two classes."""

    regression: LogisticRegressionModel | None
    blocked_share: float

    def scored(self, urls: DataFrame) -> DataFrame:
        """Add ``block_score``, the predicted probability that a ``host`` and ``path`` should be blocked."""
        if self.regression is None:
            return urls.withColumn("block_score", lit(self.blocked_share))
        predictions = self.regression.transform(
            _with_features(urls, self.regression.numFeatures)
        )
        block_probability = vector_to_array(col("probability"))[1]
        return predictions.select(
            *urls.columns,
            F.round(block_probability, _SCORE_DIGITS).alias("block_score"),
        )


def fit_url_model(
    labelled_urls: DataFrame, num_features: int = 1 << 16, reg_param: float = 0.0002
) -> UrlModel:
    """Train a URL classifier on a DataFrame of ``url`` and ``verdict``.

    Rows with a null URL or a verdict other than allow or block are ignored, and duplicates are not removed. If only
    one class is present, the model always predicts it. With no valid rows, every score is 0.5.
    """
    valid = labelled_urls.where(
        col("url").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    )
    examples = valid.select(
        *_extract_host_and_path("url"),
        (col("verdict") == BLOCK).cast("double").alias("label"),
    )
    blocked_share, num_classes = examples.agg(
        coalesce(avg("label"), lit(BLOCK_THRESHOLD)), count_distinct("label")
    ).first()
    if num_classes < 2:
        return UrlModel(None, blocked_share)
    regression = LogisticRegression(
        regParam=reg_param,
        standardization=False,
        maxIter=40,
        tol=1e-4,
        family="binomial",
    )
    # A newly fitted model references its session, which cannot be serialized for tasks. Save and reload to drop it.
    model_path = new_scratch_path(labelled_urls.sparkSession, "url-model")
    regression.fit(_with_features(examples, num_features)).save(model_path)
    return UrlModel(LogisticRegressionModel.load(model_path), blocked_share)


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, preferring block rules on ties."""
    cases = []
    for verdict, host, path in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict must be {ALLOW} or {BLOCK}, not {verdict!r}"
            )
        is_match = concat(lit("."), "host").endswith(f".{host.lower()}") & col(
            "path"
        ).startswith(path)
        cases.append(
            when(
                is_match,
                struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))


def label_examples_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], size: int = MAX_TRAINING_EXAMPLES
) -> DataFrame:
    """Build a fallback training set of at most ``size`` distinct rule-labelled URLs, sampled by lowest hash.

    A model trained on these examples generalizes the rules to hosts that they do not cover.
    """
    labelled_urls = pages.select("url", *_extract_host_and_path("url")).select(
        "url", _best_matching_rule(rules)["verdict"].alias("verdict")
    )
    return materialize(
        labelled_urls.dropna().distinct().orderBy(xxhash64("url"), "url").limit(size)
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify each input row, returning ``page_id, host, path, rule, verdict, block_score``.

    The host follows the first ``://`` and has its ASCII letters lowercased; the path ends at any ``?`` or ``#``. The
    longest matching rule sets the verdict, with block rules taking precedence on ties. If no rule matches, ``rule``
    is null and the page is blocked if its score is above 0.5.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated. Null IDs and duplicate
    rows are preserved. Other columns are not read, and empty input returns no rows.
    """
    scored = model.scored(
        pages.select("page_id", *_extract_host_and_path("url"))
    ).withColumn("rule", _best_matching_rule(rules))
    model_verdict = when(col("block_score") > BLOCK_THRESHOLD, BLOCK).otherwise(ALLOW)
    verdict = coalesce("rule.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict,
        "block_score",
    )
