"""Allowing or blocking web pages by their address.

Rules for hosts and paths come first.  Addresses that no rule fits are judged by a
logistic regression on hashed character n-grams of host and path, trained from a
small table of labelled addresses.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for null or a text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def character_ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of ``sizes`` characters; the text's edges are marked with ``^`` and ``$``."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def runs(characters: Column, n: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(characters) - n)
        joined = F.transform(starts, lambda i: F.concat(*[characters[i + k] for k in range(n)]))
        return F.when(F.size(characters) >= n, joined).otherwise(F.array().cast("array<string>"))

    # The text is taken apart once, so that the work grows with its length and not with the square of it.
    once = F.array(F.regexp_extract_all(marked, F.lit("(?s)."), F.lit(0)))
    return F.flatten(F.transform(once, lambda characters: F.concat(*[runs(characters, n) for n in sizes])))


def _features(pages: DataFrame) -> DataFrame:
    host, path = address(F.col("url"))
    # Host and path n-grams are kept apart: "ads" as a host name says more than in a path.
    in_path = F.transform(character_ngrams(path), lambda gram: F.concat(F.lit("/ "), gram))
    return pages.withColumn("_grams", F.concat(character_ngrams(host), in_path))


def train(labelled: DataFrame, features: int = 1 << 16, strength: float = 0.01) -> PipelineModel:
    """Fit the regression on ``labelled`` (url string, blocked int), a table of up to some thousand rows."""
    grams = HashingTF(inputCol="_grams", outputCol="_counts", numFeatures=features, binary=True)
    regression = LogisticRegression(
        featuresCol="_counts", labelCol="blocked", predictionCol="_blocked", probabilityCol="_odds", rawPredictionCol="_raw",
        regParam=strength, maxIter=50,
    )
    rows = _features(labelled.filter("url is not null and blocked is not null").coalesce(1))
    return Pipeline(stages=[grams, regression]).fit(rows)


def judge(pages: DataFrame, rules: tuple[Rule, ...], model: PipelineModel) -> DataFrame:
    """``pages`` (url string, any more columns) with host, path, rule and verdict.

    ``rule`` is the longest rule that fits, as host and path, or null; ``verdict`` is its
    verdict, or else the model's: ``block`` where blocking is likelier than not.  A null url
    has an empty host and path, which the model judges.  Input columns of the added
    names are replaced.
    """
    host, path = address(F.col("url"))
    judged = model.transform(_features(pages.drop("host", "path", "rule", "verdict")))
    ranked = sorted(rules, key=lambda rule: (-len(rule.host + rule.path), rule.host + rule.path))
    first = F.coalesce(
        *[
            F.when(rule.fits(F.col("host"), F.col("path")), F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")))
            for rule in ranked
        ],
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    by_model = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return (
        judged.withColumns({"host": host, "path": path})
        .withColumn("_first", first)
        .withColumns({"rule": F.col("_first.rule"), "verdict": F.coalesce("_first.verdict", by_model)})
        .drop("_grams", "_counts", "_raw", "_odds", "_blocked", "_first")
    )
