"""Accepting or rejecting URLs by rules, and by character models where no rule fits.

The URLs that rules accept and those that rules reject train two character models of
variable order: the probability of a character after the four before it, smoothed by the
one after three, and so on. A URL is scored by the mean difference of its log-likelihoods
per character, and the cut-off is calibrated on the scores of both groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlens.llm.storage import read_corpus_table, written

#: Verdict and rule. A rule is a host, with its subdomains, and the start of a path.
RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]
CONTEXT = 4
#: How many observations the shorter context counts for.
SMOOTHING = 2.0
#: Probability of a character before anything is known.
UNIFORM = 1 / 128


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; NULL if there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str]] = RULES) -> Column:
    """``struct<verdict, rule>`` of the longest rule that fits; NULL if none does."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith("." + rule_host)
        result = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found.append(F.when(fits & path.startswith(slash + rule_path), result))
    return F.coalesce(*found)


def _grams(text: Column) -> Column:
    """Every character of the text with the ``CONTEXT`` characters before it."""
    padded = F.concat(F.lit("\x02" * CONTEXT), text, F.lit("\x03"))
    starts = F.sequence(F.lit(1), F.length(text) + 1)
    return F.transform(starts, lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))


def _log_ratio(grams: DataFrame) -> DataFrame:
    """``(gram, ratio)``: log-likelihood of the last character, accepted minus rejected."""
    likelihood = {"allowed": F.lit(UNIFORM), "blocked": F.lit(UNIFORM)}
    for length in range(1, CONTEXT + 1):
        seen = F.substring("gram", CONTEXT + 1 - length, length + 1)
        context = F.substring("gram", CONTEXT + 1 - length, length)
        for group, shorter in likelihood.items():
            n = F.sum(group).over(Window.partitionBy(seen))
            total = F.sum(group).over(Window.partitionBy(context))
            grams = grams.withColumn(
                f"{group}_{length}", (n + SMOOTHING * shorter) / (total + SMOOTHING)
            )
            likelihood[group] = F.col(f"{group}_{length}")
    return grams.select("gram", F.log(likelihood["allowed"] / likelihood["blocked"]).alias("ratio"))


def score_texts(texts: DataFrame) -> DataFrame:
    """``(address, verdict, score)`` for ``texts(address, verdict)``, one row per address.

    ``verdict`` is ``allow`` or ``block`` where it is known, which is what the models learn
    from. The score is positive for addresses more like the allowed ones.
    """
    spelled = texts.withColumn("gram", F.explode(_grams(F.col("address"))))
    counts = spelled.groupBy("gram").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked"),
    )
    return (
        spelled.join(_log_ratio(counts), "gram")
        .groupBy("address")
        .agg(F.max("verdict").alias("verdict"), F.avg("ratio").alias("score"))
    )


def cut_off(scores: DataFrame) -> Column:
    """The score at which both groups are equally far away, in their standard deviations."""

    def of(verdict: str, statistic) -> Column:
        return statistic(F.when(F.col("verdict") == verdict, F.col("score")))

    good, bad = of("allow", F.avg), of("block", F.avg)
    wide_good, wide_bad = of("allow", F.stddev_pop) + 1e-6, of("block", F.stddev_pop) + 1e-6
    middle = (good * wide_bad + bad * wide_good) / (wide_good + wide_bad)
    return scores.agg(F.coalesce(middle, F.lit(0.0)).alias("cut_off")).scalar()


def judge_urls(
    pages: DataFrame, url: str = "url", page_id: str = "page_id", rules: list[tuple[str, str]] = RULES
) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)``, one row per row of ``pages``.

    Host and path are empty for a NULL URL and one without ``://``; such a page is blocked,
    as nothing speaks for it. Without any allowed or without any blocked URL to learn from,
    the cut-off is 0. Copies of a URL are scored once.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    found = pages.select(
        F.col(page_id).alias("page_id"),
        host.alias("host"),
        path.alias("path"),
        rule_of(host, path, rules).alias("found"),
        F.concat(host, F.substring(_after_scheme(F.col(url)), F.length(host) + 1, F.length(url))).alias("address"),
    )
    texts = (
        found.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.max("found.verdict").alias("verdict"))
    )
    scores = written(score_texts(texts), "url_scores")
    learned = F.when(F.col("score") >= cut_off(scores), "allow").otherwise("block")
    return found.join(scores.select("address", "score"), "address", "left").select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", learned).alias("verdict"),
        "score",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(read_corpus_table(spark, data_dir, "pages"))
