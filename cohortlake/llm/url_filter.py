"""URL filters: host and path rules first, a classifier for all other URLs.

The classifier is a logistic regression on hashed character n-grams of the
URL's host and path, trained from a small table of labelled URLs.  All steps
are DataFrame functions and Spark's own learner.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.queries.tables import load

# (verdict, host, path) of the rules of the ready-made query.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Made-up examples of URLs to block and to allow: hosts, most of them with a
# prefix, paths that say nothing, and paths that tell on any host.
BLOCKED_HOSTS = (
    "ads-server", "banner-ads", "popup-ads", "click-track", "pixel-tracker", "affiliate-links", "promo-clicks",
    "casino-bonus", "free-casino", "online-poker", "sports-bets", "bets-bonus", "win-jackpot", "lucky-slots",
    "pills-online", "cheap-meds", "discount-pills", "free-viagra", "cheap-loans", "payday-loans", "replica-watches",
    "spam-links", "link-farm", "seo-farm", "free-download-crack", "win-prize", "get-rich-quick", "hot-singles",
)
ALLOWED_HOSTS = (
    "news", "library", "docs", "theater", "garden", "thinking", "history", "science", "school", "museum", "travel",
    "weather", "northern", "mathematics", "the-times", "rhythm", "athens", "together", "nation-station", "wintersport",
    "freedom", "other-thoughts", "health", "theory", "recipes", "city-council", "open-source", "earth-and-stone",
)
PREFIXES = ("", "www.", "m.", "blog.")
ENDINGS = ("example.com", "example.net", "example.org")
PATHS = ("/", "/en/1", "/de/1/", "/fr/1.html", "/es/1", "/it/page/1")
BLOCKED_PATHS = ("/ads/banner/1", "/click/track?to=1", "/affiliate/1", "/casino/bonus", "/popup.html")
ALLOWED_PATHS = ("/article/1", "/wiki/history", "/docs/guide.html", "/about", "/recipes/1")

NGRAMS = (3, 4, 5)
FEATURES = 1 << 14

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z lower-cased."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked 0 or 1): the made-up training table."""
    rows = []
    for label, hosts in ((1.0, BLOCKED_HOSTS), (0.0, ALLOWED_HOSTS)):
        for i, host in enumerate(hosts):
            # Prefixes and endings are dealt alike to both kinds, so they tell nothing.
            full = f"{PREFIXES[i % len(PREFIXES)]}{host}.{ENDINGS[i % len(ENDINGS)]}"
            rows += [(f"https://{full}{path}", label) for path in PATHS]
    for label, paths in ((1.0, BLOCKED_PATHS), (0.0, ALLOWED_PATHS)):
        rows += [(f"https://{host}.example.net{path}", label) for host in ALLOWED_HOSTS[:12] for path in paths]
    values = ", ".join(f"('{url}', {label}D)" for url, label in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS urls(url, blocked)")


def _with_features(df: DataFrame) -> DataFrame:
    """Adds ``_features``: hashed n-grams of host and path, edges marked, all numbers alike."""
    text = F.regexp_replace(F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$")), "[0-9]+", "0")
    grams = F.concat(
        *(
            F.expr(
                f"transform(sequence(1, greatest(length(_text) - {n - 1}, 1)), i -> substring(_text, i, {n}))"
            )
            for n in NGRAMS
        )
    )
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashed.transform(df.withColumn("_text", text).withColumn("_grams", grams)).drop("_text", "_grams")


def train(labelled: DataFrame):
    """A model of ``labelled`` (url, blocked 0 or 1); it expects both labels."""
    rows = labelled.select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "blocked"
    )
    learner = LogisticRegression(
        featuresCol="_features", labelCol="blocked", probabilityCol="_chances", rawPredictionCol="_raw",
        predictionCol="_class", regParam=0.01, maxIter=50,
    )
    return learner.fit(_with_features(rows))


def matching_rule(rules: Sequence[tuple[str, str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls.

    A rule fits its host and all subdomains, where the path starts with the
    rule's path.
    """
    fits = [
        (((host == own) | host.endswith(f".{own}")) & path.startswith(start), f"{own}{start}", verdict)
        for verdict, own, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    nothing = F.lit(None).cast("string")
    return (
        F.coalesce(*(F.when(fit, F.lit(rule)) for fit, rule, _ in fits), nothing),
        F.coalesce(*(F.when(fit, F.lit(verdict)) for fit, _, verdict in fits), nothing),
    )


def judge_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_score), one row per row of ``urls`` (page_id, url).

    A null URL or one without ``://`` has an empty host and path, and is
    judged by the classifier like any other that no rule fits.
    """
    parts = urls.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    scored = train(labelled).transform(_with_features(parts))
    score = vector_to_array("_chances")[1]
    return scored.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(load(spark, tables_dir, "pages"), labelled_urls(spark))
