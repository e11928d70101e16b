"""Reports and extracts on the participants behind the attempts."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlake.functions.casts import to_int_key
from cohortlake.functions.predicates import is_finite
from cohortlake.operators.matching import nearest_pairs
from cohortlake.queries.scores import age_group
from cohortlake.queries.tables import RECORDS, load
from cohortlake.session import checkpoint_root

SECRET_SETTING = "cohortlake.extract.secret"
MICROS_PER_MINUTE = 60_000_000
TRAITS = ("age_from", "gender", "country", "education_level")


def bursts(attempts: DataFrame, gap_minutes: int = 30, user: str = "user_id", taken: str = "taken_at") -> DataFrame:
    """Runs of two or more attempts of a participant, each at most ``gap_minutes`` after the one before.

    Time is cut into pieces as long as the gap.  Attempts in one piece always
    belong together, so they are counted first, and an account with very many
    attempts needs no more than one row a piece to join them.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    pieces = (
        attempts.where(F.col(user).isNotNull() & F.col(taken).isNotNull())
        .select(user, F.unix_micros(taken).alias("time"))
        .groupBy(user, (F.col("time") - F.pmod("time", F.lit(max(gap, 1)))).alias("_piece"))
        .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("attempts"))
    )
    order = Window.partitionBy(user).orderBy("first")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    ends = F.coalesce(F.lead("first").over(order) - F.col("last") > gap, F.lit(True))
    return (
        pieces.withColumn("_starts", starts)
        .withColumn("_ends", ends)
        # Most attempts stand alone and need no place among the runs.
        .where(~(F.col("_starts") & F.col("_ends") & (F.col("attempts") == 1)))
        .withColumn("_run", F.count_if("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(user, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("attempts").alias("attempts"))
        .select(
            user,
            F.timestamp_micros("first").alias("started_at"),
            F.timestamp_micros("last").alias("ended_at"),
            "attempts",
        )
    )


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text column in hex, from Spark's own functions."""
    key = secret.encode()
    if len(key) > 64:
        raise ValueError("the secret may have up to 64 bytes")
    inner, outer = (bytes(b ^ pad for b in key.ljust(64, b"\0")) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(F.lit(inner), F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer), first), 256)


def anonymous_extract(attempts: DataFrame, secret: str, smallest_group: int = 10) -> DataFrame:
    """Attempts without identifiers, free text and rare combinations of traits.

    ``participant`` stands for ``user_id``: it is the same in every extract
    with the same secret and can't be worked out without it.  Attempts whose
    age group, gender, country and education code together occur with fewer
    than ``smallest_group`` participants are withheld.
    """
    if not secret:
        raise ValueError("an extract needs a secret")
    shown = attempts.where(F.col("user_id").isNotNull()).select(
        keyed_hash(F.col("user_id").cast("string"), secret).alias("participant"),
        F.when(is_finite("age"), age_group("age")).alias("age_from"),
        "gender",
        "country",
        to_int_key("education_level").alias("education_level"),
        "raw_score",
        "grand_index",
        "form",
    )
    # Each participant counts once per group, so a shared account weighs no more than others.
    common = (
        shown.select(*TRAITS, "participant")
        .distinct()
        .groupBy(*TRAITS)
        .agg(F.count("*").alias("participants"))
        .where(F.col("participants") >= smallest_group)
        .select(*[F.col(t).alias(f"common_{t}") for t in TRAITS])
    )
    same = [F.col(t).eqNullSafe(F.col(f"common_{t}")) for t in TRAITS]
    return shown.join(common, same, "left_semi")


def compare_devices(attempts: DataFrame, age_within: float = 1.0) -> DataFrame:
    """Scores of mobile and desktop participants, paired by gender, country, education code and age.

    Each participant counts with the first attempt that has a time and a
    finite score.  Copies of an attempt change nothing.
    """
    traits = ("age", "gender", "country", "education_level", "device", "raw_score")
    first = (
        attempts.where(F.col("user_id").isNotNull() & F.col("taken_at").isNotNull() & is_finite("raw_score"))
        .groupBy("user_id")
        .agg(F.min_by(F.struct(*traits), F.struct("taken_at", "attempt_id")).alias("first"))
        .select("user_id", "first.*")
        .withColumn("education_level", to_int_key("education_level"))
    )
    compared = first.where(F.col("device").isin("mobile", "desktop") & is_finite("age")).dropna(
        subset=["gender", "country", "education_level"]
    )
    checkpoint_root(attempts.sparkSession)
    compared = compared.checkpoint()
    people = compared.select(
        F.col("user_id").cast("long").alias("id"), (F.col("device") == "mobile").alias("is_left"),
        F.col("age").cast("double").alias("value"), "gender", "country", "education_level",
    )
    pairs = nearest_pairs(people, ["gender", "country", "education_level"], age_within)

    def side(name: str, key: str) -> DataFrame:
        return compared.select(
            F.col("user_id").cast("long").alias(key), F.col("user_id").alias(f"{name}_user_id"),
            F.col("age").alias(f"{name}_age"), F.col("raw_score").alias(f"{name}_score"),
        )

    return pairs.join(side("mobile", "left_id"), "left_id").join(side("desktop", "right_id"), "right_id").select(
        "mobile_user_id",
        "desktop_user_id",
        F.abs(F.col("mobile_age") - F.col("desktop_age")).alias("age_difference"),
        (F.col("mobile_score") - F.col("desktop_score")).alias("score_difference"),
    )


def attempt_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of attempts that one account made in quick succession."""
    records = load(spark, tables_dir, RECORDS).select("attempt_id", "user_id", "taken_at")
    return bursts(records.dropDuplicates(["attempt_id"]))


def research_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract for outside researchers, under the session's ``cohortlake.extract.secret``.

    Without that setting a new secret is drawn, so that the extract can't be
    linked with any other.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    return anonymous_extract(load(spark, tables_dir, RECORDS).dropDuplicates(["attempt_id"]), secret)


def matched_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score differences between like participants on mobile and desktop devices."""
    return compare_devices(load(spark, tables_dir, RECORDS))
