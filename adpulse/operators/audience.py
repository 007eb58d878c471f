"""Audience planning: apps that share users, users who resemble a seed group, and how many people ads reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.devices import all_device_ids, primary_user_id
from adpulse.session import stored

#: App pairs that one task makes for a user at most, as left apps times all apps of the user.
LEFT_APPS = 256


def app_affinity(log: DataFrame, least_users: int = 5) -> DataFrame:
    """Pairs of apps with at least ``least_users`` users in common, and how far that exceeds chance.

    Pairs are counted over the users of each app. The ``least_users - 1`` users with most apps, such as placeholder
    ids, are left out of that: a pair that counts has another user as well. Whether they use both apps of a
    found pair is then read from one bit for each of them. Other users with many apps are split by left app.
    """
    uses = log.select(primary_user_id().alias("user_id"), F.when(F.col("appid") != "", F.col("appid")).alias("app")).distinct()
    uses = stored(uses.where(F.col("user_id").isNotNull()), "app_users")
    all_users = uses.agg(F.count_distinct("user_id")).first()[0]
    uses = uses.where(F.col("app").isNotNull())
    apps = uses.groupBy("app").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") >= least_users)
    # Short numbers stand for the apps while pairs are counted.
    apps = stored(apps.withColumn("id", F.monotonically_increasing_id()), "apps")
    uses = stored(uses.join(apps, "app").select("user_id", "id"), "used_apps")
    sizes = uses.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    widest = sizes.orderBy(F.col("n").desc(), "user_id").limit(min(least_users - 1, 63)).collect()
    bits = log.sparkSession.createDataFrame([(r["user_id"], 1 << i) for i, r in enumerate(widest)], "user_id string, bit long")
    marks = apps.join(uses.join(F.broadcast(bits), "user_id").groupBy("id").agg(F.bit_or("bit").alias("mark")), "id", "left")
    marks = marks.select("id", "app", "users", F.coalesce("mark", F.lit(0)).alias("mark"))

    others = sizes.join(F.broadcast(bits), "user_id", "left_anti").withColumn("parts", F.ceil(F.col("n") / LEFT_APPS))
    rest = uses.join(others, "user_id")
    left = rest.select("user_id", F.col("id").alias("a"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    right = rest.select("user_id", F.col("id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["user_id", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))

    side = lambda key: marks.select(F.col("id").alias(key), F.struct("app", "users", "mark").alias(f"{key}_app"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").select(
        F.least("a_app", "b_app").alias("x"), F.greatest("a_app", "b_app").alias("y"), "both"
    ).withColumn("both", F.col("both") + F.bit_count(F.col("x.mark").bitwiseAND(F.col("y.mark"))))
    lift = F.col("both") * F.lit(float(all_users)) / (F.col("x.users").cast("double") * F.col("y.users"))
    return found.where(F.col("both") >= least_users).select(
        F.col("x.app").alias("app_a"), F.col("y.app").alias("app_b"), F.col("x.users").alias("users_a"), F.col("y.users").alias("users_b"),
        F.col("both").alias("users_both"), lift.alias("lift"),
    )


def lookalikes(profiles: DataFrame, seeds: DataFrame) -> DataFrame:
    """How much each user of ``profiles`` (user_id, tag, weight) who is none of ``seeds`` (user_id) resembles these.

    ``score`` is the cosine between the user's weights and the mean of the seeds' weights, each user's brought to
    length 1 first; NULL if no seed has a profile.
    """
    seeds = stored(seeds.select("user_id").where(F.col("user_id").isNotNull()).distinct(), "seed_users")
    square = F.sum(F.col("weight").cast("double") ** 2)
    known = stored(profiles.join(seeds, "user_id", "left_semi"), "seed_profiles")
    lengths = known.groupBy("user_id").agg(F.sqrt(square).alias("length"))
    # The seeds' sum points where their mean does. It has one row for each tag.
    pull = F.sum(F.col("weight") / F.col("length")).alias("pull")
    centre = stored(known.join(lengths, "user_id").groupBy("tag").agg(pull), "seed_centre")
    size = centre.agg(F.sqrt(F.sum(F.col("pull") ** 2))).first()[0]
    # A user's length and likeness are summed up together, so that only one row for each user moves.
    product = F.sum(F.col("weight") * F.coalesce("pull", F.lit(0.0)))
    users = profiles.join(centre, "tag", "left").groupBy("user_id").agg(product.alias("product"), F.sqrt(square).alias("length"))
    cosine = F.least(F.col("product") / (F.col("length") * F.lit(size)), F.lit(1.0))
    others = users.join(seeds, "user_id", "left_anti")
    return others.select("user_id", (cosine if size else F.lit(None).cast("double")).alias("score"))


def reach_and_frequency(log: DataFrame, people: DataFrame) -> DataFrame:
    """How many people of ``people`` (id, component) each advertiser's impressions reached, and how often.

    An impression belongs to the person of any of its device ids. One without such an id is unidentified.
    """
    shown = log.where((F.col("iseffective") == 1) & (F.col("requestmode") == 2))
    # Impressions are summed up for each list of ids before the ids are looked up one by one.
    lists = stored(shown.groupBy("advertisersid", all_device_ids().alias("ids")).agg(F.count(F.lit(1)).alias("n")), "impressions")
    persons = (
        lists.withColumn("id", F.explode_outer("ids"))
        .join(people, "id", "left")
        .groupBy("advertisersid", "ids")
        .agg(F.max("n").alias("n"), F.min("component").alias("person"))
    )
    per_person = persons.groupBy("advertisersid", "person").agg(F.sum("n").alias("n"))
    known = F.col("person").isNotNull()
    reach = per_person.groupBy("advertisersid").agg(
        F.sum("n").alias("impressions"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("unidentified"),
        F.count_if(known).alias("people"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0)).alias("max_frequency"),
    )
    average = F.when(F.col("people") > 0, (F.col("impressions") - F.col("unidentified")) / F.col("people"))
    return reach.select("advertisersid", "impressions", "unidentified", "people", average.alias("avg_frequency"), "max_frequency")
