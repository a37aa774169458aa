"""Operators that join messages to users. The message key is the sender's ID as a plain decimal string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillworks.operators.logs import LOG_ORDER_COLUMNS
from rillworks.plans.joins import splittable_join


def build_sender_lookup(user_names: DataFrame) -> DataFrame:
    """Build a `rec_key, user_name` lookup from `id, name`, keeping each ID's first name in code point order."""
    return (
        user_names.groupBy("id")
        .agg(F.min("name").alias("user_name"))
        .select(F.col("id").cast("string").alias("rec_key"), "user_name")
    )


def with_sender_names(records: DataFrame, sender_lookup: DataFrame) -> DataFrame:
    """Add `user_name` from `build_sender_lookup` output, or null for unknown senders. Preserves the row count."""
    return splittable_join(records, sender_lookup, "rec_key", "left")


def find_deleted_users(records: DataFrame) -> DataFrame:
    """Return the `id` of each sender whose latest record is a tombstone."""
    is_tombstone = F.max_by(F.col("rec_value").isNull(), F.struct(*LOG_ORDER_COLUMNS))
    deleted = (
        records.groupBy("rec_key").agg(is_tombstone.alias("is_gone")).filter("is_gone")
    )
    return (
        deleted.withColumn("id", F.col("rec_key").try_cast("long"))
        .filter("string(id) = rec_key")
        .select("id")
    )


def build_mention_edges(records: DataFrame, user_names: DataFrame) -> DataFrame:
    """Count `@name` tokens as `sender_key, user_id, mentions`. A mention counts for every user with that name."""
    messages = records.filter(
        F.col("rec_key").isNotNull() & F.col("rec_value").contains("@")
    )
    mentioned_names = F.regexp_extract_all("rec_value", F.lit("@(?<![^ ]@)([^ ]++)"))
    mention_counts = (
        messages.select(
            F.col("rec_key").alias("sender_key"),
            F.explode(mentioned_names).alias("name"),
        )
        .groupBy("sender_key", "name")
        .agg(F.count("*").alias("mentions"))
    )
    users = user_names.select(F.col("id").alias("user_id"), "name").distinct()
    return (
        splittable_join(mention_counts, users, "name")
        .groupBy("sender_key", "user_id")
        .agg(F.sum("mentions").alias("mentions"))
    )


def compute_feed_sizes(records: DataFrame, follows: DataFrame) -> DataFrame:
    """Count the posts in each follower's feed. Expects deduplicated `follows` edges (`src` follows `dst`).

    Posts are pre-aggregated by author, so the join produces one row per edge instead of one per delivery.
    """
    author_stats = (
        records.filter("rec_key IS NOT NULL AND rec_value IS NOT NULL")
        .groupBy("rec_key")
        .agg(
            F.count_distinct("rec_partition", "rec_offset").alias("posts"),
            F.max("rec_time").alias("newest"),
        )
    )
    follow_edges = follows.select(
        F.col("src").alias("user_id"), F.col("dst").cast("string").alias("rec_key")
    )
    return (
        splittable_join(follow_edges, author_stats, "rec_key", "left")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_followed"),
            F.count("posts").alias("n_active"),
            F.coalesce(F.sum("posts"), F.lit(0)).alias("feed_messages"),
            F.max("newest").alias("newest_at"),
        )
    )
