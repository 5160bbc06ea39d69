"""Post archive transformations: type casting, sampling for trial runs, deduplication and version merging."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    least,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from pitchfeed.functions.fields import is_true, is_verified, parse_count
from pitchfeed.functions.places import city_of, city_or_other
from pitchfeed.functions.tags import tag_list
from pitchfeed.functions.times import to_utc_date, parse_time
from pitchfeed.operators.groups import get_top_n_per_group
from pitchfeed.schemas import POST_FIELDS, POST_KEY_FIELDS
from pitchfeed.session import get_parallelism

# The number of posts in a trial run.
TRIAL_POSTS = 1500


def to_typed_posts(archive: DataFrame) -> DataFrame:
    """Parse every row into typed columns and add its city and tags. Invalid values become null, or false for flags."""
    return archive.withColumn("event_time", parse_time()).select(
        "row_id",
        "user_name",
        "text",
        "event_time",
        to_utc_date("event_time").alias("event_date"),
        parse_time("user_created").alias("account_created"),
        parse_count("user_followers").alias("followers"),
        parse_count("user_friends").alias("friends"),
        parse_count("user_favourites").alias("favourites"),
        is_verified().alias("verified"),
        is_true("is_retweet").alias("retweet"),
        city_of().alias("city"),
        tag_list().alias("tags"),
    )


def first_rows(archive: DataFrame, count: int = TRIAL_POSTS) -> DataFrame:
    """Return the ``count`` rows with the smallest ``row_id``, with a 1-based ``position``.

    A plain sort and limit would read all columns and send ``count`` rows from every scan task to one reducer.
    Instead, find the cutoff ``row_id`` from the ids alone and filter on it, so the scan can skip most of the data.
    """
    ids = archive.select("row_id").coalesce(get_parallelism(archive.sparkSession))
    cutoff_id = ids.orderBy("row_id").limit(count).agg(F.max("row_id")).first()[0]
    head = archive.filter(col("row_id") <= cutoff_id).orderBy("row_id").limit(count)
    position = row_number().over(Window.orderBy("row_id")).cast("long")
    return head.select("row_id", position.alias("position"), *POST_FIELDS)


def first_records(records: DataFrame, count: int = TRIAL_POSTS) -> DataFrame:
    """Return the first ``count`` records of a direct scan of exports, ordered by file name and position in the file."""
    indexed = records.withColumn("place", monotonically_increasing_id())
    return indexed.orderBy("file_name", "place").limit(count).drop("place")


def sample_by_city(
    archive: DataFrame, per_city: int = TRIAL_POSTS // 3, seed: int = 0
) -> DataFrame:
    """Sample equally from Delhi, Mumbai and elsewhere. ``weight`` is the number of rows each sampled row represents.

    The rows with the smallest ``row_id`` hashes are selected, so the sample does not depend on file layout. A
    histogram of hash bit lengths gives a cutoff for each city, and only rows within that cutoff are sorted.
    """
    row_hash = shiftrightunsigned(xxhash64("row_id", lit(seed)), 1)
    with_city = archive.select(
        "row_id", city_or_other().alias("city"), "user_name", "text"
    )
    bucketed = with_city.withColumn("bits", ceil(log2(row_hash + 1.0)))

    city_window = Window.partitionBy("city")
    row_count = col("count")
    preceding = F.sum(row_count).over(city_window.orderBy("bits")) - row_count
    total = F.sum(row_count).over(city_window)
    histogram = (
        bucketed.groupBy("city", "bits")
        .count()
        .withColumns({"shorter": preceding, "city_rows": total})
    )
    # Safe to broadcast: at most 64 bit lengths for each of three cities.
    candidates = bucketed.join(
        broadcast(histogram.filter(col("shorter") < per_city)), ["city", "bits"]
    )
    weight = col("city_rows") / least("city_rows", lit(per_city))
    sampled = get_top_n_per_group(candidates, ["city"], [row_hash, "row_id"], per_city)
    return sampled.select(*with_city.columns, weight.alias("weight"))


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Deduplicate on user name, text and location, keeping the first stored row and counting its ``copies``.

    An existing ``copies`` column is summed, which makes the operation idempotent.
    """
    copies = F.sum("copies") if "copies" in locations.columns else F.count("*")
    deduplicated = locations.groupBy("user_name", "text", "location").agg(
        F.min("id").alias("id"),
        min_by("timestamp", "id").alias("timestamp"),
        copies.alias("copies"),
    )
    return deduplicated.select(
        "id", "user_name", "text", "location", "timestamp", "copies"
    )


def archive_versions(archive: DataFrame) -> DataFrame:
    """Convert archive rows to post versions for :func:`merge_versions`. A higher ``row_id`` is newer."""
    return _versions(
        archive.withColumns({"delivery": lit(0), "place": col("row_id")}),
        exported=False,
    )


def export_versions(records: DataFrame) -> DataFrame:
    """Convert export records to post versions, newer than the archive's and ordered by ``file_id``, ``record_no``."""
    return _versions(
        records.withColumnsRenamed({"file_id": "delivery", "record_no": "place"}),
        exported=True,
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return one row per post with all fields of its latest version, and whether any version was archived."""
    non_key_fields = [name for name in POST_FIELDS if name not in POST_KEY_FIELDS]
    merged = versions.groupBy(*POST_KEY_FIELDS).agg(
        max_by(struct(*non_key_fields, "version"), "version").alias("newest"),
        bool_or("archived").alias("archived"),
    )
    return merged.select(*POST_KEY_FIELDS, "newest.*", "archived").select(
        *versions.columns
    )


def with_origin(merged: DataFrame) -> DataFrame:
    """Return the 13 fields of merged posts and their ``origin``: ``archive``, ``export`` or ``both``."""
    origin = (
        when(~col("version.exported"), "archive")
        .when(col("archived"), "both")
        .otherwise("export")
    )
    return merged.select(*POST_FIELDS, origin.alias("origin"))


def _versions(df: DataFrame, exported: bool) -> DataFrame:
    sort_cols = [col(name).cast("long").alias(name) for name in ("delivery", "place")]
    version = struct(lit(exported).alias("exported"), *sort_cols)
    return df.select(
        *POST_FIELDS, version.alias("version"), lit(not exported).alias("archived")
    )
