"""Post and message schemas, and topic names."""

# Post fields, in export order. All are nullable strings: typed values are derived explicitly, never inferred,
# so a single malformed value cannot change a job's schema.
POST_FIELDS = (
    "user_name",
    "user_location",
    "user_description",
    "user_created",
    "user_followers",
    "user_friends",
    "user_favourites",
    "user_verified",
    "date",
    "text",
    "hashtags",
    "source",
    "is_retweet",
)
POST_SCHEMA = ", ".join(f"{name} string" for name in POST_FIELDS)
# Posts on the derived topics also include their event time.
ROUTED_POST_SCHEMA = f"{POST_SCHEMA}, timestamp timestamp"

# Posts have no ID, so these fields form the natural key. Rows with the same key are versions of the same post.
POST_KEY_FIELDS = ("user_name", "date", "text")

WINDOW_FIELDS = ("start_time", "end_time", "count", "usernames")
WINDOW_SCHEMA = (
    "start_time string, end_time string, count bigint, usernames array<string>"
)

MESSAGE_SCHEMA = "msg_id bigint, partition_no bigint, msg_offset bigint, received_at timestamp, payload binary"

# Topic names shared by publishers and consumers.
RAW_TOPIC = "ipl_raw"
VERIFIED_TOPIC = "VerifiedUserCheck"
GEO_TOPIC = "GeoLocation"
TEAM_TOPIC = "TeamSpecific"
WINDOW_TOPIC = "VerifiedUserWindowedCount"
QUARANTINE_TOPIC = "Unreadable"
POST_TOPICS = (VERIFIED_TOPIC, GEO_TOPIC, TEAM_TOPIC)
