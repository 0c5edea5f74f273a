"""Shared SQL fragments for the DuckDB reference queries that the named queries are tested against."""

ENGAGEMENT = "(retweet_count + like_count + reply_count + quote_count)"
HOUR = "date_trunc('hour', created_at)"
SENTIMENT = """CASE WHEN sentiment_score > 0.1 THEN 'positive'
                    WHEN sentiment_score < -0.1 THEN 'negative' ELSE 'neutral' END"""
INFLUENCE = """CASE WHEN followers_count >= 100000 THEN 'High Influence'
                    WHEN followers_count >= 10000 THEN 'Medium Influence' ELSE 'Low Influence' END"""
DERIVED = f"length(text)::INT AS text_length, {SENTIMENT} AS sentiment_category, {ENGAGEMENT} AS total_engagement"

TODAYS_ROWS = "(SELECT * FROM silver_tweets WHERE processing_date = DATE '2024-01-15')"
FIRST_ROWS = "(SELECT * FROM silver_tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY processed_at) = 1)"


def explode_hashtags(table: str = "silver_tweets") -> str:
    """Return a subquery with one row per hashtag occurrence."""
    return f"(SELECT *, unnest(hashtags) AS hashtag FROM {table})"


def parse_local_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a local timestamp, ignoring its UTC offset."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
    local_timestamp = (
        rf"try_cast(regexp_replace({expr}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{iso_pattern}') THEN {local_timestamp} END"


def parse_utc_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string and converts it to UTC."""
    offset_str = rf"ltrim(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+')"
    offset = f"coalesce(try_cast({offset_str} || ':00' AS INTERVAL), INTERVAL 0 HOUR)"
    return f"({parse_local_timestamp(expr)} - {offset})"


def parse_json_objects(table: str, column: str) -> str:
    """Return a subquery that adds `doc` to `table`: the value of `column` if it is a JSON object, otherwise null."""
    return f"""(SELECT *, CASE WHEN json_valid({column}) THEN
                    CASE WHEN json_type({column}) = 'OBJECT' THEN {column} END END AS doc FROM {table})"""


def flatten_records(table: str = "raw_tweets") -> str:
    """Return a subquery that flattens nested records, with stored_at and object_key as the last columns."""
    return f"""(
        SELECT tweet_id, text, {parse_utc_timestamp("created_at")} AS created_at, tweet_type, language, region, hashtags, mentions,
               retweet_count, like_count, reply_count, quote_count, is_retweet, is_reply, is_quote, has_media, has_url,
               sentiment_score, engagement_score, reach_estimate, r.user.user_id, r.user.username, r.user.display_name,
               r.user.followers_count, r.user.following_count, r.user.verified, r.user.location AS user_location,
               r.user.description AS user_description, original_tweet_id, original_user.user_id AS original_user_id,
               reply_to_tweet_id, reply_to_user.user_id AS reply_to_user_id, quoted_tweet_id,
               quoted_user.user_id AS quoted_user_id, quoted_text, stored_at, object_key
        FROM {table} r)"""


def _extract_json_fields(sql_type: str, *paths: str) -> str:
    return ", ".join(
        f"try_cast(doc ->> '$.{path}' AS {sql_type}) AS {path.rpartition('.')[2]}"
        for path in paths
    )


# Select list that extracts the flattened columns from the JSON object `doc`.
FLAT_JSON_FIELDS = f"""
    {_extract_json_fields("VARCHAR", "tweet_id", "text")}, {parse_utc_timestamp("(doc ->> 'created_at')")} AS created_at,
    {_extract_json_fields("VARCHAR", "tweet_type", "language", "region")},
    CASE WHEN json_type(doc, '$.hashtags') = 'ARRAY' THEN doc ->> '$.hashtags[*]' END AS hashtags,
    CASE WHEN json_type(doc, '$.mentions') = 'ARRAY' THEN doc ->> '$.mentions[*]' END AS mentions,
    {_extract_json_fields("BIGINT", "retweet_count", "like_count", "reply_count", "quote_count")},
    {_extract_json_fields("BOOLEAN", "is_retweet", "is_reply", "is_quote", "has_media", "has_url")},
    {_extract_json_fields("DOUBLE", "sentiment_score")}, {_extract_json_fields("INT", "engagement_score")},
    {_extract_json_fields("BIGINT", "reach_estimate")},
    {_extract_json_fields("VARCHAR", "user.user_id", "user.username", "user.display_name")},
    {_extract_json_fields("BIGINT", "user.followers_count", "user.following_count")}, {_extract_json_fields("BOOLEAN", "user.verified")},
    doc ->> '$.user.location' AS user_location, doc ->> '$.user.description' AS user_description,
    doc ->> 'original_tweet_id' AS original_tweet_id, doc ->> '$.original_user.user_id' AS original_user_id,
    doc ->> 'reply_to_tweet_id' AS reply_to_tweet_id, doc ->> '$.reply_to_user.user_id' AS reply_to_user_id,
    doc ->> 'quoted_tweet_id' AS quoted_tweet_id, doc ->> '$.quoted_user.user_id' AS quoted_user_id,
    doc ->> 'quoted_text' AS quoted_text
"""


def deduplicate_valid(table: str, order_by: str = "stored_at, object_key") -> str:
    """Return a subquery that keeps the first valid flattened row per tweet_id, ranked by `order_by`."""
    return f"""(SELECT * FROM {table} WHERE tweet_id IS NOT NULL AND text IS NOT NULL AND created_at IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY {order_by}) = 1)"""


FILES = parse_json_objects("bronze_objects", "body")
FLAT_FILES = f"(SELECT object_key, stored_at, folder_date, doc IS NULL AS corrupt, {FLAT_JSON_FIELDS} FROM {FILES})"
CLEAN_RECORDS = deduplicate_valid(flatten_records())

# The message log with the parsed `doc` and a rejection `reason` (null for accepted messages).
MESSAGES = f"""(
    SELECT *, CASE
        WHEN msg_value IS NULL OR msg_value = '' THEN 'empty'
        WHEN NOT json_valid(msg_value) THEN 'malformed'
        WHEN json(try_cast(msg_value AS JSON))::VARCHAR
             IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{{}}') THEN 'empty'
        WHEN doc IS NULL THEN 'not_object' END AS reason
    FROM {parse_json_objects("topic_messages", "msg_value")})"""

LATEST_COMMITS = """(SELECT * FROM offset_commits
                     QUALIFY row_number() OVER (PARTITION BY group_id, partition_id ORDER BY commit_id DESC) = 1)"""
