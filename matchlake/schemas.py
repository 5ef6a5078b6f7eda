"""Explicit schemas for every input the jobs read.

Reading with a declared schema avoids an inference pass over the data, keeps
integer widths stable (inference widens every number to long) and lets the
Parquet and JSON readers prune fields the jobs never touch.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Account id shared by every player who hides their profile.
PLACEHOLDER_ACCOUNT = 4294967295

# Player slots below this value are on the first side ("radiant"), above it on
# the second side; the slot equal to it belongs to neither.
SIDE_THRESHOLD = 10

# The ten inventory columns of a player, in storage order: six inventory slots,
# three backpack slots and the neutral slot.
ITEM_SLOTS = [
    "item_0", "item_1", "item_2", "item_3", "item_4", "item_5",
    "backpack_0", "backpack_1", "backpack_2", "item_neutral",
]

# Marker prefixes on internal catalog names.
HERO_MARKER = "npc_hero_"
ITEM_MARKER = "item_"

# The 22 columns of the keyless staging table, in declared order.
STAGING_FIELDS: list[tuple[str, T.DataType]] = (
    [("account_id", T.LongType()), ("player_slot", T.IntegerType()), ("hero_id", T.IntegerType())]
    + [(c, T.IntegerType()) for c in ITEM_SLOTS]
    + [
        ("leaver_status", T.IntegerType()),
        ("gold_per_min", T.IntegerType()),
        ("xp_per_min", T.IntegerType()),
        ("radiant_win", T.BooleanType()),
        ("duration", T.IntegerType()),
        ("start_time", T.LongType()),
        ("match_id", T.LongType()),
        ("cluster", T.IntegerType()),
        ("lobby_type", T.IntegerType()),
    ]
)
STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

# Player fields of a detail document that the staging table keeps (16), and the
# match fields pushed down into each player row (6).
PLAYER_FIELDS = [n for n in STAGING_COLUMNS if n not in
                 ("radiant_win", "duration", "start_time", "match_id", "cluster", "lobby_type")]
MATCH_FIELDS = ["radiant_win", "duration", "start_time", "match_id", "cluster", "lobby_type"]

# Row image inside a change envelope: the staging row with radiant_win as 0/1.
CHANGE_IMAGE_SCHEMA = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "radiant_win" else t, True) for n, t in STAGING_FIELDS]
)

SOURCE_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])

# The change envelope's payload.  The per-message "schema" block is left out on
# purpose: it repeats the field types in every message and is never needed.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("before", CHANGE_IMAGE_SCHEMA),
    T.StructField("after", CHANGE_IMAGE_SCHEMA),
    T.StructField("source", SOURCE_SCHEMA),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("transaction", TRANSACTION_SCHEMA),
])

CORRUPT_FIELD = "_corrupt_record"
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("payload", PAYLOAD_SCHEMA),
])

# A change topic as a stream reader sees it (also the landed table's layout).
TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Match-listing response body.
LISTING_PLAYER_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("player_slot", T.IntegerType()),
    T.StructField("hero_id", T.IntegerType()),
])
LISTING_MATCH_SCHEMA = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_seq_num", T.LongType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("lobby_type", T.IntegerType()),
    T.StructField("radiant_team_id", T.LongType()),
    T.StructField("dire_team_id", T.LongType()),
    T.StructField("players", T.ArrayType(LISTING_PLAYER_SCHEMA)),
])
LISTING_BODY_SCHEMA = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("status", T.IntegerType()),
        T.StructField("num_results", T.IntegerType()),
        T.StructField("total_results", T.IntegerType()),
        T.StructField("results_remaining", T.IntegerType()),
        T.StructField("matches", T.ArrayType(LISTING_MATCH_SCHEMA)),
    ])),
    T.StructField(CORRUPT_FIELD, T.StringType()),
])

# Match-detail document.
ABILITY_UPGRADE_SCHEMA = T.StructType([
    T.StructField("ability", T.IntegerType()),
    T.StructField("time", T.IntegerType()),
    T.StructField("level", T.IntegerType()),
])
_DETAIL_PLAYER_INTS = (
    ["player_slot", "hero_id"] + ITEM_SLOTS
    + ["kills", "deaths", "assists", "leaver_status", "last_hits", "denies",
       "gold_per_min", "xp_per_min", "level", "hero_damage", "tower_damage",
       "hero_healing", "gold", "gold_spent", "scaled_hero_damage",
       "scaled_tower_damage", "scaled_hero_healing"]
)
DETAIL_PLAYER_SCHEMA = T.StructType(
    [T.StructField("account_id", T.LongType())]
    + [T.StructField(n, T.IntegerType()) for n in _DETAIL_PLAYER_INTS]
    + [T.StructField("ability_upgrades", T.ArrayType(ABILITY_UPGRADE_SCHEMA))]
)
_DETAIL_MATCH_INTS = [
    "duration", "pre_game_duration", "first_blood_time", "cluster", "lobby_type",
    "game_mode", "human_players", "leagueid", "radiant_score", "dire_score",
    "tower_status_radiant", "tower_status_dire", "barracks_status_radiant",
    "barracks_status_dire", "flags", "engine", "positive_votes", "negative_votes",
]
DETAIL_RESULT_SCHEMA = T.StructType(
    [T.StructField("match_id", T.LongType()),
     T.StructField("match_seq_num", T.LongType()),
     T.StructField("start_time", T.LongType()),
     T.StructField("radiant_win", T.BooleanType())]
    + [T.StructField(n, T.IntegerType()) for n in _DETAIL_MATCH_INTS]
    + [T.StructField("error", T.StringType()),
       T.StructField("players", T.ArrayType(DETAIL_PLAYER_SCHEMA))]
)
# One landed detail document: its file, fetch time and parsed result.
DETAIL_TABLE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("result", DETAIL_RESULT_SCHEMA),
])
# A raw detail document as the API returns it.
DETAIL_DOCUMENT_SCHEMA = T.StructType([T.StructField("result", DETAIL_RESULT_SCHEMA)])

LISTING_TABLE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

HERO_CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])
ITEM_CATALOG_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("localized_name", T.StringType()),
])

TABLE_SCHEMAS = {
    "match_details": DETAIL_TABLE_SCHEMA,
    "match_listings": LISTING_TABLE_SCHEMA,
    "staged_players": STAGING_SCHEMA,
    "player_changes": TOPIC_SCHEMA,
    "hero_catalog": HERO_CATALOG_SCHEMA,
    "item_catalog": ITEM_CATALOG_SCHEMA,
}
