"""Match-detail documents: usable rows, the current document per match, players.

A landed detail row is *usable* when its ``result`` parsed, carries a match id
and is not an error response.  A match can be fetched more than once; its
*current* document is the usable row with the latest ``fetched_at``, ties
broken by the greatest ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.schemas import MATCH_FIELDS, PLAYER_FIELDS


def slim_details(details: DataFrame, player_fields: list[str] | None = None,
                 extra_match_fields: list[str] | None = None) -> DataFrame:
    """Detail rows reduced to the match fields (and any extra ones) and the named player fields.

    The projection sits directly on the scan, so the Parquet reader skips all
    other fields, above all each player's ability-upgrade list.  The result keeps
    the shape (file_name, fetched_at, result{..., players[...]}) every other
    function here expects; NULL results and NULL player lists stay NULL.
    """
    fields = player_fields or PLAYER_FIELDS
    r = F.col("result")
    players = F.arrays_zip(*[F.col(f"result.players.{f}").alias(f) for f in fields])
    kept = ["match_id", "start_time", "radiant_win", "duration", "cluster", "lobby_type", "error", *(extra_match_fields or [])]
    result = F.when(r.isNotNull(), F.struct(*[r[c].alias(c) for c in kept],
                                            F.when(r["players"].isNotNull(), players).alias("players")))
    return details.select("file_name", "fetched_at", result.alias("result"))


def usable_details(details: DataFrame) -> DataFrame:
    """Rows whose result parsed, has a match id and is not an error."""
    r = F.col("result")
    return details.where(r.isNotNull() & r["match_id"].isNotNull() & r["error"].isNull())


def rejected_details(details: DataFrame) -> DataFrame:
    """Rows set aside by :func:`usable_details`, with the reason."""
    r = F.col("result")
    reason = (
        F.when(r.isNull(), F.lit("unparsable"))
        .when(r["error"].isNotNull(), F.lit("error_response"))
        .when(r["match_id"].isNull(), F.lit("no_match_id"))
    )
    return details.select("file_name", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def current_documents(details: DataFrame) -> DataFrame:
    """One usable document per match: the latest fetch, ties by greatest file name.

    A ``row_number() = 1`` filter lets Spark insert a per-partition group limit
    before the shuffle, so at most one row per match and input partition is
    exchanged even when one match was fetched very many times.
    """
    u = usable_details(details).withColumn("match_id", F.col("result.match_id"))
    w = Window.partitionBy("match_id").orderBy(F.col("fetched_at").desc(), F.col("file_name").desc())
    return u.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def first_documents(details: DataFrame) -> DataFrame:
    """One usable document per match: the earliest fetch, ties by smallest file name."""
    u = usable_details(details).withColumn("match_id", F.col("result.match_id"))
    w = Window.partitionBy("match_id").orderBy(F.col("fetched_at").asc(), F.col("file_name").asc())
    return u.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def player_rows(documents: DataFrame, extra_player_fields: list[str] | None = None,
                with_position: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``result.players``: 16 player and 6 match fields.

    Each player field is taken as its own array (``result.players.<field>``),
    the arrays are zipped and expanded with ``inline`` beside the match fields:
    one projection and one generator, no shuffle.  Addressing fields this way
    lets the Parquet reader skip every player field that is not needed (the
    ability-upgrade lists above all).  Documents with a NULL or empty list give
    no rows.  With ``with_position`` the element's 0-based index is kept as
    ``position``; ``keep`` names columns of the document to repeat on each row.
    """
    fields = PLAYER_FIELDS + [f for f in (extra_player_fields or []) if f not in PLAYER_FIELDS]
    arrays = [F.col(f"result.players.{f}").alias(f) for f in fields]
    if with_position:
        n = F.size("result.players")
        arrays.append(F.when(n > 0, F.sequence(F.lit(0), n - 1)).alias("position"))
    # Documents chosen per match already carry a top-level match_id they are
    # partitioned by; reusing that column (rather than re-deriving it from
    # result.match_id) lets later groupings by match reuse the partitioning.
    matches = [F.col(m) if m == "match_id" and m in documents.columns else F.col(f"result.{m}").alias(m)
               for m in MATCH_FIELDS]
    out = documents.select(*matches, *keep, F.inline(F.arrays_zip(*arrays)))
    return out.select(*fields, *MATCH_FIELDS, *(["position"] if with_position else []), *keep)


def current_player_rows(details: DataFrame, **kwargs) -> DataFrame:
    """Player rows of each match's current detail document."""
    return player_rows(current_documents(details), **kwargs)


def resolve_details(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """The detail documents of the listed ids (the second API call as a set operation).

    ``ids`` has ``match_id``; ``documents`` is landed detail rows.  A left semi
    join: each document appears once however often its id was listed.
    """
    docs = documents.withColumn("match_id", F.col("result.match_id"))
    return docs.join(ids.select("match_id"), "match_id", "left_semi")
