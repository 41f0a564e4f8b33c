"""Flattening fetched random-user API responses into rows of a users table.

Each fetch landed one response body. Only the first user of ``results`` is used. A fetch is
accepted when its status is 200, its body is a JSON object, ``results`` holds at least one user and
that user has all six values; otherwise it is set apart with the first reason that applies.
Landed copies share a ``fetch_id`` and are identical, so one row per fetch is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ("firstname", "lastname", "country", "username", "password", "email")

# Where the six values are in the first user.
USER_PATHS = {
    "firstname": "$.name.first",
    "lastname": "$.name.last",
    "country": "$.location.country",
    "username": "$.login.username",
    "password": "$.login.password",
    "email": "$.email",
}


def json_object(body: Column) -> Column:
    """``body`` as a variant if the whole of it is one JSON object, else null.

    The parser stops at the end of the first value, so the body is parsed as the only element of an
    array and as the only value of an object: what follows it would break one or the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    return F.when(alone & body.rlike(r"^\s*\{"), F.try_variant_get(listed, "$[0]", "variant"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct fetch: fetch_id, status_code, the six values and ``reason``
    (null when accepted, else 'status', 'unparseable', 'no_results' or 'missing_field').

    Each body is parsed once, in its own projection, on the map side; landed copies are then
    dropped by fetch_id, so only the short classified rows are shuffled and a later filter on
    ``reason`` stays above the de-duplication instead of parsing again.
    """
    parsed = payloads.select(
        "fetch_id",
        "status_code",
        json_object(F.col("payload")).alias("_body"),
    ).withColumn("_user", F.try_variant_get("_body", "$.results[0]", "variant"))
    fields = {k: F.try_variant_get("_user", path, "string") for k, path in USER_PATHS.items()}
    any_missing = F.lit(False)
    for c in fields.values():
        any_missing = any_missing | c.isNull()
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), F.lit("status"))
        .when(F.col("_body").isNull(), F.lit("unparseable"))
        .when(F.col("_user").isNull(), F.lit("no_results"))
        .when(any_missing, F.lit("missing_field"))
    )
    classified = parsed.select(
        "fetch_id",
        "status_code",
        *[v.alias(k) for k, v in fields.items()],
        reason.alias("reason"),
    )
    return classified.dropDuplicates(["fetch_id"])


def flatten_users(payloads: DataFrame) -> DataFrame:
    """Accepted fetches as (fetch_id, firstname, lastname, country, username, password, email)."""
    return (
        classify_payloads(payloads)
        .filter(F.col("reason").isNull())
        .select("fetch_id", *USER_COLUMNS)
    )


def payload_rejects(payloads: DataFrame) -> DataFrame:
    """Fetches that give no users row, with status_code and the first reason that applies."""
    return (
        classify_payloads(payloads)
        .filter(F.col("reason").isNotNull())
        .select("fetch_id", "status_code", "reason")
    )


def csv_field(c: Column) -> Column:
    """A CSV field: quoted with inner quotes doubled when it holds a comma, quote or line break."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c)


def users_csv_lines(users: DataFrame) -> DataFrame:
    """(fetch_id, line): the six values as one header-less CSV line."""
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in USER_COLUMNS])
    return users.select("fetch_id", line.alias("line"))
