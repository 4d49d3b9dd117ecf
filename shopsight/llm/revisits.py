"""Resolve "not modified" revisit records of a web archive to the responses they stand for.

A revisit says that a page was unchanged since an earlier capture, whose content it doesn't
repeat. Each one is joined to the latest earlier full response of the same canonical URL, and
counts as resolved if its validators agree with that response's. Its record then gets the
response's headers, updated by those that a 304 response may change.

The join is an as-of join without a window over a whole URL, as one URL may hold a large part
of all captures. Captures fall into days; per URL and day one row has the last full response,
and only these rows are carried forward from day to day. Within a day and URL, captures of one
hour are handled the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 response updates in a stored response (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ["cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified"]
#: Query parameters that name a campaign or session, not a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|sessionid|sid|phpsessid)="
HOUR, DAY = 3600, 86400


def canonical_url(url: Column) -> Column:
    """One form for all spellings of a page's address.

    Drops the scheme, user, ``www.``, default port, fragment, tracking parameters and closing
    slash; lowers the host; sorts the other parameters. A text without a scheme is taken as
    one that lacks it.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"(?i)^[a-z][a-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                     lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(query), "&")))
                    .otherwise(""))


def _carry(rows: DataFrame, group: list[str], step: str, finer: str) -> DataFrame:
    """Add ``earlier``: the last ``full`` of the group's steps before the row's own."""
    last = rows.groupBy(*group, step).agg(F.max(finer).alias("last"))
    before = Window.partitionBy(*group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    return last.select(*group, step, F.last("last", ignorenulls=True).over(before).alias("earlier"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to the latest earlier full response of its URL.

    ``records`` has ``record_id`` (unique, not null), ``url``, ``fetched`` (timestamp),
    ``kind`` ("response" or "revisit"), ``payload_digest`` and ``headers`` (a map with names in
    lower case); other columns are ignored. Returns one row per revisit: ``record_id``,
    ``canonical_url``, ``fetched``, ``refers_to`` (the response's record_id), ``status`` and
    ``headers``. The status is

    - ``resolved``: every validator that both records have (payload digest, etag,
      last-modified) is equal, and there is at least one;
    - ``mismatch``: one differs;
    - ``unverified``: they have none in common;
    - ``orphan``: there is no earlier response, or the revisit lacks its URL or time.

    Only resolved revisits have merged headers; others keep their own. Of responses at the
    same time the one with the largest record_id counts; a response at the revisit's own time
    isn't earlier. An empty table gives an empty result.
    """
    seconds = F.unix_micros("fetched")
    rows = records.select("record_id", canonical_url(F.col("url")).alias("canonical_url"), "fetched", "kind",
                          seconds.alias("at"), F.floor(seconds / (DAY * 1_000_000)).alias("day"),
                          F.floor(seconds / (HOUR * 1_000_000)).alias("hour"))
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id"))
    timed = rows.where("canonical_url IS NOT NULL AND at IS NOT NULL").withColumn("full", full)
    days = _carry(timed, ["canonical_url"], "day", "full").withColumnRenamed("earlier", "day_before")
    hours = _carry(timed, ["canonical_url", "day"], "hour", "full").withColumnRenamed("earlier", "hour_before")
    within = Window.partitionBy("canonical_url", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.coalesce(F.max("full").over(within), "hour_before", "day_before")
    found = (timed.join(hours, ["canonical_url", "day", "hour"]).join(days, ["canonical_url", "day"])
             .select("record_id", "kind", latest["record_id"].alias("refers_to")).where("kind = 'revisit'").drop("kind"))

    about = records.select("record_id", "payload_digest", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"))
    stored = about.select(F.col("record_id").alias("refers_to"), F.struct("payload_digest", "headers").alias("stored"))
    joined = (rows.where("kind = 'revisit'").select("record_id", "canonical_url", "fetched")
              .join(found, "record_id", "left").join(about, "record_id").join(stored, "refers_to", "left"))
    pairs = [(F.col("payload_digest"), F.col("stored.payload_digest")),
             *((F.col("headers")[h], F.col("stored.headers")[h]) for h in ("etag", "last-modified"))]
    same = F.array_compact(F.array(*(a == b for a, b in pairs)))
    status = (F.when(F.col("refers_to").isNull(), "orphan").when(F.size(same) == 0, "unverified")
              .when(F.forall(same, lambda x: x), "resolved").otherwise("mismatch"))
    new = F.map_filter("headers", lambda k, v: k.isin(UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter("stored.headers", lambda k, v: ~F.array_contains(F.map_keys(new), k)), new)
    return joined.select("record_id", "canonical_url", "fetched", "refers_to", status.alias("status"),
                         F.when(status == "resolved", merged).otherwise(F.col("headers")).alias("headers"))
