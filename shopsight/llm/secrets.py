"""Secrets in texts: credential patterns, and stretches of text too random to be words.

All of it is DataFrame expressions. Patterns find assigned passwords and tokens, access keys
and long hexadecimal strings. A second search looks at candidate strings, runs of 20 or more
characters that keys are made of, and slides a window over each. The window's Shannon entropy
follows from the counts of its characters; moving on by one character changes two counts, and
with them the running sum of n * log2(n). A window that is more random than words of its
character class ever are makes the candidate a secret, unless an allow-list names it harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.sources.tables import table_path

ASSIGNED = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
#: Runs of key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Kinds in the order in which spans of equal start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
#: Character classes with the least entropy, in bits per character, that a window of a secret
#: has. At most log2(20) = 4.32 is possible; hexadecimal characters give 4 at most. Strings
#: without a digit need less, as ``ALLOWED`` already leaves out those that read like words.
CLASSES = [(r"^[0-9a-fA-F-]+$", 3.1), (r"^[A-Z+/_=-]+$", 3.2), (r"^[A-Za-z+/_=-]+$", 3.5),
           (r"^[A-Za-z0-9+/_=-]+$", 3.75)]
#: Harmless strings: without a letter (rules, numbers, dates), UUIDs,
#: names in lower case joined by signs (slugs, paths), placeholders. Without a digit also: words in
#: capitals (never five consonants or four vowels in a row), constants' names, and camel-case names
#: (no capital with a single small letter after it, but for short words).
ALLOWED = [r"^[^A-Za-z]*$",
           r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^[a-z]*+(?:[-_/=+](?:[0-9]{1,4}+|[a-z]*+))*+$", r"(?i)example|placeholder|xxxx",
           r"^(?!.*(?>SCH|[CPST]H|CK|[B-DF-HJ-NP-TV-XZ]){5})(?!.*[AEIOUY]{4})[A-Z+/_=-]+$",
           r"^(?=.*[-_/])(?!.*[A-Z]{16})[A-Z_/-]+$",
           r"^(?=.*[a-z])(?!.*(?!As|At|By|Do|Id|If|In|Is|No|Of|On|Or|To|Up)[A-Z][a-z](?![a-z]))[A-Za-z+/_=-]+$"]


def spans(text: Column, pattern: str) -> Column:
    """Start, end and text of every match, in code points.

    The texts between the matches and the matches' own lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    return F.aggregate(
        F.arrays_zip(found.alias("found"), gaps.alias("gap")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out")),
        lambda acc, x: F.when(x["found"].isNull(), acc).otherwise(F.struct(
            (acc["at"] + x["gap"] + F.length(x["found"])).alias("at"),
            F.concat(acc["out"], F.array(F.struct(
                (acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + F.length(x["found"])).alias("end"),
                x["found"].alias("value")))).alias("out"))),
        lambda acc: acc["out"])


def highest_entropy(value: Column) -> Column:
    """The highest Shannon entropy of a window of ``WINDOW`` characters, in bits per character.

    ``value`` holds ASCII characters only. Characters enter the window one by one, and each
    one after the first ``WINDOW`` pushes another out.
    """
    chars = F.transform(F.split(value, ""), F.ascii)
    event = lambda code, by: F.struct(code.alias("code"), F.lit(by).alias("by"))
    # The characters that leave come from a second array, as looking them up would split ``value`` anew each time.
    pairs = F.arrays_zip(chars.alias("new"), F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), chars).alias("old"))
    events = F.flatten(F.transform(F.filter(pairs, lambda x: x["new"].isNotNull()), lambda x: F.when(
        x["old"].isNotNull(), F.array(event(x["old"], -1), event(x["new"], 1))).otherwise(F.array(event(x["new"], 1)))))
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def change(acc: Column, x: Column) -> Column:
        n = F.get(acc["counts"], x["code"])
        total = acc["total"] + term(n + x["by"]) - term(n)
        held = acc["held"] + x["by"]
        return F.struct(
            F.transform(acc["counts"], lambda m, k: F.when(k == x["code"], m + x["by"]).otherwise(m)).alias("counts"),
            held.alias("held"), total.alias("total"),
            F.when(held == WINDOW, F.least(acc["lowest"], total)).otherwise(acc["lowest"]).alias("lowest"))

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0).alias("held"),
                     F.lit(0.0).alias("total"), F.lit(1e9).alias("lowest"))
    return F.aggregate(events, start, change, lambda acc: F.log2(F.lit(float(WINDOW))) - acc["lowest"] / WINDOW)


def _is_random(value: Column) -> Column:
    """Whether a candidate isn't allowed and beats its character class's entropy."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.coalesce(*(F.when(value.rlike(pattern), bits) for pattern, bits in CLASSES))
    return F.when(allowed, False).otherwise(highest_entropy(value) >= least)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Find secrets in every text.

    Reads ``doc_id`` and ``text``; the other columns stay, but for those of the result's names.
    Adds ``secrets``, an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value``, in the order of start and then kind. The spans of the patterns are always
    listed; a random string is listed where it overlaps none of them. Null and empty texts
    have no spans. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = lambda pattern: F.when(text.rlike(pattern), spans(text, pattern)).otherwise(none)
    kept = docs.select(*[c for c in docs.columns if c not in ("secrets", "assign", "access", "hex", "entropy")])
    rows = kept.select(
        "*", F.filter(found(ASSIGNED), lambda s: F.length(F.regexp_replace(s["value"], ASSIGNED_VALUE, "")) >= 6).alias("assign"),
        found(ACCESS_KEY).alias("access"), found(HEX).alias("hex"), found(CANDIDATE).alias("entropy"))
    marked = lambda kind: F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"),
        s["end"].alias("end"), s["value"].alias("value")))
    rows = rows.withColumn("base", F.concat(*(marked(k) for k in KINDS[:3])))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    added = F.filter(marked("entropy"), lambda s: F.when(apart(s), _is_random(s["value"])).otherwise(False))
    return rows.select(*kept.columns, F.transform(F.array_sort(F.concat("base", added)), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
        .alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, and the places of all spans."""
    found = secret_spans(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
                        count("entropy").alias("n_entropy"))
