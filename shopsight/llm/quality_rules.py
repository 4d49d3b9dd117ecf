"""Quality rules for texts, and how far a text's make-up is from that of its language.

Plain rules count words, signs, repeated lines and repeated phrases. Beyond them each text is
compared with its language: the shares of its character classes and of the language's most
common words against the same shares over all texts of the language, by Jensen-Shannon distance
(0: equal, 1: nothing in common). Lists, tables, codes, keyword heaps and texts filed under a
wrong language are far from it. Short texts have ragged shares, so each comparison asks for a
minimum length, of the text and of its language.

All of it is DataFrame expressions. A text is measured where it lies; only the word counts of
whole languages and one small row per document are ever shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.store import materialize
from shopsight.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "#*$%&|<>"
#: Character classes in the order in which they are taken out of a text; signs are what is left.
CHARACTER_CLASSES = ["[a-z]", SPACE, r"[^\x00-\x7F]", "[A-Z]", "[0-9]"]

#: Words whose shares are compared, for each language.
COMMON_WORDS = 40
#: Words that a language needs in all its texts together to be a reference.
LANGUAGE_WORDS = 10_000
#: Least length of a text, in characters and in words, for either comparison.
LEAST_CHARS = 300
LEAST_WORDS = 100
#: Distances above these reject a text.
CHARACTER_DISTANCE = 0.25
WORD_DISTANCE = 0.5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def _repeated_words(windows: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    ``windows`` holds ``a``, ``b``, ``c`` and their place ``at``, sorted, so that equal windows
    are neighbours. Places of repeated windows are put in order again and overlaps are counted once.
    """
    same = lambda x, y: (x["a"] == y["a"]) & (x["b"] == y["b"]) & (x["c"] == y["c"])
    repeated = F.filter(windows, lambda x, k: F.coalesce(same(x, F.get(windows, k + 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(windows, k - 1)), F.lit(False)))
    return F.aggregate(
        F.sort_array(repeated["at"]), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, at: F.struct((at + 3).alias("end"), (acc["n"] + at + 3 - F.greatest(at, acc["end"])).alias("n")),
        lambda acc: acc["n"])


def _measured(docs: DataFrame) -> DataFrame:
    """One row per document: the rules' counts, and the number of characters of each class."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", text.alias("text"), _words(text).alias("words"))
    rest, lengths = F.col("text"), [F.length("text")]
    for k, chars in enumerate(CHARACTER_CLASSES):
        rows = rows.withColumn(f"rest{k}", F.regexp_replace(rest, f"{chars}+", ""))
        rest = F.col(f"rest{k}")
        lengths.append(F.length(rest))
    classes = F.array(*(a - b for a, b in zip(lengths, lengths[1:])), lengths[-1])
    n = F.size("words")
    windows = F.slice(F.arrays_zip(
        F.col("words").alias("a"), F.slice("words", 2, n).alias("b"), F.slice("words", 3, n).alias("c"),
        F.sequence(F.lit(0), n).alias("at")), 1, F.greatest(n - 2, F.lit(0)))
    rows = rows.select(
        "doc_id", "lang", n.cast("long").alias("n_words"), classes.alias("classes"),
        (lengths[-1] - F.length(F.translate(rest, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.split("text", "\n", -1).alias("lines"), F.sort_array(windows).alias("windows"))
    rows = rows.withColumn("lines", F.filter("lines", lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != ""))
    return rows.select(
        "doc_id", "lang", "n_words", "classes", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"))


def _common_in_texts(docs: DataFrame, common: DataFrame) -> DataFrame:
    """For each document, how often its language's common words occur in it, by their place.

    All words of a text are in one task, which adds them up before anything is shuffled.
    """
    words = docs.select("doc_id", "lang", F.explode(_words(F.col("text"))).alias("word"))
    places = common.select(F.col("lang").alias("of"), F.col("word").alias("common"), "place")
    words = words.join(places, F.col("lang").eqNullSafe(F.col("of")) & (F.col("word") == F.col("common")), "left")
    counts = words.groupBy("doc_id").agg(
        F.count("*").alias("total"), *(F.count_if(F.col("place") == k + 1).alias(f"n{k}") for k in range(COMMON_WORDS)))
    return counts.select("doc_id", "total", _with_rest(F.array(*(f"n{k}" for k in range(COMMON_WORDS))), F.col("total")).alias("counts"))


def _common_words(docs: DataFrame) -> DataFrame:
    """The most frequent words of each language: lang, word, n and place (1 to ``COMMON_WORDS``)."""
    counts = (docs.select("lang", F.explode(_words(F.col("text"))).alias("word"))
              .groupBy("lang", "word").agg(F.count("*").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return counts.withColumn("place", place).where(F.col("place") <= COMMON_WORDS)


def _references(measured: DataFrame, common: DataFrame) -> DataFrame:
    """For each language with enough words, the shares of character classes and common words."""
    sums = [F.sum(F.col("classes")[k]) for k in range(len(CHARACTER_CLASSES) + 1)]
    totals = measured.groupBy("lang").agg(F.sum("n_words").alias("total"), F.array(*sums).alias("chars"))
    totals = totals.withColumn("n_chars", reduce(Column.__add__, (F.col("chars")[k] for k in range(len(sums)))))
    places = [F.sum(F.when(F.col("place") == k + 1, F.col("n")).otherwise(0)) for k in range(COMMON_WORDS)]
    words = common.groupBy(F.col("lang").alias("of")).agg(F.array(*places).alias("words"))
    return (totals.join(words, F.col("lang").eqNullSafe(F.col("of"))).where(F.col("total") >= LANGUAGE_WORDS)
            .select("of", _shares(F.col("chars"), F.col("n_chars")).alias("usual_chars"),
                    _shares(_with_rest(F.col("words"), F.col("total")), F.col("total")).alias("usual_words")))


def _with_rest(counts: Column, total: Column) -> Column:
    """Counts followed by what they lack of ``total``."""
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)))


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x.cast("double"), total), F.lit(0.0)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance of two arrays of shares, each adding up to 1: from 0 (equal) to 1 (disjoint)."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Measure every text, and tell which ones pass the rules.

    Reads ``doc_id``, ``text`` and ``lang``; other columns are ignored. Returns per document:

    - ``n_words`` (runs without white space) and ``word_chars``, their characters;
    - ``n_symbols``, the characters of ``SYMBOLS``;
    - ``n_dup_lines``, lines with a word that equal an earlier line of the text;
    - ``n_repeat_words``, words in three-word windows that the text holds twice or more;
    - ``base_failed``: fewer than 50 words, or more than half of them in repeated windows;
    - ``kept``: not ``base_failed``, and neither distance above its limit;
    - ``char_distance`` and ``word_distance`` from the text's language, null where the text or the
      language is too short to compare.

    Rows with the same doc_id are compared with their language by the words of all of them. Null texts count as empty; they have no words and fail. Rows without a language are compared
    with each other. An empty table gives an empty result.
    """
    common = materialize(_common_words(docs), "common-words")
    measured = materialize(_measured(docs), "measured")
    usual = materialize(_references(measured, common), "languages")
    rows = measured.join(_common_in_texts(docs, common), "doc_id", "left")
    rows = rows.join(usual, F.col("lang").eqNullSafe(F.col("of")), "left")
    chars = F.aggregate("classes", F.lit(0), lambda a, x: a + x)
    far = lambda enough, counts, total, usual: F.when(
        enough, jensen_shannon_distance(_shares(F.col(counts), F.col(total)), F.col(usual)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = (F.coalesce(F.col(name) > limit, F.lit(False))
           for name, limit in (("char_distance", CHARACTER_DISTANCE), ("word_distance", WORD_DISTANCE)))
    return (rows.select("*", chars.alias("chars"), failed.alias("base_failed"))
            .withColumn("char_distance", far(F.col("chars") >= LEAST_CHARS, "classes", "chars", "usual_chars"))
            .withColumn("word_distance", far(F.col("n_words") >= LEAST_WORDS, "counts", "total", "usual_words"))
            .select("doc_id", "n_words", (F.col("chars") - F.col("classes")[1]).cast("long").alias("word_chars"),
                    "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    reduce(lambda kept, far: kept & ~far, odd, ~F.col("base_failed")).alias("kept"),
                    "char_distance", "word_distance"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rules' measures and verdict for all documents."""
    return quality_rules(spark.read.parquet(table_path(tables_dir, "documents")))
