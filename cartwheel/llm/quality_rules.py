"""Quality rules for documents, with the frequency of their lines across each host.

All work uses built-in DataFrame functions.  A document's own figures come from
one projection; the cross-document part counts, per host and normalised line, in
how many different documents the line stands, and removes lines above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import start, written

# A document needs this many words, and at most this percentage of them in repeated 3-word windows.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A line is boilerplate if it stands in at least this many different documents of a host
# and in at least this percentage of the host's documents.
MIN_LINE_DOCS = 10
MIN_LINE_PERCENT = 1
# A line of several words does not recur by chance: in this many documents it is boilerplate of a host of any size.
LONG_LINE_WORDS = 5
LONG_LINE_DOCS = 100
# A document is depleted if at most this percentage of its words is left.
DEPLETED_PERCENT = 30
# A depleted document with at most this percentage of its words left is a near copy of others.
COPY_PERCENT = 10

_SPACE = " \t\n\x0b\x0c\r"
_SPACES = "[ \\t-\\r]+"


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the document's own figures and their verdict, replacing columns of the same names.

    n_words; word_chars: code points in words; n_symbols: characters of ``#*$%&|<>``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in
    3-word windows that occur at least twice; base_failed.  A NULL text counts as empty.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACE))
    step = docs.withColumns({
        "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES, -1)),
        "_lines": F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(_SPACE)) != ""),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    })
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))),
    })
    step = _with_repeated_words(step)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    return step.withColumn("base_failed", failed).drop("_words", "_lines", "_windows")


def _with_repeated_words(step: DataFrame) -> DataFrame:
    """Add n_repeat_words: words covered by windows whose hash occurs at least twice.

    Hash and place of a window share one number, the place in the low bits that the
    document's length needs, so that a plain sort brings equal windows together.
    """
    none = F.array().cast("array<bigint>")
    bits = F.length(F.bin(F.size("_windows")))
    step = step.withColumn("_low", F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
    step = step.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) == F.size("_windows"), none).otherwise(
        F.sort_array(F.transform("_windows", lambda x, i: x.bitwiseAND(F.bitwise_not("_low")).bitwiseOR(i.cast("long"))))))

    def window(i: Column) -> Column:
        return F.get("_windows", F.get("_sorted", i).bitwiseAND(F.col("_low")).cast("int"))

    repeated = F.filter("_sorted", lambda _, i: window(i).eqNullSafe(window(i - 1)) | window(i).eqNullSafe(window(i + 1)))
    places = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(F.col("_low"))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("n"), p.alias("last")))
    return step.withColumn("n_repeat_words", covered["n"]).drop("_low", "_sorted")


def judged(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           host_column: str = "source") -> DataFrame:
    """One row per input row: the document's figures, removed_lines, removed_words and kept.

    removed_lines are the places of lines that are boilerplate of the host, counted from 0,
    or NULL; removed_words are their words.  kept is false if the document's own figures
    fail or removal leaves too few of its words.  Of near copies that share nearly all
    their lines with each other only, one text is kept and loses no line.
    """
    start(docs.sparkSession)
    keys = ["id", "text_key", "host"]
    slim = docs.select(F.col(id_column).alias("id"), _text(text_column).alias("text"), _host(host_column).alias("host"))
    slim = slim.withColumn("text_key", F.xxhash64("text"))
    own = measured(slim, "text").drop("text")
    removed = boilerplate(slim).withColumnsRenamed({k: f"{k}_r" for k in keys})
    same = [own[k].eqNullSafe(removed[f"{k}_r"]) for k in keys]
    joined = own.join(removed, same, "left").drop(*[f"{k}_r" for k in keys])
    joined = joined.withColumn("removed_words", F.coalesce("removed_words", F.lit(0).cast("long")))
    left = F.col("n_words") - F.col("removed_words")
    joined = written(joined.withColumn("kept", ~F.col("base_failed") & (left * 100 > F.col("n_words") * DEPLETED_PERCENT)), "figures")
    return _with_one_of_each_family(joined)


def _with_one_of_each_family(figures: DataFrame) -> DataFrame:
    """Keep one text, whole, of near copies that would all go because they share their lines."""
    copy = (~F.col("base_failed") & ~F.col("kept")
            & ((F.col("n_words") - F.col("removed_words")) * 100 <= F.col("n_words") * COPY_PERCENT))
    spared = (figures.where("rarest_line IS NOT NULL").groupBy("host", "rarest_line")
              .agg(F.max("kept").alias("any_kept"), F.min(F.when(copy, F.col("text_key"))).alias("_text_key"))
              .where("NOT any_kept AND _text_key IS NOT NULL").select(F.col("host").alias("_host"), "_text_key").distinct())
    joined = figures.join(spared, (figures["text_key"] == spared["_text_key"]) & (figures["host"] == spared["_host"]), "left")
    whole = F.col("_text_key").isNotNull()
    return joined.withColumns({
        "kept": F.col("kept") | whole,
        "removed_lines": F.when(~whole, F.col("removed_lines")),
        "removed_words": F.when(whole, 0).otherwise(F.col("removed_words")).cast("long"),
    }).drop("_text_key", "_host", "rarest_line")


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _host(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def boilerplate(slim: DataFrame) -> DataFrame:
    """Places and words of boilerplate lines, and the rarest one: one row per document that has such lines.

    ``slim`` has id, text, host and text_key.  Lines are compared in lower case, with
    digits as 0 and runs of white space as one space.  A line counts once per different
    text, so a text that was copied many times does not turn its own lines into boilerplate.
    """
    keys = ["id", "text_key", "host"]
    plain = F.regexp_replace(F.regexp_replace(F.lower("text"), "[0-9]", "0"), "[ \\t\\x0B\\f\\r]+", " ")
    lines = F.transform(F.split(plain, "\n", -1), lambda x, i: F.struct(i.alias("place"), F.btrim(x).alias("plain")))
    hashed = F.transform(F.filter(lines, lambda x: x["plain"] != ""), lambda x: F.struct(
        x["place"].alias("place"), F.xxhash64(x["plain"]).alias("line"),
        F.size(F.split(x["plain"], " ", -1)).cast("long").alias("words")))
    # A repeated row repeats its lines.
    single = written(slim.select(*keys, F.inline(hashed)).distinct(), "lines")
    sizes = slim.groupBy("host").agg(F.count("*").alias("docs"))
    common = (single.select("host", "line", "words", "text_key").distinct()
              .groupBy("host", "line", "words").agg(F.count("*").alias("found_in")).where(F.col("found_in") >= MIN_LINE_DOCS)
              .join(sizes, "host").where((F.col("found_in") * 100 >= F.col("docs") * MIN_LINE_PERCENT)
                                         | ((F.col("words") >= LONG_LINE_WORDS) & (F.col("found_in") >= LONG_LINE_DOCS)))
              .select("host", "line", "found_in"))
    return (single.join(common, ["host", "line"]).groupBy(*keys)
            .agg(F.sort_array(F.collect_list("place")).alias("removed_lines"), F.sum("words").alias("removed_words"),
                 F.min(F.struct("found_in", "line"))["line"].alias("rarest_line")))


def only_kept(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents whose verdict is to keep them, without their host's boilerplate lines.

    All columns stay; n_chars, if there is one, follows a text that lost lines.
    """
    verdicts = (judged(docs, id_column, text_column, host_column).where(~F.col("kept") | F.col("removed_lines").isNotNull())
                .select(F.col("id").alias("_id"), F.col("text_key").alias("_text_key"), F.col("host").alias("_host"),
                        F.col("kept").alias("_kept"), F.col("removed_lines").alias("_removed")).distinct())
    # Text key and host are never NULL; they spread the rows, and the id is compared with NULL as a value.
    same = ((F.xxhash64(_text(text_column)) == F.col("_text_key")) & (_host(host_column) == F.col("_host"))
            & F.col(id_column).eqNullSafe(F.col("_id")))
    # The slim verdicts are hashed, so that whole texts need no sorting.
    kept = docs.join(verdicts.hint("shuffle_hash"), same, "left").where(F.coalesce("_kept", F.lit(True)))
    kept = kept.withColumn("_lines", F.when(F.col("_removed").isNotNull(), F.split(text_column, "\n", -1)))
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_removed")
    left = F.array_join(F.transform(places, lambda i: F.get("_lines", i)), "\n")
    kept = kept.withColumn(text_column, F.when(F.col("_removed").isNotNull(), left).otherwise(F.col(text_column)))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("_removed").isNotNull(), F.length(text_column)).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)
