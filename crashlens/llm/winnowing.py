"""Document fingerprints by winnowing, in column expressions only.

Every run of ``gram_words`` words is hashed.  Of each ``window`` consecutive
hashes the smallest is kept, the rightmost on a tie, together with its position.
Two texts that share ``window + gram_words - 1`` consecutive words therefore
share a kept hash, wherever the passage stands in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.tables import read

#: A kept hash is one number: 40 bits of hash above 24 bits of position, counted down so that the rightmost is smallest.
PLACE_BITS = 24
#: Documents are put side by side in runs of 2 to the power of this many ids.
RUN_BITS = 12
#: Runs are put in order in groups of 2 to the power of this many.
GROUP_BITS = 20


def lower_words(text: Column) -> Column:
    """The words of ``text`` in lower case, cut at ASCII white space; null has none."""
    return F.array_remove(F.split(F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", " " * 5), " "), "")


def winnow(text: Column, gram_words: int = 4, window: int = 8) -> Column:
    """Kept hashes of ``text`` in order of position; empty without words.

    A text of fewer words than a gram is one gram.
    """
    grams = F.transform(lower_words(text), lambda word: F.xxhash64(word))
    last = (1 << PLACE_BITS) - 1

    def packed(words: Column) -> Column:
        gram = lambda x, i: F.xxhash64(x, *[F.get(words, i + F.lit(n)) for n in range(1, gram_words)])
        place = lambda i: F.lit(last) - i.cast("long").bitwiseAND(F.lit(last))
        every = F.transform(words, lambda x, i: F.shiftleft(F.shiftright(gram(x, i), PLACE_BITS), PLACE_BITS) + place(i))
        return F.slice(every, 1, F.greatest(F.size(words) - F.lit(gram_words - 1), F.least(F.size(words), F.lit(1))))

    def smallest(hashes: Column) -> Column:
        windows = F.slice(hashes, 1, F.greatest(F.size(hashes) - F.lit(window - 1), F.least(F.size(hashes), F.lit(1))))
        return F.array_distinct(F.transform(windows, lambda _, i: F.array_min(F.slice(hashes, i + F.lit(1), window))))

    return _with(_with(grams, packed), smallest)


def _with(value: Column, then) -> Column:
    """``then(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def as_text(kept: Column) -> Column:
    """A fingerprint as text: 16 hex digits for each kept hash and position."""
    return F.lower(F.array_join(F.transform(kept, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def likeness(left: Column, right: Column) -> Column:
    """Shared part (0 to 1) of two fingerprints' hashes, positions aside; two empty ones are alike."""
    hashes = lambda kept: F.array_distinct(F.transform(kept, lambda x: F.shiftright(x, PLACE_BITS)))

    def share(pair: Column) -> Column:
        both = F.size(F.array_intersect(pair["a"], pair["b"]))
        either = F.size(pair["a"]) + F.size(pair["b"]) - both
        return F.when(either == 0, 1.0).otherwise(both / either)

    return _with(F.struct(hashes(left).alias("a"), hashes(right).alias("b")), share)


def fingerprint(docs: DataFrame, text_col: str = "text", gram_words: int = 4, window: int = 8) -> DataFrame:
    """``docs`` with a column kept: the winnowed hashes of ``text_col``.

    Every row gets its own, repeated rows too; a column named kept is replaced.
    """
    return docs.withColumn("kept", winnow(F.col(text_col), gram_words, window))


def with_previous(numbers: DataFrame, bits: int) -> DataFrame:
    """``numbers`` (n, value) with ``before``: the value at the next smaller n, for the smallest n that at the largest.

    The whole numbers n are distinct and have ``bits`` bits.  They may lie as far
    apart as they like: no task puts more than 2^20 of them in order.
    """
    if bits <= GROUP_BITS:
        last = F.max_by("value", "n").over(Window.partitionBy())
        return numbers.withColumn("before", F.coalesce(F.lag("value").over(Window.orderBy("n")), last))
    group = F.shiftright("n", GROUP_BITS)
    inside = F.lag("value").over(Window.partitionBy("part").orderBy("n"))
    lasts = numbers.groupBy(group.alias("n")).agg(F.max_by("value", "n").alias("value"))
    earlier = with_previous(lasts, bits - GROUP_BITS).select(F.col("n").alias("part"), "before")
    placed = numbers.withColumn("part", group).withColumn("inside", inside)
    return placed.join(earlier, "part").select("n", "value", F.coalesce("inside", "before").alias("before"))


def beside_next(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, run, guest): the rows of ``docs`` in runs that each end with the first row of the run after it.

    Whole-number ids are dealt out in runs of consecutive ids, so whoever sorts a
    run sees every row beside the one that follows it.  The last run is followed
    by the first.  Rows without an id form a run of their own without a guest.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.shiftright(F.col(id_col).cast("long"), RUN_BITS).alias("run"))
    firsts = rows.where("id is not null").groupBy("run").agg(F.min_by(F.struct("id", "text"), "id").alias("first"))
    runs = rows.where("id is not null").select(F.col("run").alias("n"), F.col("run").alias("value")).distinct()
    joined = with_previous(runs, 64 - RUN_BITS).select(F.col("n").alias("run"), "before")
    guests = firsts.join(joined, "run").select("first.*", F.col("before").alias("run"))
    return rows.withColumn("guest", F.lit(False)).union(guests.withColumn("guest", F.lit(True)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = Window.partitionBy("run").orderBy("guest", "id", "text")
    pairs = fingerprint(beside_next(docs, "doc_id", "text")).select(
        F.col("id").alias("doc_id"), "text", "kept", "guest",
        F.lead("text").over(following).alias("next_text"), F.lead("kept").over(following).alias("next_kept"),
    ).where("not guest")
    size = F.char_length("text")
    quarter = F.floor(size / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    both = pairs.select("doc_id", size.cast("long").alias("n_chars"), "kept", "next_kept", edited.alias("edited"))
    both = fingerprint(both.withColumnRenamed("kept", "own"), "edited")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("kept")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("kept")).alias("near_edited"),
        likeness(F.col("own"), F.coalesce("next_kept", F.array().cast("array<bigint>"))).alias("near_next"),
    )
