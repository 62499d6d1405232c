"""Remove lines that repeat an earlier line of the corpus exactly or but for one word.

Near repeats are found by their deletion neighbourhoods.  A line emits a key for
itself and one for each word left out.  Lines that differ in one word share the
key with that word left out; a line with one word more has a key equal to the
shorter line.  Keys are position-wise hashes joined by exclusive or, so all keys
of a line cost one running pass over its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.documents import KEY, keyed_texts, with_new_text
from tidemark.session import stored

#: Up to this many lines with a likely near repeat are sent to every task; more are shuffled.
BROADCAST_LINES = 1_000_000


def _place() -> Column:
    return F.struct(*KEY, "line_no")


def _words(line: str) -> Column:
    return F.split(F.trim(line), " ")


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Every line with its place and hashes.  A short line's hashes are its own, as it repeats nothing."""
    lines = keyed_texts(docs).select(*KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("long_enough", F.length(F.trim("line")) >= min_chars)
    own = [F.isnull("doc_id"), F.col("doc_id"), F.col("text_key"), F.col("line_no")]  # hashing passes over NULL
    return lines.select(
        *KEY, "line_no", "line", "long_enough",
        F.when(F.col("long_enough"), F.xxhash64("line")).otherwise(F.xxhash64(*own)).alias("h1"),
        F.when(F.col("long_enough"), F.xxhash64(F.lit(1), "line")).otherwise(F.xxhash64(F.lit(1), *own)).alias("h2"))


def _halves(min_words: int) -> list[Column]:
    """Hashes of the first and the last words of a line, as many as an equally long or a neighbouring length shares.

    One changed word leaves one of the two as it is.
    """
    found = []
    for n in ("int((words - 2) / 2)", "int(words / 2)"):
        found += [F.expr(f"xxhash64(0, {n}, substring_index(trim(line), ' ', {n}))"),
                  F.expr(f"xxhash64(1, {n}, substring_index(trim(line), ' ', -{n}))")]
    near = F.col("long_enough") & (F.col("words") >= min_words)
    return [F.min(F.when(near, half)).alias(f"half_{i}") for i, half in enumerate(found)]


def _neighbourhoods(texts: DataFrame) -> DataFrame:
    """``h1, h2, place, key, i``: a key for each word left out, and with ``i`` -1 one for the whole line."""
    words = texts.select("h1", "h2", "place", F.posexplode(_words("line")).alias("i", "word"))
    line = Window.partitionBy("h1", "h2")
    so_far = line.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here, moved = F.xxhash64("word", "i"), F.xxhash64("word", F.col("i") - 1)  # moved: a word before it is left out
    sums = words.select("h1", "h2", "place", "i", F.bit_xor(here).over(line).alias("whole"), *(
        x.alias(name) for name, x in (
            ("before", F.bit_xor(here).over(so_far).bitwiseXOR(here)),
            ("after", F.bit_xor(moved).over(line).bitwiseXOR(F.bit_xor(moved).over(so_far))))))
    left_out = F.struct(F.col("before").bitwiseXOR(F.col("after")).alias("key"), "i")
    whole = F.struct(F.col("whole").alias("key"), F.lit(-1).alias("i"))
    return (sums.select("h1", "h2", "place", F.explode(
        F.when(F.col("i") == 0, F.array(left_out, whole)).otherwise(F.array(left_out))).alias("k"))
        .select("h1", "h2", "place", "k.key", "k.i"))


def _earliest_neighbours(keys: DataFrame) -> DataFrame:
    """``h1, h2, i, neighbour``: for each key of a line the earliest line within one word by that key, if earlier.

    Lines that left out the same position differ in that word alone, and all
    lines of a key are one word away from the whole line with that key.  So the
    earliest of each kind is enough, and no pairs are made.
    """
    entry = F.struct("place", "h1", "h2", "i")
    groups = keys.groupBy("key", "i").agg(F.min(entry).alias("earliest"), F.count("*").alias("n"))
    key = Window.partitionBy("key")  # a row per position at most, however many lines share the key
    any_line = F.min("earliest").over(key)
    whole_line = F.min(F.when(F.col("i") == -1, F.col("earliest"))).over(key)
    groups = groups.select("key", "i", "n", "earliest", any_line.alias("any_line"), whole_line.alias("whole_line"))
    neighbour = F.when(F.col("i") == -1, F.col("any_line")).when(
        F.col("whole_line") < F.col("earliest"), F.col("whole_line")).otherwise(F.col("earliest"))
    groups = stored(groups.select("key", "i", "n", "earliest", neighbour.alias("neighbour"))
                    .filter("n > 1 OR neighbour != earliest").select("key", "i", "neighbour"), "line-neighbours")
    return (keys.join(groups, ["key", "i"]).filter("neighbour.place < place")
            .select("h1", "h2", "i", "neighbour"))


def _near_repeats(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """``h1, h2`` of the lines for which an earlier line lies within one word."""
    halves = distinct.filter("half_0 IS NOT NULL").select(
        "h1", "h2", F.explode(F.array_distinct(F.array(*(f"half_{i}" for i in range(4))))).alias("half"))
    shared = stored(halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1").select("half"), "line-halves")
    likely = stored(halves.join(shared, "half").select("h1", "h2").distinct(), "likely-lines")
    if likely.count() <= BROADCAST_LINES:
        likely = F.broadcast(likely)
    texts = stored(lines.filter("long_enough").join(likely, ["h1", "h2"]).groupBy("h1", "h2")
                   .agg(F.min(_place()).alias("place"), F.first("line").alias("line")), "line-texts")
    found = _earliest_neighbours(_neighbourhoods(texts))

    # The words themselves must agree without the one left out.
    def rest(line: str, i: str) -> Column:
        words = _words(line)
        return F.when(F.col(i) < 0, words).otherwise(F.concat(
            F.slice(words, F.lit(1), F.greatest(F.col(i), F.lit(0))), F.slice(words, F.col(i) + 2, F.size(words))))

    other = texts.selectExpr("h1 AS other_1", "h2 AS other_2", "line AS other")
    return (found.selectExpr("h1", "h2", "i", "neighbour.h1 AS other_1", "neighbour.h2 AS other_2",
                             "neighbour.i AS other_i")
            .join(texts.select("h1", "h2", "line"), ["h1", "h2"]).join(other, ["other_1", "other_2"])
            .filter(rest("line", "i") == rest("other", "other_i")).select("h1", "h2").distinct())


def remove_repeated_lines(docs: DataFrame, min_chars: int = 20, min_words: int = 8) -> DataFrame:
    """Documents without the lines that repeat an earlier one; all rows and columns stay.

    Lines of ``min_chars`` characters go if an earlier line is equal.  Lines of
    ``min_words`` words also go if an earlier one of as many becomes equal by
    inserting, deleting or replacing one word between spaces.  Earlier means a smaller (doc_id,
    text key, line number); a NULL id comes first.  NULL texts stay NULL, equal
    rows are treated alike, and of a repeated document an empty text may remain.
    """
    lines = _lines(docs, min_chars)
    counted = lines.withColumn("words", F.expr("length(trim(line)) - length(replace(trim(line), ' ', '')) + 1"))
    distinct = stored(counted.groupBy("h1", "h2").agg(
        F.count("*").alias("n"), F.min(_place()).alias("place"), *_halves(min_words)), "distinct-lines")
    near = _near_repeats(distinct, lines).withColumn("near", F.lit(True))
    repeated = stored(distinct.select("h1", "h2", "n", "place").join(near, ["h1", "h2"], "left")
                      .filter("n > 1 OR near").select("h1", "h2", "place", "near"), "repeated-lines")
    gone = F.coalesce(F.col("near") | (_place() > F.col("place")), F.lit(False))
    changes = (lines.join(repeated, ["h1", "h2"], "left").select(*KEY, "line_no", gone.alias("gone"))
               .groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("line_no", "gone"))).alias("lines"),
                                  F.bool_or("gone").alias("any_gone"))
               .filter("any_gone").select(*KEY, F.col("lines.gone").alias("change")))
    return with_new_text(docs, changes, F.expr(
        r"array_join(filter(split(text, '\n'), (line, i) -> NOT change[i]), '\n')"))
