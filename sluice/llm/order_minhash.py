"""Order MinHash: fingerprints of texts that follow their edit distance.

Plain MinHash treats a text as a set, so moving half of it elsewhere costs
nothing.  Here every word sequence carries the number of times it occurred
before, the sequences with the least hashes are selected, put back into text
order, and each is hashed together with its follower.  Two texts share such a
pair only if they share the sequences *and* their order.

Everything is a built-in expression over one row, so a text never leaves the
JVM and no row is shuffled for its fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 24  # low bits of a selected value: the place of its word
PLACES = (1 << PLACE_BITS) - 1
#: Characters of scripts that put no spaces between words; each counts as a word.
UNSPACED = "".join(rf"\p{{Is{s}}}" for s in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
LONGEST = 32  # characters of a word; each further one counts as a word
#: Where words end: at white space, around unspaced characters, and within long runs.
BETWEEN = (rf"[\s\p{{Z}}\x85]+|(?<=[{UNSPACED}])(?=[^\s\p{{Z}}\x85])|(?<=[^\s\p{{Z}}\x85])(?=[{UNSPACED}])"
           rf"|(?<=[^\s\p{{Z}}\x85]{{{LONGEST}}})(?=[^\s\p{{Z}}\x85])")


def _hashed(value: Column, place: Column) -> Column:
    """A non-negative value whose high bits are a hash and whose low bits are a place."""
    high = F.shiftleft(F.shiftrightunsigned(value, PLACE_BITS + 1), PLACE_BITS)
    return high.bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(PLACES)))


def _occurrence(ordered: Column, value: Column, at: Column) -> Column:
    """How many equal hashes precede index ``at`` of a sorted array, found by halving steps."""
    same = F.shiftright(value, PLACE_BITS)
    steps = F.array(*(F.lit(1 << b) for b in range(PLACE_BITS - 1, -1, -1)))
    search = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.shiftright(F.get(ordered, at - n - step), PLACE_BITS) == same, n + step).otherwise(n))
    return F.when(F.shiftright(F.get(ordered, at - 1), PLACE_BITS) == same, search).otherwise(F.lit(0))


def signature(df: DataFrame, text: str, output: str, words: int = 3, selected: int = 64) -> DataFrame:
    """Add ``output``: up to ``selected`` 32-bit hashes of neighbouring selected word sequences.

    Words end at white space; text without any is taken character by
    character, so that an edit changes only the sequences around it.  The last
    words of a text start shorter sequences, so that every text has at least one.
    """
    split, ordered, least = (f"__{output}_{x}" for x in ("words", "ordered", "least"))
    place_last = 64 - PLACE_BITS - 1
    return (
        df.withColumn(split, F.split(text, BETWEEN))
        .withColumn(ordered, F.sort_array(F.transform(split, lambda w, i: _hashed(
            F.xxhash64(w, *(F.get(F.col(split), i + n) for n in range(1, words))), i))))
        .withColumn(least, F.slice(F.sort_array(F.transform(ordered, lambda v, i: _hashed(
            F.xxhash64(F.shiftright(v, PLACE_BITS), _occurrence(F.col(ordered), v, i)), v))), 1, selected))
        # Back into text order: the place moves to the high bits.
        .withColumn(least, F.sort_array(F.transform(least, lambda v: F.shiftleft(
            v.bitwiseAND(F.lit(PLACES)), place_last).bitwiseOR(F.shiftright(v, PLACE_BITS)))))
        .withColumn(output, F.transform(least, lambda v, i: F.hash(
            v.bitwiseAND(F.lit((1 << place_last) - 1)),
            F.get(F.col(least), i + 1).bitwiseAND(F.lit((1 << place_last) - 1)))))
        .drop(split, ordered, least))


def as_text(signature: Column) -> Column:
    """A signature as hexadecimal text, eight digits to a hash."""
    return F.array_join(F.transform(signature, lambda h: F.lpad(F.hex(h.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all of two signatures, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(df: DataFrame, id_column: str, columns: list[str], ties: str) -> DataFrame:
    """Add ``next_<column>`` from the row with the next lower id; the lowest row gets the highest one's.

    One ordered window over all rows would be one task.  Rows are dealt into
    ranges of ids instead, and the highest row of each range is lent to the
    range above.  Equal ids follow the order of ``ties``; null ids come last.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = F.coalesce(F.col(id_column), F.lit(-(1 << 63)))
    shares = F.array(*(F.lit(n / parts) for n in range(1, parts)), F.lit(1.0))
    cuts = df.select(ranked.alias("id")).agg(F.percentile_approx("id", shares, 10_000).alias("cuts")).first()["cuts"] or []
    cuts = sorted(set(cuts))[:-1]  # ranges end at these ids

    def group(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(ranked <= cuts[middle], group(low, middle)).otherwise(group(middle + 1, high))

    tops = df.select(ranked.alias("id"), group(0, len(cuts)).alias("part")).groupBy("part").agg(F.max("id").alias("top"))
    tops = sorted(tuple(r) for r in tops.collect())  # one row for each range
    borrowers = {top: tops[(n + 1) % len(tops)][0] for n, (_, top) in enumerate(tops)}
    lent = F.lit(None).cast("int")
    if borrowers:
        lent = F.create_map(*(x for top, part in borrowers.items() for x in (F.lit(top).cast("bigint"), F.lit(part))))[ranked]
    dealt = df.withColumn("__part", group(0, len(cuts))).withColumn("__to", F.explode(F.array_compact(F.array(
        F.struct(F.lit(False).alias("lent"), F.col("__part").alias("part")),
        F.when(lent.isNotNull(), F.struct(F.lit(True).alias("lent"), lent.alias("part"))))))) \
        .select("*", F.col("__to.lent").alias("__lent"), F.col("__to.part").alias("__range"))
    order = Window.partitionBy("__range").orderBy("__lent", ranked.desc(), ties)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("not __lent").drop("__part", "__to", "__lent", "__range"))


def edited_likeness(docs: DataFrame, words: int = 3, selected: int = 64) -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they are.

    The edited form has the last half of its characters replaced by as many
    from the start of the next document (descending ids, in a circle).  A null
    text counts as empty.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    own = signature(texts, "text", "own", words, selected)
    both = with_next(own, "doc_id", ["text", "own"], "text").withColumn("n_chars", F.length("text").cast("bigint"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = both.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    return signature(edited.drop("text", "next_text"), "edited", "changed", words, selected).select(
        "doc_id", "n_chars", "edited", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
