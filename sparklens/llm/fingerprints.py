"""SimHash fingerprints of documents, and the search for near ones.

Every run of five words votes with the bits of its hash, once for each time it
occurs; a fingerprint holds the sign of each bit's sum.  Texts that share many
runs agree in many bits.  All of it is built from SQL functions, so the texts
stay in the JVM.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparklens.llm.common import documents, settle, text_of

SHINGLE_WORDS = 5
# Fingerprint length: words of 64 bits.
LONGS = 2
BITS = 64 * LONGS
# Votes are summed two bits at a time, in the halves of one number.
HALVES = 0x0000000100000001


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hashes of every run of ``words`` words; a text with fewer words is one run, one without any its own."""
    found = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")

    def runs(split: Column) -> Column:
        starts = F.slice(split, F.lit(1), F.greatest(F.size(split) - F.lit(words - 1), F.lit(1)))
        return F.transform(starts, lambda _, i: F.xxhash64(F.slice(split, i + 1, F.lit(words))))

    # The outer transform gives the words a name, so that they are split once.
    hashes = F.transform(F.array(found), runs)[0]
    return F.when(F.size(hashes) == 0, F.array(F.xxhash64(text))).otherwise(hashes)


def _votes(term: Column) -> list[Column]:
    """For each 64-bit word and each bit below 32: the sums of that bit and of the one 32 above."""
    words = [term, *[F.xxhash64(term, F.lit(n)) for n in range(1, LONGS)]]
    return [F.sum(F.shiftrightunsigned(w, bit).bitwiseAND(F.lit(HALVES))) for w in words for bit in range(32)]


def _signs(word: int) -> Column:
    """One 64-bit word of the fingerprint: a bit is set where more than half of the terms set it."""

    def sign(of: Column, bit: int) -> Column:
        return F.when(of * 2 > F.col("terms"), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0))

    parts = []
    for bit in range(32):
        both = F.col(f"v{word * 32 + bit}")
        parts += [sign(both.bitwiseAND(F.lit(0xFFFFFFFF)), bit), sign(F.shiftrightunsigned(both, 32), bit + 32)]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def fingerprints(rows: DataFrame, keys: list[str], text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``keys`` and the fingerprint of each row's text, as an array of 64-bit numbers.

    ``keys`` identify a row.  Equal texts have equal fingerprints; a null text
    counts as empty.
    """
    terms = rows.select(*keys, F.explode(shingle_hashes(text_of(text), words)).alias("term"))
    sums = [v.alias(f"v{i}") for i, v in enumerate(_votes(F.col("term")))]
    summed = terms.groupBy(*keys).agg(F.count(F.lit(1)).alias("terms"), *sums)
    return summed.select(*keys, F.array(*[_signs(w) for w in range(LONGS)]).alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(fingerprint[i]), 16, "0") for i in range(LONGS)]))


def distance(a: Column, b: Column) -> Column:
    """Number of differing bits."""
    return reduce(lambda x, y: x + y, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(LONGS)])


def likeness(a: Column, b: Column) -> Column:
    """Share of common runs of words that the differing bits speak for, from 0 to 1.

    The share of differing bits estimates the angle between the two texts.
    """
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def within_radius(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Pairs of distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has a column ``fingerprint``.  The bits are cut into ``blocks``
    blocks (radius + 2 by default); whatever the differing bits, blocks - radius
    blocks agree, so a table for each choice of that many blocks finds every
    pair.  Rows with the same fingerprint are one entry: join the result to
    ``prints`` for the members.  Columns: a, b (a < b), differing.
    """
    blocks = blocks or radius + 2
    if not radius < blocks <= BITS:
        raise ValueError("there must be more blocks than differing bits")
    bits = F.concat(*[F.lpad(F.bin(F.col("fingerprint")[i]), 64, "0") for i in range(LONGS)])
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    chosen = list(combinations(range(blocks), blocks - radius))
    keys = F.array(
        *[
            F.xxhash64(F.lit(n), *[F.substring(F.col("_bits"), edges[i] + 1, edges[i + 1] - edges[i]) for i in choice])
            for n, choice in enumerate(chosen)
        ]
    )
    one = prints.select("fingerprint").distinct().withColumn("_bits", bits)
    table = one.select("fingerprint", F.explode(keys).alias("key"))
    a, b = table.withColumnRenamed("fingerprint", "a"), table.withColumnRenamed("fingerprint", "b")
    apart = distance(F.col("a"), F.col("b"))
    found = a.join(b, "key").filter((F.col("a") < F.col("b")) & (apart <= radius))
    return found.select("a", "b", apart.alias("differing")).distinct()


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """doc_id, text, next_id, next_text: each document with the one of the next lower id.

    The lowest id is followed by the highest.  Documents are dealt by ranges of
    ids, and the highest of each range also visits the range above, so that each
    document finds its neighbour in its own range.  A null text counts as empty;
    rows without an id are left out; rows that repeat an id follow each other.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", text_of().alias("text")).filter("doc_id is not null")
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = sorted(set(rows.agg(F.percentile_approx("doc_id", steps, 10_000)).first()[0] or [0]))
    placed = rows.withColumn("place", F.size(F.filter(F.lit(cuts), lambda c: c < F.col("doc_id"))))
    # One row per range.
    tops = placed.groupBy("place").agg(F.max("doc_id").alias("top"))
    in_turn = Window.orderBy("place")
    above = F.coalesce(F.lead("place").over(in_turn), F.min("place").over(in_turn))
    tops = tops.select("top", above.alias("above"))
    at = F.array(F.struct(F.lit(False).alias("visits"), F.col("place").alias("range")))
    both = F.when(F.col("above").isNull(), at).otherwise(
        F.concat(at, F.array(F.struct(F.lit(True).alias("visits"), F.col("above").alias("range"))))
    )
    dealt = placed.join(F.broadcast(tops), F.col("doc_id") == F.col("top"), "left").select(
        "doc_id", "text", F.inline(both)
    )
    order = Window.partitionBy("range").orderBy(F.desc("visits"), "doc_id")
    return (
        dealt.withColumns({"next_id": F.lag("doc_id").over(order), "next_text": F.lag("text").over(order)})
        .filter("not visits")
        .drop("visits", "range")
    )


def edited_text(text: str = "text", following: str = "next_text") -> Column:
    """The text with its last half replaced by as many characters of the following one."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness.

    Shows how far a fingerprint moves when half of the text is replaced, against
    how far the next document lies.
    """
    rows = with_next(documents(spark, data_dir)).withColumn("edited", edited_text())
    versions = F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")),
    )
    both = fingerprints(rows.select("doc_id", F.inline(versions)), ["doc_id", "is_edited"])
    prints = settle(both, "fingerprints")
    own = prints.filter("not is_edited").select("doc_id", "fingerprint")
    edited = prints.filter("is_edited").select("doc_id", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    facts = rows.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    return (
        facts.join(own, "doc_id")
        .join(edited, "doc_id")
        .join(following, "next_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_hex(F.col("fingerprint")).alias("fingerprint"),
            as_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
