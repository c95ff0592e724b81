"""SimHash fingerprints of documents, and tables that find fingerprints within a Hamming radius."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BITS = 64
SPACES = "[ \\x09-\\x0D]+"
#: Two counters of 32 bits each fit in one sum.
PAIR = (1 << 32) | 1


def terms(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words; of the whole text if it has one word or none."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), SPACES)
    pairs = F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
                       lambda a, b: F.xxhash64(a, b))
    return F.when(F.size(words) > 1, pairs).otherwise(F.array(F.xxhash64(text)))


def fingerprints(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (a long) of each distinct ``keys`` of ``rows``.

    Every term votes on each bit as often as it occurs; a bit is set if more than half of the
    votes are for it. Spark adds the votes up before it shuffles them. A null text is empty.
    """
    votes = rows.select(*keys, F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("_term"))
    half = BITS // 2
    sums = [F.sum(F.shiftrightunsigned("_term", k).bitwiseAND(F.lit(PAIR))).alias(f"_v{k}") for k in range(half)]
    counted = votes.groupBy(*keys).agg(F.count("*").alias("_n"), *sums)
    bits = F.lit(0).cast("long")
    for k in range(half):
        low, high = F.col(f"_v{k}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"_v{k}", 32)
        for place, held in ((k, low), (k + half, high)):
            bit = (1 << place) - (1 << BITS if place == BITS - 1 else 0)
            bits = bits.bitwiseOR(F.when(held * 2 > F.col("_n"), F.lit(bit).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal fingerprints, 0 where half of the bits or more differ, as in unrelated texts."""
    return F.greatest(F.lit(0.0), 1 - F.bit_count(a.bitwiseXOR(b)) / (BITS / 2))


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """(query, fingerprint, distance): distinct fingerprints at most ``radius`` bits from distinct queries.

    Bits are cut into radius + 2 blocks. Two of them agree in any such pair, so one table for
    each choice of two blocks, keyed by their bits, finds all pairs. Null fingerprints match nothing.
    """
    blocks = radius + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) | ((1 << cuts[j + 1]) - (1 << cuts[j]))
             for i in range(blocks) for j in range(i)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]

    def table(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.struct(F.lit(k).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                         for k, m in enumerate(masks)])
        return (rows.where("fingerprint IS NOT NULL").select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(keys).alias("key")).select(name, "key.*"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (table(queries, "query").join(table(prints, "fingerprint"), ["table", "bits"])
            .select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct())


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text, next_text in descending order of ids; the last document is followed by the first.

    Rows are dealt into ranges of ids, one for each shuffle partition. The first row of a range
    also goes, as a guest, to the range before it, so each range finds all its followers itself.
    Columns range, place (within the range) and guest (1 for guests) tell the rows apart.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(-(1 << 63)).cast("long")).alias("_at"))
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = rows.agg(F.percentile_approx("_at", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    bounds = sorted(set(bounds or []))
    # Searched by one built-in call; the number of bounds follows the partitions, not the rows.
    number = F.lit(len(bounds)) - F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b < F.col("_at")))
    firsts = rows.select("_at", number.alias("_range")).groupBy("_range").agg(F.max("_at").alias("first")).orderBy("_range").collect()
    firsts = firsts or [{"_range": 0, "first": 0}]
    before = {row["first"]: firsts[i - 1]["_range"] for i, row in enumerate(firsts)}
    guest = F.element_at(F.create_map(*[F.lit(x).cast("long" if k % 2 == 0 else "int") for k, x in
                                        enumerate(y for pair in before.items() for y in pair)]), F.col("_at"))
    homes = F.array_compact(F.array(F.struct(F.lit(0).alias("guest"), number.alias("range")),
                                    F.when(guest.isNotNull(), F.struct(F.lit(1).alias("guest"), guest.alias("range")))))
    order = Window.partitionBy("range").orderBy("guest", F.col("_at").desc(), "text")
    return (rows.select("*", F.explode(homes).alias("_home")).select("doc_id", "text", "_at", "_home.*")
            .withColumns({"place": F.row_number().over(order), "next_text": F.lead("text").over(order)}).drop("_at"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the text with its last third replaced from the next document.

    Returns doc_id, n_chars, edited_sha256, both fingerprints in hexadecimal, and the likeness of a
    document's fingerprint to those of its edited text and of the next document. Null texts are
    empty. Null ids come last; repeated ids are ordered by text, and equal rows give equal rows.
    """
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))
    keys = ["range", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    rows = (with_next_text(docs).withColumn("edited", edited)
            .select("range", "place", "guest", "doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), F.posexplode(F.array("text", "edited")).alias("side", "text")))
    # Rows are already dealt by range, so neither the votes nor the look at the next row move them.
    prints = fingerprints(rows, [*keys, "side"], "text").groupBy(*keys).agg(
        F.max(F.when(F.col("side") == 0, F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("side") == 1, F.col("fingerprint"))).alias("edited"))
    following = F.lead("own").over(Window.partitionBy("range").orderBy("place"))
    return (prints.withColumn("next", following).where("guest = 0")
            .select("doc_id", "n_chars", "edited_sha256",
                    F.lpad(F.lower(F.hex("own")), BITS // 4, "0").alias("fingerprint"),
                    F.lpad(F.lower(F.hex("edited")), BITS // 4, "0").alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                    likeness(F.col("own"), F.col("next")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far fingerprints tell an edited document from an unrelated one, for every document."""
    return edited_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
