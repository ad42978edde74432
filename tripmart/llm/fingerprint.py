"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs: each
paragraph's digest is added to one cell in each of three rows. Subtracting two
fingerprints cancels the paragraphs they share. A cell that holds one digest
alone gives it away; taking it out of its other cells frees more, until all
differing digests are known. If that gets stuck, larger sketches of both texts
are tried.

The cells of all compared pairs are rows of one table, kept together by
document, and each peeling round is a grouped sum over it. Spark runs all of it
without Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm import tables

ROWS = 3
#: Cells in each row of a fingerprint.
WIDTH = 8
#: Peeling rounds. Each takes the digests that stand alone in one of the rows out of the others.
ROUNDS = 15


def paragraphs(text: Column) -> Column:
    """Digests of the distinct lines of a text; NULL counts as empty, which is one empty line."""
    return F.array_distinct(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: F.xxhash64(line)))


def place(digest: Column, row: Column, width: Column) -> Column:
    """The digest's cell in one row."""
    return F.pmod(F.shiftrightunsigned(F.xxhash64(digest, row), 7), width).cast("int")


def cell(row: Column, at: Column, number: Column, digest: Column, check: Column) -> Column:
    return F.struct(row.cast("int").alias("row"), at.cast("int").alias("cell"), number.cast("long").alias("number"),
                    digest.alias("digest"), check.alias("check"))


def sketch(digests: Column, width: int = WIDTH) -> Column:
    """Cells of all rows: how many digests each holds, their sum (exclusive or) and that of their hashes."""
    nothing = F.lit(0).cast("long")

    def filled(at: Column) -> Column:
        row, column = (at / width).cast("int"), at % width
        held = F.filter(digests, lambda digest: place(digest, row, F.lit(width)) == column)
        return F.aggregate(held, cell(row, column, nothing, nothing, nothing), lambda one, digest: cell(
            row, column, one["number"] + 1, one["digest"].bitwiseXOR(digest), one["check"].bitwiseXOR(F.xxhash64(digest))))

    return F.transform(F.sequence(F.lit(0), F.lit(ROWS * width - 1)), filled)


def subtracted(pairs: DataFrame) -> DataFrame:
    """Cells of the difference of two sketches, for each row of ``pairs``.

    ``pairs`` has ``doc_id``, ``pair``, ``width`` and the digests ``left`` and
    ``right``. Cells that cancel are left out; row -1 counts digests found.
    """
    def signed(name: str, sign: int) -> Column:
        return F.transform(name, lambda digest: F.struct(F.lit(sign).alias("number"), digest.alias("digest")))

    digest = F.col("one.digest")
    cells = [cell(F.lit(row), place(digest, F.lit(row), F.col("width")), F.col("one.number"), digest, F.xxhash64(digest))
             for row in range(ROWS)]
    counter = cell(F.lit(-1), F.lit(0), F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"))
    return summed(pairs.repartition("doc_id")
                  .select("doc_id", "pair", "width", F.explode(F.concat(signed("left", 1), signed("right", -1))).alias("one"))
                  .select("doc_id", "pair", "width", F.explode(F.array(*cells, counter)).alias("held")))


def summed(cells: DataFrame) -> DataFrame:
    held = cells.select("doc_id", "pair", "width", "held.*")
    return (held.groupBy("doc_id", "pair", "width", "row", "cell")
            .agg(F.sum("number").alias("number"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
            .where("row < 0 OR number != 0 OR digest != 0"))


def peeled(cells: DataFrame, row: int) -> DataFrame:
    """Take every digest that stands alone in a cell of ``row`` out of the other rows, and count it."""
    digest, number = F.col("digest"), F.col("number")
    alone = (F.col("row") == row) & (F.abs(number) == 1) & (F.col("check") == F.xxhash64(digest))
    others = [cell(F.lit(other), place(digest, F.lit(other), F.col("width")), -number, digest, F.col("check"))
              for other in range(ROWS) if other != row]
    counted = cell(F.lit(-1), F.lit(0), F.lit(1), F.lit(0).cast("long"), F.lit(0).cast("long"))
    kept = cell(F.col("row"), F.col("cell"), number, digest, F.col("check"))
    return summed(cells.select("doc_id", "pair", "width",
                               F.explode(F.when(alone, F.array(*others, counted)).otherwise(F.array(kept))).alias("held")))


def differences(pairs: DataFrame) -> DataFrame:
    """``doc_id``, ``pair`` and ``different``, the number of digests only one side has; NULL if they can't be told apart."""
    cells = subtracted(pairs)
    for turn in range(ROUNDS):
        cells = peeled(cells, turn % ROWS)
    return (cells.groupBy("doc_id", "pair")
            .agg(F.when(F.max("row") < 0, F.max(F.when(F.col("row") < 0, F.col("number")))).alias("different")))


def likeness(pairs: DataFrame) -> DataFrame:
    """``doc_id``, ``pair`` and ``likeness``: the share of distinct paragraphs that both sides have.

    Fingerprints are compared first. Pairs they can't resolve get sketches
    sized for the texts, then four times larger ones; the very few that are left
    are counted from their digests.
    """
    spark = pairs.sparkSession
    both = F.size("left") + F.size("right")
    fitting = F.pow(F.lit(2), F.ceil(F.log2(both))).cast("int")
    found = []
    for width in (F.lit(WIDTH), fitting, 4 * fitting):
        path = tables.new_folder(spark, "differences")
        differences(pairs.withColumn("width", width)).write.parquet(path)
        tried = spark.read.parquet(path)
        found.append(pairs.join(tried.where("different IS NOT NULL"), ["doc_id", "pair"])
                     .select("doc_id", "pair", ((both - F.col("different")) / (both + F.col("different"))).alias("likeness")))
        pairs = pairs.join(tried.where("different IS NULL").select("doc_id", "pair"), ["doc_id", "pair"])
    shared = F.size(F.array_intersect("left", "right"))
    found.append(pairs.select("doc_id", "pair", (shared / (both - shared)).alias("likeness")))
    return reduce(DataFrame.unionByName, found)


def written(cells: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(cells, lambda held: F.concat(
        F.hex(held["number"]), F.lit("."), F.hex(held["digest"]), F.lit("."), F.hex(held["check"]))), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next higher ``doc_id``; the last is followed by the first.

    Rows that repeat a ``doc_id`` are one document, its text the smallest; rows
    without an id are left out. Neighbours are found within ranges of ids, and
    between ranges from their first ids.
    """
    spark = docs.sparkSession
    path = tables.new_folder(spark, "document_order")
    (docs.where("doc_id IS NOT NULL").select("doc_id").distinct().repartitionByRange("doc_id")
     .select("doc_id", F.spark_partition_id().alias("part")).write.parquet(path))
    ids = spark.read.parquet(path)
    firsts = ids.groupBy("part").agg(F.min("doc_id").alias("first"))
    everything = Window.orderBy("part")
    lowest = F.min("first").over(Window.partitionBy(F.lit(1)))
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(everything), lowest).alias("following"))
    order = (ids.join(firsts, "part")
             .select("doc_id", F.coalesce(F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id")), "following")
                     .alias("next_id")))
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("text").alias("text"))
    following = texts.select(F.col("doc_id").alias("next_id"), F.col("text").alias("next_text"))
    return texts.join(order, "doc_id").join(following, "next_id").select("doc_id", "text", "next_text")


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it, whose second half comes from the next document."""
    docs = with_next(tables.read(spark, source_dir, "documents"))
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.substr(text, F.lit(1), F.length(text) - half), F.substr(following, F.lit(1), half))
    path = tables.new_folder(spark, "paragraphs")
    (docs.withColumn("edited", edited)
     .select("doc_id", F.length(text).cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
             paragraphs(text).alias("left"), paragraphs(F.col("edited")).alias("edited"), paragraphs(following).alias("next"))
     .write.parquet(path))
    parts = spark.read.parquet(path)
    pairs = parts.select("doc_id", "left", F.explode(F.create_map(F.lit("edited"), "edited", F.lit("next"), "next")).alias("pair", "right"))
    near = (likeness(pairs).groupBy("doc_id")
            .agg(*(F.max(F.when(F.col("pair") == name, F.col("likeness"))).alias(f"near_{name}") for name in ("edited", "next"))))
    return (parts.select("doc_id", "n_chars", "edited_sha256", written(sketch(F.col("left"))).alias("fingerprint"),
                         written(sketch(F.col("edited"))).alias("edited_fingerprint")).join(near, "doc_id"))
