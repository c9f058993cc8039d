"""Document fingerprints from chains of words behind common words.

Common words are spread evenly over prose and absent from menus and tables.
Each one is an anchor, and the content words that follow it form a chain, a
signature of the text at that place.  Where common words are missing, as in
menus and in other languages, a chain starts at every word instead.  The set of a text's signatures is its
fingerprint; the Jaccard similarity of two sets says how alike two texts are.

Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsim.llm.tables import documents, texts

# Function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is was for on as with by at from that this be are an a it or "
    "le la les de des du et un une que qui dans pour par sur en au aux est avec "
    "der die das und den von zu mit ist im ein eine nicht auf sich dem als "
    "el los las del y por con para su se al lo es como"
).split()
CHAIN = 2
# A stretch of at least so many characters without a common word is bare.
BARE = 60

_ANCHOR = "\u0001"


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words, which looks at the first letter first."""
    endings: dict[str, list[str]] = {}
    for word in sorted(set(words), key=len, reverse=True):
        endings.setdefault(word[0], []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in sorted(endings.items()))


# Most words are too long to be common, which the look-ahead finds at once.
_COMMON = f" (?=[^ ]{{1,{max(map(len, COMMON_WORDS))}}} )(?:{_one_of(COMMON_WORDS)})(?= )"
_CHAIN = f"{_ANCHOR}(?=((?:[ {_ANCHOR}]*[^ {_ANCHOR}]+){{1,{CHAIN}}}))"
# A long stretch behind an anchor, or a whole text without common words.
_BARE = f"{_ANCHOR} ([^{_ANCHOR}]{{{BARE},}}+|(?<=^{_ANCHOR} )[^{_ANCHOR}]++$)"
_BARE_CHAIN = f"(?<= )(?=([^ {_ANCHOR}]+(?: [^ {_ANCHOR}]+){{{CHAIN - 1}}}) )"


def with_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted set of a text's signatures, as 32-bit hashes.

    The start of a text is an anchor too, and so is every word of a stretch
    that has no common word for long, or of a text that has none.  Case and punctuation don't count.
    A text without content words has one signature, of all its characters;
    only the empty text has none."""
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), _COMMON, f" {_ANCHOR}")
    docs = docs.withColumn("marked", F.concat(F.lit(_ANCHOR), marked))
    bare = F.array_join(F.regexp_extract_all("marked", F.lit(_BARE), F.lit(1)), f"{_ANCHOR} ")
    chains = F.concat(
        F.regexp_extract_all("marked", F.lit(_CHAIN), F.lit(1)),
        F.regexp_extract_all(F.concat(F.lit(" "), bare), F.lit(_BARE_CHAIN), F.lit(1)),
    )
    found = F.transform("chains", lambda c: F.hash(F.translate(c, f"{_ANCHOR} ", "")))
    return docs.withColumn("chains", chains).withColumn(
        name,
        F.when(F.size("chains") > 0, F.sort_array(F.array_distinct(found)))
        .when(F.length(text) > 0, F.array(F.hash(text)))
        .otherwise(F.array().cast("array<int>")),
    ).drop("marked", "chains")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike.
    If one is empty, they aren't compared: the likeness is 0."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, 1.0)
        .when(shorter == 0, 0.0)
        .otherwise(common / (F.size(a) + F.size(b) - common))
    )


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``; 0 for null.  Every
    n-th cut tells which n of them have to be looked at."""
    n = max(1, int(len(cuts) ** 0.5))
    up_to = lambda some: F.coalesce(F.size(F.filter(some, lambda cut: cut <= value)), F.lit(0))
    every = F.array(*map(F.lit, cuts)).cast("array<bigint>")
    skipped = n * up_to(F.array(*map(F.lit, cuts[n - 1::n])).cast("array<bigint>"))
    return (skipped + up_to(F.slice(every, skipped + 1, F.lit(n)))).cast("int")


def with_next(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``next_<column>``: the values of the next document by descending
    ``doc_id``; the last document is followed by the first.

    Ids are cut at percentiles into ranges that are ordered side by side.  The
    first document of a range also stands at the end of the range before it, so no
    range has to see another one.  Any ids will do; null ids come last, and rows that
    share an id follow one another by their columns."""
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0]
    placed = docs.withColumn("range", _range_of(F.col("doc_id"), sorted(set(cuts or ()))))
    tops = placed.groupBy("range").agg(F.max("doc_id").alias("top")).orderBy(F.desc("range")).collect()
    before = [(row["range"], tops[k - 1]["range"], row["top"]) for k, row in enumerate(tops)]
    heads = F.broadcast(spark.createDataFrame(before, "range int, before int, top bigint"))
    firsts = placed.join(heads, "range").where(F.col("doc_id").eqNullSafe(F.col("top"))).withColumn(
        "range", F.col("before")).select(*placed.columns, F.lit(True).alias("extra"))
    order = Window.partitionBy("range").orderBy("extra", F.desc_nulls_last("doc_id"), *columns)
    rows = placed.withColumn("extra", F.lit(False)).unionByName(firsts)
    following = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return rows.select("*", *following).where("not extra").drop("range", "extra")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, whose second half
    comes from the start of the next document, and compare them.

    Null texts count as empty."""
    signed = with_signatures(texts(docs), "text", "signatures")
    paired = with_next(signed, "text", "signatures")
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = with_signatures(paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)
    )), "edited", "edited_signatures")
    return edited.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"),
        likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents."""
    return edit_fingerprints(documents(spark, tables_dir))
