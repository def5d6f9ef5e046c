"""Document fingerprints from spot signatures: short chains of content words that follow a common word.

Common words are spread evenly over running text and rare in menus, tables and
other boilerplate, so the signatures stand for a document's own prose. Which
words are common is best read off the corpus (``common_words``). The start of
a text counts as a common word too, which gives every text with a word at
least one signature. A text with hardly any common word, as in a language that
is rare in the corpus, has a signature for every pair of neighbouring words.
Everything is a SQL expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The commonest function words of English, German, French and Spanish, for use without a corpus.
COMMON = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec ce dans du en est et la le les pas pour par que qui sur un une "
    "al como con del el es lo los las no para por se su una y"
).split()
LETTER = r"[\p{L}\p{N}]"
MARK = "\u0001"  # in place of common words before a content word
RARE = 20  # fewer common words than one in so many content words are hardly any


def common_words(docs: DataFrame, n: int = 100) -> list[str]:
    """The ``n`` commonest words in the whole column ``text``, in lower case; of equally common ones the first by spelling."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(f"{LETTER}++"), F.lit(0))).alias("word"))
    ranked = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n)
    return [r["word"] for r in ranked.collect()]


def fingerprint(text: Column, common: Sequence[str] = COMMON) -> Column:
    """Sorted distinct 32-bit hashes of a text's signatures; empty for a text without content words, and for null.

    Only fingerprints made with the same ``common`` words can be compared.
    """
    anchors = rf"(?<!{LETTER})(?:(?:{'|'.join(common)})(?!{LETTER})[^\p{{L}}\p{{N}}]*+)++" if common else MARK
    marked = F.regexp_replace(F.concat(F.lit(MARK), F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), MARK, " "))), anchors, MARK)
    # whatever stands between a mark and its word goes
    words = F.regexp_extract_all(marked, F.lit(rf"(?:{MARK}[^\p{{L}}\p{{N}}]*+)*+{LETTER}++"), F.lit(0))

    def chosen(w: Column) -> Column:
        marked_words = F.size(F.filter(w, lambda x: F.startswith(x, F.lit(MARK)))) - 1  # without the start of the text
        pairs = F.arrays_zip(w.alias("first"), F.slice(w, 2, F.size(w)).alias("second"))
        return F.when(marked_words * RARE < F.size(w) - 2, pairs).otherwise(F.filter(pairs, lambda c: F.startswith(c["first"], F.lit(MARK))))

    chains = F.transform(F.array(words), chosen)[0]  # an array of one, so that the words are worked out once
    bare = lambda c: F.regexp_replace(c, rf"[^\p{{L}}\p{{N}}]+", "")
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(bare(c["first"]), bare(F.coalesce(c["second"], F.lit("")))))))


def text_form(found: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(found, lambda h: F.lower(F.hex(h.cast("long").bitwiseAND(0xFFFFFFFF)))), " ")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 1 for two empty ones.

    Sets whose lengths alone keep them below ``least`` are not compared and get 0.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(longer == 0, 1.0).when((shorter == 0) | (shorter < least * longer), 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def similar(queries: DataFrame, docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs (``query_id``, ``id``, ``likeness``) of at least ``least`` between two tables of (``id``, ``fingerprint``).

    Sets that similar have lengths within a factor of ``least``, so tables are
    partitioned by length, each partition as wide as that factor, and a query
    goes to its own and both neighbours. There, two sets must share one of
    their least signatures (all but ``least`` of them, and one more); the rest
    are never compared. Empty fingerprints match nothing.
    """
    part = F.floor(F.log(F.size("fingerprint").cast("double")) / -F.log(F.lit(least))).cast("int")
    few = F.slice("fingerprint", 1, F.size("fingerprint") - F.ceil(F.size("fingerprint") * F.lit(least) - 1e-9).cast("int") + 1)
    rows = docs.where(F.size("fingerprint") > 0).select("id", "fingerprint", part.alias("part"), F.explode(few).alias("signature"))
    asked = queries.where(F.size("fingerprint") > 0).select(F.col("id").alias("query_id"), F.col("fingerprint").alias("wanted"), part.alias("own"), F.explode(few).alias("signature"))
    asked = asked.withColumn("part", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1))).drop("own")
    met = asked.join(rows, ["part", "signature"]).withColumn("likeness", likeness(F.col("wanted"), F.col("fingerprint"), least))
    return met.where(F.col("likeness") >= least).select("query_id", "id", "likeness").distinct()
