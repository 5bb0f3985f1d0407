"""Find benchmark passages in training documents with a positional inverted index.

The index has one posting per place where a looked-up term stands: document,
position and the words around it. A phrase is found through its rarest terms.
Their posting lists are shifted by each term's offset in the phrase and
intersected, so that equal (document, start) pairs remain, and the words kept with a
posting then confirm the whole phrase. Common terms such as "the" are counted but
need no postings unless a phrase has nothing rarer.

NULL and empty texts have no words, hence no matches. Equal items share their
phrases and are all reported. Rows with the same document id count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellkit.llm.common import BROADCAST_ROWS, broadcast_if_small, is_small, staged, words

#: Words in a phrase, and how many of its rarest terms have their lists intersected.
PHRASE_WORDS = 10
RARE_TERMS = 2


def item_phrases(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(phrase_id, phrase, items): each distinct run of ``size`` words, or the whole of a shorter item."""
    w, n = F.col("words"), F.size("words")
    starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1)).when(n > 0, F.array(F.lit(1)))
    return (
        items.select("item_id", words(F.col("text")).alias("words"))
        .select("item_id", "words", F.explode(starts).alias("start"))
        .groupBy(F.slice(w, F.col("start"), size).alias("phrase"))
        .agg(F.collect_set("item_id").alias("items"))
        .withColumn("phrase_id", F.monotonically_increasing_id())
    )


def _tokens(docs: DataFrame) -> DataFrame:
    """One row per word, positions from 1; position 0 holds the empty term, once per document."""
    return docs.select("doc_id", words(F.col("text")).alias("words")).select(
        "doc_id", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("pos", "term")
    )


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of ``terms`` stands in the documents."""
    return _tokens(docs).join(broadcast_if_small(terms), "term").groupBy("term").agg(F.count("*").alias("n"))


def postings(docs: DataFrame, terms: DataFrame, reach: int = PHRASE_WORDS, max_broadcast: int = BROADCAST_ROWS) -> DataFrame:
    """The index: (term, doc_id, pos, n_words, first, around) for every place of one of ``terms``.

    ``around`` holds the words from position ``first`` on, up to ``reach`` - 1 on
    either side. The empty term has one posting per document, with the number of words.
    Up to ``max_broadcast`` terms are sent to the texts. More meet the words in a shuffle, for which
    each word takes only the words around it along, never its text.
    """
    wanted = terms.select("term").union(terms.sparkSession.sql("SELECT '' AS term"))
    first = F.greatest(F.col("pos") - (reach - 1), F.lit(1))
    columns = [
        "term", "doc_id", "pos", F.size("words").alias("n_words"), first.alias("first"),
        F.when(F.col("pos") > 0, F.slice("words", first, 2 * reach - 1)).alias("around"),
    ]
    if is_small(wanted, max_broadcast):
        return _tokens(docs).join(F.broadcast(wanted), "term").select(*columns)
    return _tokens(docs).select(*columns).join(wanted, "term")


def rarest_terms(phrases: DataFrame, counts: DataFrame, keep: int = RARE_TERMS) -> DataFrame:
    """(phrase_id, phrase, term, offset, n_terms): the terms to intersect, for phrases whose words all occur."""
    each = phrases.select("phrase_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    mine = Window.partitionBy("phrase_id")
    return (
        each.join(counts, "term")
        .withColumn("found", F.count("*").over(mine))
        .where(F.col("found") == F.size("phrase"))
        .withColumn("rank", F.row_number().over(mine.orderBy("n", "offset")))
        .where(F.col("rank") <= keep)
        .select("phrase_id", "phrase", "term", "offset", F.least("found", F.lit(keep)).alias("n_terms"))
    )


def phrase_matches(index: DataFrame, rare: DataFrame) -> DataFrame:
    """(doc_id, phrase_id, start, length): every exact occurrence, with ``start`` counted from 1."""
    start = F.col("pos") - F.col("offset")
    inside = F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("phrase"))
    return (
        index.join(broadcast_if_small(rare), "term")
        .where(start >= 1)
        .groupBy("doc_id", "phrase_id", start.alias("start"))
        .agg(
            F.count("*").alias("lists"), F.max("n_terms").alias("n_terms"),
            F.max(inside == F.col("phrase")).alias("same"), F.max(F.size("phrase")).alias("length"),
        )
        .where((F.col("lists") >= F.col("n_terms")) & F.col("same"))
        .select("doc_id", "phrase_id", "start", "length")
    )


def proximity_matches(index: DataFrame, groups: DataFrame, span: int) -> DataFrame:
    """(doc_id, group_id): documents in which all terms of a group stand within ``span`` words, in any order.

    ``groups`` has (group_id, term); the index must have been built for these terms.
    Every place is dealt to the two overlapping stretches of ``2 * span`` words that
    hold it, so that a run of up to ``span`` words is whole in one of them.
    """
    sizes = groups.distinct().groupBy("group_id").agg(F.count("*").alias("size"))
    stretch = F.explode(F.array(F.floor(F.col("pos") / span), F.floor(F.col("pos") / span) - 1))
    places = index.join(broadcast_if_small(groups.distinct()), "term").select(
        "doc_id", "group_id", "term", "pos", stretch.alias("stretch")
    )
    last = Window.partitionBy("doc_id", "group_id", "stretch").orderBy("pos").rangeBetween(-(span - 1), 0)
    return (
        places.withColumn("near", F.size(F.collect_set("term").over(last)))
        .join(broadcast_if_small(sizes), "group_id")
        .where(F.col("near") == F.col("size"))
        .select("doc_id", "group_id").distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, items): per document, the words inside benchmark phrases and the items they are from."""
    phrases = staged(item_phrases(items.select("item_id", "text"), size), "phrases")
    terms = staged(phrases.select(F.explode("phrase").alias("term")).distinct(), "phrase-terms")
    counts = staged(term_counts(docs, terms), "term-counts")
    rare = staged(rarest_terms(phrases, counts), "rare-terms")
    index = staged(postings(docs, rare.select("term").distinct(), size), "postings")
    # Covered words of a document: add what each phrase, in order of its start, reaches beyond the last end.
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["start"] + s["length"] - 1).alias("upto"),
            (a["n"] + F.greatest(s["start"] + s["length"] - 1 - F.greatest(a["upto"], s["start"] - 1), F.lit(0))).alias("n"),
        ),
    )["n"]
    hits = (
        phrase_matches(index, rare)
        .join(broadcast_if_small(phrases.select("phrase_id", "items")), "phrase_id")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select("doc_id", covered.alias("n_hit"), F.array_distinct(F.flatten("items")).alias("items"))
    )
    whole = index.where("term = ''").groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    return whole.join(hits, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
    )
