"""Corpus jobs ``(spark, base_dir) -> DataFrame``: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellkit.llm import (
    chat,
    context_tree,
    decontamination,
    licenses,
    line_runs,
    near_duplicates,
    pieces,
    quality,
    repeated_text,
    source_mix,
    subvector_clusters,
    vector_tree,
)
from dwellkit.llm.common import staged
from dwellkit.sources.tables import read_table


#: A document is kept for training if its quality score reaches this.
GOOD_SCORE = 0.3


def hash_fold(doc_id: Column) -> Column:
    """One of five folds for fitting and testing models, the same for every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold runs of ten words of a benchmark item, and how many of their words are in such runs."""
    found = decontamination.contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return licenses.license_labels(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that at least three documents hold and a later one keeps."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, from a field fitted on labels outside fold 0."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    field = quality.fit_field(*quality.labelled_sample(docs, labels.where(hash_fold(F.col("doc_id")) != 0)))
    return quality.score_documents(docs, field).select(
        "doc_id", (hash_fold(F.col("doc_id")) == 0).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, of which the smallest id is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def piece_encoding(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, base_dir, "documents"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the bytes of 100-byte strings that also start earlier."""
    return repeated_text.remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_tree.nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def chat_rendering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every turn of every conversation with its recovered role, in the canonical chat format."""
    return chat.chat_turns(read_table(spark, base_dir, "conversations"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log probability under a context tree and a word model, both trained outside fold 1."""
    training = hash_fold(F.col("doc_id")) != 1
    return context_tree.text_scores(read_table(spark, base_dir, "documents"), training).select(
        "doc_id", (hash_fold(F.col("doc_id")) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def centroid_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's cluster after five rounds around 40 centroids, on a grid of 1/256."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = read_table(spark, base_dir, "embeddings").where(finite).select("vec_id", grid.alias("grid"))
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found = staged(subvector_clusters.cluster_vectors(vectors, "grid", order, 64), "clusters")
    # One row for each centroid.
    sums = found.groupBy(F.col("cluster").alias("of")).agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return found.join(F.broadcast(sums), F.col("cluster") == F.col("of")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources by weight."""
    return source_mix.mix(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def run_summary(found: DataFrame) -> DataFrame:
    """Digests of the word runs that ``periodic_runs`` finds, with the longest run of each document."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period AS exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
