"""Queries that run each operator on the `documents`, `labels`, `embeddings` and `pages` tables.

Queries that can be expressed in DuckDB SQL are followed by the equivalent SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.embedding_dedup import near_duplicate_vectors
from logweir.llm.frames import checkpoint_step
from logweir.llm.language import fit_language_model, identify_languages
from logweir.llm.licenses import scan_licenses
from logweir.llm.main_text import extract_main_text
from logweir.llm.minhash import cluster_near_duplicates
from logweir.llm.mtree import MTreeIndex
from logweir.llm.packing import SEQUENCE_LENGTHS, plan_sequences, training_costs
from logweir.llm.quality import MIN_QUALITY, fit_quality_model
from logweir.llm.signatures import MinHash
from logweir.llm.substrings import remove_repeated_passages
from logweir.llm.tables import read_table
from logweir.llm.text_statistics import text_statistics
from logweir.llm.tokenizer import load_tokenizer, tokenize
from logweir.llm.vectors import quantize
from logweir.llm.words import normalize_whitespace


def _doc_id_bucket(num_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), 256))
    neighbours = MTreeIndex.build(vectors).search(
        vectors.filter("vec_id % 50 = 0"), k=5
    )
    return neighbours.withColumnRenamed("id", "vec_id")


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label, linking pairs with cosine similarity >= 0.98."""
    vectors = read_table(spark, data_dir, "embeddings")
    return near_duplicate_vectors(vectors, min_cosine=0.98, label_column="label")


EMBEDDING_NEAR_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(shingle_words=3, percent=85))


DOCUMENT_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(w) - 1, least(len(w), 1) + 1)),
        lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2]))) AS s
    FROM words
), shingles AS (
    SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b
      ON a.shingle = b.shingle AND 100 * least(a.n, b.n) >= 85 * greatest(a.n, b.n)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, reached.other FROM links JOIN reached ON links.other = reached.doc_id
)
SELECT doc_id, len(s) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1) USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", _doc_id_bucket(4).eqNullSafe(2))
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag whether the text round-trips."""
    docs = tokenize(read_table(spark, data_dir, "documents"), load_tokenizer())
    n_tokens = F.zeroifnull(F.array_size("token_ids")).cast("bigint")
    return docs.select("doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _doc_id_bucket(5).eqNullSafe(0).alias("held_out"),
        text_statistics(F.col("text")).alias("statistics"),
    )
    docs = checkpoint_step(docs, "statistics")
    labels = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    )
    model = fit_quality_model(docs.filter("NOT held_out").join(labels, "doc_id"))
    scored = docs.withColumn("score", model.probability(F.col("statistics"))).drop(
        "statistics"
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how to pack each document's tokens into training sequences of several lengths."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("n_tokens", load_tokenizer().count(F.col("text")))
    return plan_sequences(docs, training_costs(SEQUENCE_LENGTHS))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, along with the best match."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in an earlier document.

    Returns each document's total and removed word counts, and the SHA-256 of its remaining text
    after whitespace normalization.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    deduplicated = remove_repeated_passages(docs, min_words=13)
    return deduplicated.select("doc_id", "removal.n_words", "removal.n_removed", digest)


REPEATED_PASSAGE_REMOVAL_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM words
), judged AS (
    SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), covered AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
