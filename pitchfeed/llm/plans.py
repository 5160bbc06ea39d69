"""Query plans that apply the operators to the tables in a data directory, with production parameters.

Each plan takes ``(spark, data_dir)`` and reports on every row. Where an operator removes passages, the output includes
a digest of the remaining text for comparing runs or engines. The SQL statements are equivalent DuckDB reference
queries and are not optimized for performance.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    when,
)

from pitchfeed.llm.decontamination import find_contamination
from pitchfeed.llm.documents import SPACE, total_span_length
from pitchfeed.llm.language_id import fit_language_network, identify_languages
from pitchfeed.llm.line_dedup import remove_boilerplate
from pitchfeed.llm.mixing import MixConfig, plan_mix, count_sampled_words
from pitchfeed.llm.near_dedup import near_duplicate_classes
from pitchfeed.llm.quality import fit_quality_model, predict_grade
from pitchfeed.llm.substring_dedup import remove_repeated_passages
from pitchfeed.llm.suffix_dedup import remove_repeated_bytes
from pitchfeed.llm.top_k import quantize_vectors, top_inner_products
from pitchfeed.llm.toxicity import fit_toxicity_model, score_toxicity
from pitchfeed.llm.training import is_held_out

RECIPE = MixConfig(weights=(5, 2, 1), volume=1.5, max_repeats=2)
TOXIC_FROM = 0.7
JUNK, READABLE, CLEAN = 0, 1, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the quality and toxicity labels into an ordinal ``doc_id, grade``: junk, readable but toxic, or clean."""
    readable_grade = when(col("toxic") != 0, READABLE).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") != 0, readable_grade)
    return read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per document, the number of words covered by benchmark 10-grams and the benchmark items matched."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    items = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, array_to_string(words[i:i + 9], ' ') AS run
    FROM texts, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(i) WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, i, array_to_string(words[i:i + size - 1], ' ') AS run
    FROM texts, (SELECT DISTINCT size FROM item_windows), unnest(range(1, len(words) - size + 2)) AS starts(i)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM document_windows JOIN item_windows USING (run), unnest(range(i, i + size)) AS covered(word) GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every twentieth embedding by inner product, with vectors quantized to 1/64."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 50-word sequences that occur in an earlier document."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    single_spaced = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{SPACE}(?:{SPACE}+|(?<!\x20))", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        total_span_length("removed").alias("n_removed"),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeats AS (
    SELECT doc_id, i FROM texts, unnest(range(1, len(words) - 48)) AS starts(i)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(words[i:i + 49], ' '))
), removed AS (
    SELECT DISTINCT doc_id, place FROM repeats, unnest(range(i, i + 50)) AS covered(place)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of them and holding out the rest for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = _with_held_out(
        identify_languages(docs, fit_language_network(docs.filter(~is_held_out())))
    )
    return predictions.withColumnsRenamed(
        {"language": "lang_pred", "probability": "score"}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, with source weights cycling 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), RECIPE)
    return count_sampled_words(plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels and holding out the rest for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = _with_held_out(
        score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~is_held_out())))
    )
    predicted = (col("toxicity") >= TOXIC_FROM).cast("int")
    return scored.withColumn("predicted", predicted).withColumnRenamed(
        "toxicity", "score"
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the lines that occur in ten or more sources."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


BOILERPLATE_LINES_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents))
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS goes FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') END AS text
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what remains of each document after removing 200-byte substrings that are duplicated in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being readable (``score``), and a ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_ratings(spark, data_dir).filter(~is_held_out())
    )
    score = col("grade.tail_probability")
    graded = docs.select("doc_id", predict_grade(model, READABLE).alias("grade"))
    return _with_held_out(
        graded.select(
            "doc_id",
            "grade.expected_grade",
            score.alias("score"),
            (score >= 0.5).alias("keep"),
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, with ``keep`` flagging the canonical document."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", col("leads").alias("keep"))


def _with_held_out(results: DataFrame) -> DataFrame:
    return results.select(
        "doc_id", is_held_out().eqNullSafe(True).alias("held_out"), *results.columns[1:]
    )
