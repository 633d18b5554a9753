"""Queries that run each corpus operator with default settings on the tables in a directory.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Each ``*_SQL`` constant is a
simple DuckDB reference implementation of the query columns that have an exact expected result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.llm.batches import word_count
from martflow.llm.frames import doc_text
from martflow.llm.line_dedup import dedup_lines
from martflow.llm.mixing import MixPlan, plan_mix
from martflow.llm.near_dedup import near_duplicate_classes
from martflow.llm.packing import pack_sequences
from martflow.llm.quality import check_quality, fit_references
from martflow.llm.substring_dedup import dedup_substrings
from martflow.llm.token_counts import count_tokens
from martflow.llm.toxicity import ToxicityModel, score_toxicity
from martflow.llm.toxicity_training import fit_toxicity
from martflow.llm.url_filter import filter_urls, create_rule_table
from martflow.llm.vector_search import top_k
from martflow.runtime import files
from martflow.runtime.sizing import ensure_parallelism
from martflow.runtime.workspace import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
# Selects the third of the documents whose labels are held out from training.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def plan_default_mix(doc_sizes: DataFrame) -> MixPlan:
    """Plan a mix of ``MIX_BUDGET`` times the corpus size, weighted by ``SOURCE_WEIGHTS``."""
    return plan_mix(doc_sizes, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS)


def get_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model on the training split, or return the default model if there are no labels."""
    if not files.exists(spark, files.join(data_dir, "labels.parquet")):
        return ToxicityModel()
    labels = read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from each document and report the removed spans."""
    return dedup_substrings(_read_documents(spark, data_dir)).select(
        "doc_id", "removed_bytes", "repeated_bytes", "n_chunks", "removed_spans", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, n, line, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split)),
boilerplate AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY n)
        FILTER (keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM lines LEFT JOIN boilerplate USING (key) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop boilerplate lines and return per-document line counts and a hash of the cleaned text."""
    return dedup_lines(_read_documents(spark, data_dir)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


BEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.v, c.v)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top five neighbours by inner product, after quantizing to 1/256."""
    quantize_expr = "if(abs(double(x)) < double('inf'), floor(256 * double(x)), NULL)"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    queries = vectors.where("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries, k=5, skip_own_id=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 512 to 8,192 words and return their positions."""
    return pack_sequences(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a 150% mix with source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count(doc_text()).alias("size"))
    doc_sizes = materialize(doc_sizes, "sized")
    mixed = plan_default_mix(doc_sizes).weigh(doc_sizes, MIX_BUDGET)
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit."""
    return count_tokens(_read_documents(spark, data_dir), TOKENIZER_FILE).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), get_toxicity_model(spark, data_dir)
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
        unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS phrase
    FROM texts),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics, distance from the corpus's language profiles, and verdict."""
    docs = _read_documents(spark, data_dir, "lang")
    return check_quality(docs, fit_references(docs)).drop("text", "lang")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
    ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r
    ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching ``URL_RULES`` rule. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, create_rule_table(spark, URL_RULES)).drop("url")


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *extra_cols)
    )
