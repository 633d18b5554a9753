"""Tests for the corpus queries on sample and empty tables, and for the end-to-end pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from martflow.llm import queries
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_prose,
    split,
)
from tests.support import assert_matches_sql, list_parquet_files, query_duckdb

# Maps each query to its reference SQL and the number of leading columns that the SQL covers.
SQL_BY_QUERY = {
    queries.line_dedup: (queries.LINE_DEDUP_SQL, 4),
    queries.best_inner_products: (queries.BEST_INNER_PRODUCTS_SQL, 4),
    queries.quality_verdicts: (queries.BASE_QUALITY_SQL, 7),
    queries.url_verdicts: (queries.URL_VERDICTS_SQL, 5),
}
OTHER_QUERIES = (
    queries.substring_dedup,
    queries.near_duplicates,
    queries.packed_sequences,
    queries.source_mix,
    queries.token_counts,
    queries.toxicity_scores,
    corpus_pipeline.run,
)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_sample_tables(spark, small_dir, query):
    statement, n_columns = SQL_BY_QUERY[query]
    result = query(spark, small_dir)
    assert_matches_sql(result.select(result.columns[:n_columns]), statement, small_dir)


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *OTHER_QUERIES], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_on_empty_tables(spark, small_dir, tmp_path, query):
    for name in ("documents", "labels", "embeddings", "pages"):
        schema = pq.read_schema(Path(small_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_toxicity_recall_and_precision_on_held_out_documents(spark, medium_dir):
    labels = dict(query_duckdb(medium_dir, "SELECT doc_id, toxic FROM labels"))
    scored = queries.toxicity_scores(spark, medium_dir).where("held_out").collect()
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in scored)
    assert (
        confusion[1, 1] >= 3 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
    )


def test_pipeline_applies_each_stage_and_resumes(spark, tmp_path, out):
    footer = "A footer that many pages have"
    texts = {n: f"{generate_prose(n, 100 + n)}\n{footer}" for n in range(60)}
    texts |= {
        60: replace_words(generate_prose(7, 107), 1, 1),
        61: generate_prose(8, 108),
        62: generate_prose("long", 9_000),
    }
    # Synthetic toxic example.
    texts |= {
        63: "You are a total idiot.",
        **dict(enumerate(EDGE_CASE_TEXTS, start=70)),
    }
    rows = [*texts.items(), (0, texts[0]), (None, generate_prose("no id", 30))]
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": None,
            "source": ["a", "b", None][n % 3],
        }
        | {
            "n_chars": len(text or ""),
            **{name: name for name in COLLIDING_COLUMN_NAMES},
        }
        for n, (doc_id, text) in enumerate(rows)
    ]
    records[0]["lang"] = "xx"
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")

    segments = corpus_pipeline.run(spark, str(tmp_path), out).collect()
    non_toxic, line_deduped, doc_deduped, mixed = tables = [
        pq.read_table(f"{out}/{name}.parquet").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(table[0]) == list(records[0]) for table in tables)

    def count_ids(table: list[dict]) -> Counter:
        return Counter(row["doc_id"] for row in table)

    assert count_ids(records) - count_ids(non_toxic) == {63: 1} and count_ids(
        line_deduped
    ) == count_ids(non_toxic)
    assert [row["doc_id"] for row in line_deduped if footer in (row["text"] or "")] == [
        59
    ]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in line_deduped
        if row["text"] is not None
    )
    assert count_ids(line_deduped) - count_ids(doc_deduped) == dict.fromkeys(
        [0, 60, 61, 71, 72, 73], 1
    )

    def count_words(table: list[dict]) -> int:
        return sum(len(split(row["text"])) for row in table)

    assert (
        set(count_ids(mixed)) <= set(count_ids(doc_deduped))
        and max(count_ids(mixed).values()) == 2
    )
    for source in "ab":
        available, sampled = (
            [row for row in table if row["source"] == source] for table in tables[2:]
        )
        assert count_words(sampled) == 2 * count_words(available)
    assert sum(segment.size for segment in segments) == count_words(mixed)

    Path(out, "packing.parquet", "_SUCCESS").unlink()
    upstream_files = {
        name for name in list_parquet_files(out) if not name.startswith("packing")
    }
    assert Counter(corpus_pipeline.run(spark, str(tmp_path), out).collect()) == Counter(
        segments
    )
    assert upstream_files < list_parquet_files(out)

    output_files = list_parquet_files(out)
    pq.write_table(pa.Table.from_pylist(records[:30]), tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run(spark, str(tmp_path), out)
    assert list_parquet_files(out) == output_files
