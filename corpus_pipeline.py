"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
processes the full text and returns an empty DataFrame for empty input.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martflow.llm import queries
from martflow.llm.batches import word_count
from martflow.llm.frames import doc_text, restore_input_columns, prefix_input_columns
from martflow.llm.line_dedup import dedup_lines
from martflow.llm.near_dedup import drop_near_duplicates
from martflow.llm.packing import pack_sequences
from martflow.llm.toxicity import drop_toxic
from martflow.runtime import files, workspace
from martflow.runtime.sizing import input_bytes


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by the grammar model trained on the labels in ``sf_dir``.

    Rows are classified by text only. Null and empty texts are retained.
    """
    return drop_toxic(
        docs, queries.get_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each boilerplate line only in its highest-ID document, and recompute ``n_chars``.

    All rows are retained, even if their text becomes empty. Null text stays null, with a null
    length. Duplicate rows count as one document; rows with a null ID are not counted.
    """
    cleaned = dedup_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, but all rows with a
    null ID are retained.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows.

    Null is treated as a separate source, null and empty texts have a word count of zero, and
    duplicate rows are sampled together.
    """
    sized_docs = prefix_input_columns(
        docs, doc_id=docs["doc_id"], source=docs["source"], size=word_count(doc_text())
    )
    return restore_input_columns(
        queries.plan_default_mix(sized_docs).take(sized_docs, queries.MIX_BUDGET)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all documents into sequences; see ``pack_sequences`` for the schema.

    Duplicate rows and null IDs are included, long texts are split, and texts with no words produce
    no rows.
    """
    return pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, and return the last one's table.

    Each stage is written to ``<output_dir>/<name>.parquet`` and read back for the next. Stages that
    are complete there already are not run again, so a stopped run resumes. A folder that was begun
    from documents of another path or size is refused. By default the output goes to a new folder
    in the shared workspace, which lasts for the session.
    """
    output_dir = output_dir or workspace.new_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    _claim_output_dir(
        spark, output_dir, f"{files.qualify_path(spark, sf_dir)} {input_bytes(docs)}"
    )
    resuming = True
    for name, stage in STAGES:
        path = files.join(output_dir, f"{name}.parquet")
        resuming = resuming and files.exists(spark, files.join(path, "_SUCCESS"))
        if not resuming:
            with workspace.scope():
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _claim_output_dir(
    spark: SparkSession, output_dir: str, input_signature: str
) -> None:
    """Write a marker file for ``input_signature``, or raise if one exists for a different input."""
    marker = f"_origin-{hashlib.sha256(input_signature.encode()).hexdigest()[:16]}"
    if set(files.find(spark, output_dir, "_origin-*")) - {marker}:
        raise ValueError(
            f"{output_dir} holds stages of other documents; name a new folder"
        )
    files.touch(spark, files.join(output_dir, marker))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for each stage's table")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(session, arguments.tables, arguments.output)
