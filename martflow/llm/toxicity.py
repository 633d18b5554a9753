"""Score document toxicity from the abusive clauses matched by a grammar."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martflow.llm.abuse_grammar import CLAUSE_END, Lexicon, build_clause_grammar
from martflow.llm.batches import count_words, apply_text_udf
from martflow.llm.frames import doc_text, restore_input_columns, prefix_input_columns
from martflow.llm.transducers import Transducer

# Abuse density is measured per this many words. Shorter texts are treated as having this length.
PASSAGE_WORDS = 100
_RESULT_SCHEMA = "score double, n_clauses long, strongest double, density double, worst_clause string"


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's lexicon and the logistic regression coefficients that score its matches.

    A document's log-odds are the dot product of ``coefficients`` and its features from
    ``build_toxicity_features``. With the defaults, a targeted insult or threat scores above 0.7 in
    a short text, while isolated profanity does not. ``fit_toxicity`` fits both the lexicon and the
    coefficients to labelled documents.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = (-4.5, 0.5, 1.5, 2.0)


def build_toxicity_features(
    n_clauses: np.ndarray, max_weights: np.ndarray, density: np.ndarray
) -> np.ndarray:
    """Build per-document features: an intercept and the frequency, severity and density of abuse."""
    frequency = 2 * n_clauses / (n_clauses + 1)
    return np.column_stack(
        [np.ones(len(max_weights)), frequency, max_weights, np.sqrt(density)]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add a ``score`` from 0 to 1, based only on the full ``text``, and its supporting columns.

    These are ``n_clauses``, the number of clauses the grammar matches; ``worst_clause``, the first
    clause with the highest weight, lowercased; ``strongest``, that clause's weight; and
    ``density``, the total clause weight per ``PASSAGE_WORDS`` words. Texts with no match, including
    null and empty ones, get the model's base score and a null clause. Rows are scored
    independently, without a shuffle, so ids and duplicate rows have no effect.

    Other columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.
    """
    results = apply_text_udf(
        partial(_score_batch, model, build_clause_grammar()), _RESULT_SCHEMA, "text"
    )
    return restore_input_columns(prefix_input_columns(docs, text=doc_text()), results)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their original columns."""
    scored = score_toxicity(prefix_input_columns(docs, text=docs["text"]), model)
    return restore_input_columns(scored.where(scored["score"] < threshold))


def _score_batch(
    model: ToxicityModel, grammar: Transducer, texts: pa.Array
) -> pa.Array:
    # The grammar only accepts clauses with an insult or a harm verb, so prefilter on those words.
    trigger_pattern = model.lexicon.trigger_pattern
    lowercased = pc.utf8_lower(texts)
    candidates = pc.indices_nonzero(
        pc.match_substring_regex(lowercased, trigger_pattern)
    ).to_numpy()
    clauses = pc.split_pattern_regex(lowercased.take(candidates), CLAUSE_END)
    has_trigger = pc.match_substring_regex(clauses.flatten(), trigger_pattern)
    text_indices = candidates[
        pc.list_parent_indices(clauses).filter(has_trigger).to_numpy()
    ]

    n_clauses = np.zeros(len(texts), np.int64)
    max_weights, density = np.zeros((2, len(texts)))
    worst_clauses = [None] * len(texts)
    for text_index, clause in zip(
        text_indices.tolist(), clauses.flatten().filter(has_trigger).to_pylist()
    ):
        weight = grammar.best_weight(model.lexicon.read(clause))
        n_clauses[text_index] += weight > 0
        density[text_index] += weight
        if weight > max_weights[text_index]:
            max_weights[text_index], worst_clauses[text_index] = weight, clause.strip()
    density[candidates] /= np.maximum(
        count_words(texts.take(candidates)) / PASSAGE_WORDS, 1
    )

    scores = (
        1
        + np.tanh(
            build_toxicity_features(n_clauses, max_weights, density)
            @ model.coefficients
            / 2
        )
    ) / 2
    return pa.StructArray.from_arrays(
        [scores, n_clauses, max_weights, density, pa.array(worst_clauses, pa.string())],
        ["score", "n_clauses", "strongest", "density", "worst_clause"],
    )
