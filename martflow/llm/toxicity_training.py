"""Fit the toxicity model's insult lexicon and coefficients to labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, xxhash64

from martflow.functions.expressions import named_columns
from martflow.llm.abuse_grammar import INSULTS, MAX_STEM, MIN_STEM, Lexicon
from martflow.llm.frames import doc_id, doc_text
from martflow.llm.toxicity import (
    PASSAGE_WORDS,
    ToxicityModel,
    build_toxicity_features,
    score_toxicity,
)
from martflow.runtime.sizing import ensure_parallelism
from martflow.runtime.workspace import materialize

# Appended to a stem to distinguish it from a whole word.
_SUFFIX_WILDCARD = "*"
# Minimums for a new entry: toxic occurrences, toxic documents, and toxic share of all occurrences.
_MIN_USES = 3
_MIN_EXAMPLES = 2
_MIN_PRECISION = 0.8
# Decay rate: one insult per passage reduces a toxic label's residual to ``exp(-_EXPLANATION)``.
_EXPLANATION = 2.0
# Minimum net gain for a new entry: toxic labels explained, minus a penalty for clean matches.
_MIN_GAIN = 0.9
_PRIOR_VARIANCE = 25.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_candidates: int = 2_000,
) -> ToxicityModel:
    """Fit a model on the documents that have a row with ``doc_id`` and ``toxic`` in ``labels``.

    Args:
        max_examples: Maximum number of labels to use, sampled by lowest id hash.
        max_candidates: Maximum number of words and stems to evaluate as insults.

    Both limits bound the data collected to the driver. Null ids and labels are ignored. Identical
    texts are deduplicated, and a text with conflicting labels is treated as toxic. Returns the
    default model unless there are both toxic and clean examples.
    """
    valid_labels = labels.select(
        doc_id(), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct().orderBy(xxhash64("doc_id"), "toxic").limit(max_examples)
    )
    labelled_docs = docs.select(doc_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labelled_docs.groupBy(doc_text()).agg(*named_columns(toxic="max(toxic)"))
    examples = materialize(examples, "examples")
    if examples.selectExpr("min(toxic) < max(toxic)").first()[0] is not True:
        return ToxicityModel()
    lexicon = _learn_lexicon(ensure_parallelism(examples), max_candidates)
    scored = score_toxicity(examples, ToxicityModel(lexicon))
    rows = sorted(scored.select("n_clauses", "strongest", "density", "toxic").collect())
    *raw_features, targets = np.array(rows, np.float64).T
    return ToxicityModel(
        lexicon, _calibrate(build_toxicity_features(*raw_features), targets)
    )


def _learn_lexicon(examples: DataFrame, max_candidates: int) -> Lexicon:
    """Build a lexicon of seed and learned insults, weighted by their precision on the labels."""
    example_cols = named_columns(
        example="xxhash64(text)",
        words=r"split(lower(text), r'\P{L}+')",
        density=f"least({PASSAGE_WORDS} / size(words), 1)",
    )
    occurrences = examples.select("toxic", *example_cols).withColumn(
        "word", explode("words")
    )
    word_aggs = named_columns(
        toxic_uses="count_if(toxic)",
        clean_uses="count_if(NOT toxic)",
        toxic_density="sum(if(toxic, density, 0))",
        clean_density="sum(if(toxic, 0, density))",
    )
    word_stats = occurrences.groupBy("word").agg(*word_aggs)
    entry_aggs = (
        F.round(F.sum(name), 6).alias(name) for name in word_stats.columns[1:]
    )
    is_seed = col("entry").isin(INSULTS)
    meets_thresholds = f"toxic_uses >= greatest({_MIN_USES}, {_MIN_PRECISION} * (toxic_uses + clean_uses))"
    # Among entries that match the same words, the most specific sorts first and takes precedence.
    candidates = (
        _explode_lexicon_entries(word_stats)
        .groupBy("entry")
        .agg(*entry_aggs)
        .where(is_seed | expr(meets_thresholds))
        .orderBy(is_seed.desc(), desc("toxic_density"), desc("entry"))
        .limit(len(INSULTS) + max_candidates)
        .collect()
    )
    toxic_matches = (
        _explode_lexicon_entries(occurrences.where("toxic"))
        .where(
            f"entry IN ({', '.join(repr(row.entry) for row in candidates) or 'NULL'})"
        )
        .groupBy("entry", "word", "example")
        .agg(F.sum("density"))
        .collect()
    )

    words, stems = dict.fromkeys(INSULTS, 1.0), {}
    for row in _select_lexicon_entries(candidates, sorted(toxic_matches)):
        # Smooth with one pseudo-count: toxic for a seed word, clean otherwise.
        weight = (row.toxic_uses + (row.entry in INSULTS)) / (
            row.toxic_uses + row.clean_uses + 1
        )
        entries = stems if row.entry.endswith(_SUFFIX_WILDCARD) else words
        entries[row.entry.removesuffix(_SUFFIX_WILDCARD)] = weight
    return Lexicon(words, stems)


def _explode_lexicon_entries(df: DataFrame) -> DataFrame:
    """Explode each ``word`` into one row per matching ``entry``: the word itself and its stems."""
    stem_exprs = (
        f"if(length(word) > {length}, left(word, {length}) || '{_SUFFIX_WILDCARD}', NULL)"
        for length in range(MIN_STEM, MAX_STEM + 1)
    )
    entries = df.selectExpr(
        "*", f"explode(array(word, {', '.join(stem_exprs)})) AS entry"
    )
    return entries.where("entry != ''")


def _select_lexicon_entries(
    candidates: list[Row], toxic_matches: list[Row]
) -> list[Row]:
    """Select the seed words, then greedily add the entries that most reduce the label residuals.

    An entry's gain counts only words that no selected entry matches yet. Incidental words shared
    by toxic documents add no gain once those documents' insults are selected.
    """
    selected = [i for i, row in enumerate(candidates) if row.entry in INSULTS]
    if not toxic_matches:
        return [candidates[i] for i in selected]
    entry_to_id = {row.entry: i for i, row in enumerate(candidates)}
    entries, *key_columns, densities = zip(*toxic_matches)
    entry_ids = np.array([entry_to_id[entry] for entry in entries])
    word_ids, example_ids = (
        np.unique(values, return_inverse=True)[1] for values in key_columns
    )
    strengths = _EXPLANATION * np.array(densities)
    n_examples = example_ids.max() + 1
    # Deduplicate (word, example) pairs, which appear once per entry that matches the word.
    unique_indices = np.unique(word_ids * n_examples + example_ids, return_index=True)[
        1
    ]
    pairs, pair_ids = np.unique(
        entry_ids * n_examples + example_ids, return_inverse=True
    )
    pair_entries, pair_examples = np.divmod(pairs, n_examples)
    penalties = _EXPLANATION * np.array([row.clean_density for row in candidates])
    penalties[np.bincount(pair_entries, minlength=len(candidates)) < _MIN_EXAMPLES] = (
        np.inf
    )
    while True:
        is_matched = np.isin(word_ids, word_ids[np.isin(entry_ids, selected)])
        residuals = np.exp(
            -np.bincount(
                example_ids[unique_indices], (strengths * is_matched)[unique_indices]
            )
        )
        coverage = -np.expm1(-np.bincount(pair_ids, strengths * ~is_matched))
        gains = np.bincount(
            pair_entries, residuals[pair_examples] * coverage, len(candidates)
        )
        if (gains - penalties).max() < _MIN_GAIN:
            return [candidates[i] for i in selected]
        selected.append(int((gains - penalties).argmax()))


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit coefficients, dropping negatively weighted features so more abuse never lowers a score."""
    prior = np.array(ToxicityModel().coefficients)
    is_active = np.ones(len(prior), bool)
    while True:
        coefficients = np.zeros(len(prior))
        coefficients[is_active] = _fit_logistic_regression(
            features[:, is_active], targets, prior[is_active]
        )
        if coefficients[1:].min() >= 0:
            return tuple(coefficients.tolist())
        is_active[1 + coefficients[1:].argmin()] = False


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with an L2 penalty towards the prior coefficients.

    Each step minimises a quadratic bound on the loss, so it cannot overshoot. See Jaakkola and
    Jordan, "Bayesian parameter estimation via variational methods" (2000).
    """
    precision = np.eye(len(prior)) / _PRIOR_VARIANCE
    rhs = features.T @ (targets - 0.5) + precision @ prior
    coefficients, max_delta = prior, np.inf
    while max_delta > 1e-5:
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        hessian = features.T * (np.tanh(margins / 2) / (2 * margins)) @ features
        updated = np.linalg.solve(hessian + precision, rhs)
        coefficients, max_delta = updated, np.abs(updated - coefficients).max()
    return coefficients
