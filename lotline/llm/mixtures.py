"""Vectorized fitting of a mixture of known languages to each document in a batch.

A document is a sequence of monolingual segments. Expectation-maximization (EM) estimates the mixture weights.
Selection starts with the best single language and greedily adds languages in order of weight while the
likelihood gain exceeds a penalty, following Lui, Lau and Baldwin, TACL 2014.
"""

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-3
# Cap on the log-likelihood that one segment can count against a language, so that a name or a code
# snippet cannot add a language on its own.
MAX_EVIDENCE = 8.0


def infer_mixtures(
    log_likelihoods: np.ndarray, segment_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weight of each language (rows) in each document (columns), with 0 for unselected languages.

    `log_likelihoods` has shape (languages, segments), and `segment_counts` gives each document's number of
    segments (at least one), in order. Each additional language must improve the log-likelihood by more
    than `penalty` plus half the log of the segment count.
    """
    likelihoods = np.exp(
        np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -MAX_EVIDENCE),
        dtype=np.float64,
    )
    n_languages = len(likelihoods)
    full_weights, _ = _fit(
        likelihoods,
        segment_counts,
        np.full((n_languages, len(segment_counts)), 1 / n_languages),
    )
    monolingual_scores = np.add.reduceat(
        np.log(likelihoods), np.cumsum(segment_counts) - segment_counts, axis=1
    )
    ranks = np.argsort(
        np.argsort(
            -full_weights - (monolingual_scores == monolingual_scores.max(axis=0)),
            axis=0,
            kind="stable",
        ),
        axis=0,
    )

    best_weights = np.zeros_like(full_weights)
    best_scores = np.full(len(segment_counts), -np.inf)
    active_docs = np.arange(len(segment_counts))
    for n_selected in range(1, n_languages + 1):
        weights, scores = _fit(
            likelihoods,
            segment_counts,
            (ranks[:, active_docs] < n_selected)
            * (full_weights[:, active_docs] + TOLERANCE),
        )
        scores -= n_selected * (penalty + np.log(segment_counts) / 2)
        improved = scores > best_scores[active_docs]
        active_docs = active_docs[improved]
        best_weights[:, active_docs], best_scores[active_docs] = (
            weights[:, improved],
            scores[improved],
        )
        likelihoods = likelihoods[:, np.repeat(improved, segment_counts)]
        segment_counts = segment_counts[improved]
        if not len(active_docs):
            break
    return best_weights


def _fit(
    likelihoods: np.ndarray, segment_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return each document's mixture weights and log-likelihood. Documents converge independently."""
    weights = initial_weights / initial_weights.sum(axis=0)
    doc_log_likelihoods = np.zeros(len(segment_counts))
    active_docs = np.arange(len(segment_counts))
    for _ in range(MAX_ITERATIONS):
        doc_offsets = np.cumsum(segment_counts) - segment_counts
        joint = likelihoods * np.repeat(weights[:, active_docs], segment_counts, axis=1)
        evidence = joint.sum(axis=0)
        new_weights = (
            np.add.reduceat(joint / evidence, doc_offsets, axis=1) / segment_counts
        )
        unconverged = (
            np.abs(new_weights - weights[:, active_docs]).max(axis=0) > TOLERANCE
        )
        weights[:, active_docs], doc_log_likelihoods[active_docs] = (
            new_weights,
            np.add.reduceat(np.log(evidence), doc_offsets),
        )
        if not unconverged.any():
            break
        active_docs = active_docs[unconverged]
        likelihoods = likelihoods[:, np.repeat(unconverged, segment_counts)]
        segment_counts = segment_counts[unconverged]
    return weights, doc_log_likelihoods
