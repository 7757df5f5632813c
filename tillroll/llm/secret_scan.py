"""Detect credentials in text using regex rules and a character-level CNN.

The rules match well-known credential formats, and their matches are always reported. Broader patterns generate
candidates in other formats. The network scores every candidate with its surrounding context. A candidate not covered
by a rule is reported if its calibrated probability reaches a threshold, which is tuned on a holdout set to meet a
target recall. Scanning is a single pass with no shuffle.
"""

import re
from bisect import bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from tillroll.llm.batches import Columns, select_id_and_text, map_slices, sanitize_text
from tillroll.llm.character_network import AFTER, BEFORE, CharacterNetwork, build_tiles
from tillroll.llm.learning import sigmoid

RULE_KINDS = ("assign", "access", "hex")
LEARNED_KIND = "learned"

# Assignments to credential-like names, cloud access key IDs, and long lowercase hex strings.
_RULE_PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
_MIN_VALUE_LENGTH = 6
# Long contiguous tokens, quoted values, and passwords embedded in URLs.
_CANDIDATE_PATTERNS = (
    r"([A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]=*)",
    r"""[:=] *["']([!#-&(-~]{8,})["']""",
    r"://[A-Za-z0-9_.%-]+:([!-.0-?A-~]{6,})@",
)
_PLAIN_WORD_PATTERN = re.compile("[A-Z]*[a-z]*")

_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: int, end: int, probability: double>>"
_HOLDOUT_MODULUS = 4
# Holdout scores are aggregated into a fixed-size histogram, so calibration scales to any number of findings.
_LOGIT_LIMIT, _BINS_PER_LOGIT = 50, 100


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration parameters (`slope`, `intercept`) and decision threshold.

    `recall` and `precision` are measured on the holdout set at the threshold `least_score`.
    """

    network: CharacterNetwork
    slope: float = 0.0
    intercept: float = 0.0
    least_score: float = np.inf
    recall: float = 0.0
    precision: float = 0.0

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        """Convert raw network scores to calibrated probabilities of being a secret."""
        return sigmoid(self.slope * scores + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_rows: int = 20_000,
    steps: int = 400,
) -> SecretModel:
    """Train a model on labelled `findings` with columns `value`, `before` and `after` (context), and `is_secret`.

    A quarter of the values are held out. The network is trained on at most `max_rows` tiles sampled from the rest,
    with half of that limit per class. The full holdout set is then used to calibrate it and choose the threshold:
    a probability of 0.5, or lower if needed to reach `min_recall`. Null strings are treated as empty, unlabelled
    rows are dropped, and duplicate rows carry extra weight. If either split is missing a class, the model reports
    only rule matches.
    """
    if not 0 < min_recall <= 1:
        raise ValueError("The recall lies above 0 and up to 1.")
    text_cols = [
        sanitize_text(name).alias(name) for name in ("before", "value", "after")
    ]
    findings = findings.select(
        *text_cols, col("is_secret").cast("boolean").alias("is_secret")
    ).dropna()
    is_holdout = pmod(xxhash64("value"), lit(_HOLDOUT_MODULUS)) == 0
    network = CharacterNetwork()

    tiles_df = map_slices(
        findings.filter(~is_holdout),
        _tile_findings,
        "tile binary, is_secret boolean",
        "value",
    )
    positive, negative = (
        tiles_df.filter(col("is_secret") == label)
        .orderBy(xxhash64("tile"))
        .limit(max_rows // 2)
        .toArrow()["tile"]
        for label in (True, False)
    )
    if not len(positive) or not len(negative):
        return SecretModel(network)
    tiles = np.frombuffer(
        b"".join(positive.to_pylist() + negative.to_pylist()), np.uint8
    )
    labels = np.repeat([True, False], [len(positive), len(negative)])
    network.fit(tiles.reshape(len(labels), -1), labels, steps)

    holdout_df = findings.filter(is_holdout)
    binned_df = map_slices(
        holdout_df,
        partial(_bin_scores, network=network),
        "bin int, is_secret boolean",
        "value",
    )
    histogram = (
        binned_df.groupBy("bin")
        .agg(count_if("is_secret"), count_if(~col("is_secret")))
        .collect()
    )
    bins, pos_counts, neg_counts = (
        np.array(sorted(histogram, reverse=True), float).reshape(-1, 3).T
    )
    if not pos_counts.any() or not neg_counts.any():
        return SecretModel(network)
    return _calibrate_model(
        network, bins / _BINS_PER_LOGIT, pos_counts, neg_counts, min_recall
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return the `spans` of detected secrets for each row of `docs`, including duplicates and rows with a null ID.

    Each span has a `kind`, code point offsets `start` and `end` (exclusive), and the model's `probability`. Spans
    are sorted by start, then by kind: `RULE_KINDS` followed by `LEARNED_KIND`. Rule matches are leftmost and
    non-overlapping within a kind. Null or empty text yields no spans.
    """
    return map_slices(
        select_id_and_text(docs), partial(_scan, model=model), _SPANS_SCHEMA
    )


def _calibrate_model(
    network: CharacterNetwork,
    scores: np.ndarray,
    pos_counts: np.ndarray,
    neg_counts: np.ndarray,
    min_recall: float,
) -> SecretModel:
    """Fit Platt scaling to a histogram of descending `scores`, using smoothed targets and damped Newton steps."""
    targets = pos_counts * (pos_counts.sum() + 1) / (
        pos_counts.sum() + 2
    ) + neg_counts / (neg_counts.sum() + 2)
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            (pos_counts + neg_counts) * probs * (1 - probs)
        ) @ inputs + 1e-6 * np.eye(2)
        coefs -= 0.5 * np.linalg.solve(
            hessian, inputs.T @ ((pos_counts + neg_counts) * probs - targets)
        )
    recall_threshold = scores[
        np.argmax(pos_counts.cumsum() >= min_recall * pos_counts.sum())
    ]
    threshold = (
        min(recall_threshold, -coefs[1] / coefs[0])
        if coefs[0] > 0
        else recall_threshold
    )
    true_pos = pos_counts[scores >= threshold].sum()
    false_pos = neg_counts[scores >= threshold].sum()
    return SecretModel(
        network,
        *coefs,
        threshold,
        true_pos / pos_counts.sum(),
        true_pos / (true_pos + false_pos),
    )


def _iter_values_with_context(findings: pa.RecordBatch) -> zip:
    return zip(*(findings[name].to_pylist() for name in ("before", "value", "after")))


def _tile_findings(findings: pa.RecordBatch) -> Columns:
    tiles, offsets = build_tiles(_iter_values_with_context(findings))
    labels = np.repeat(
        findings["is_secret"].to_numpy(zero_copy_only=False), np.diff(offsets)
    )
    return {"tile": list(map(bytes, tiles)), "is_secret": labels}


def _bin_scores(findings: pa.RecordBatch, network: CharacterNetwork) -> Columns:
    scores = network.score(_iter_values_with_context(findings)).clip(
        -_LOGIT_LIMIT, _LOGIT_LIMIT
    )
    return {
        "bin": np.floor(scores * _BINS_PER_LOGIT).astype(np.int32),
        "is_secret": findings["is_secret"],
    }


def _scan(docs: pa.RecordBatch, model: SecretModel) -> Columns:
    texts = docs["text"].to_pylist()

    def find_matches(pattern: str):
        """Prefilter texts with Arrow's linear-time regex search, then extract the matches in Python."""
        doc_indices = np.flatnonzero(
            pc.match_substring_regex(docs["text"], pattern)
        ).tolist()
        return (
            (doc_idx, match)
            for doc_idx in doc_indices
            for match in re.finditer(pattern, texts[doc_idx], re.ASCII)
        )

    # Each candidate is (document index, start, end, kind index, value start, value end).
    rule_matches = sorted(
        (doc_idx, *match.span(), kind_idx, *match.span(1))
        for kind_idx, kind in enumerate(RULE_KINDS)
        for doc_idx, match in find_matches(_RULE_PATTERNS[kind])
        if len(match[1]) >= _MIN_VALUE_LENGTH
    )
    running_max_end = [
        (-1, 0),
        *accumulate(((doc_idx, end) for doc_idx, _, end, *_ in rule_matches), max),
    ]
    generic_matches = {
        (doc_idx, *match.span(1), len(RULE_KINDS), *match.span(1))
        for pattern in _CANDIDATE_PATTERNS
        for doc_idx, match in find_matches(pattern)
        if not _PLAIN_WORD_PATTERN.fullmatch(match[1])
        and running_max_end[
            bisect_right(rule_matches, (doc_idx, match.start(1), np.inf))
        ]
        < (doc_idx, match.end(1))
    }
    candidates = sorted(
        [*rule_matches, *generic_matches], key=lambda x: (x[0], x[1], x[3], x[2])
    )
    scores = model.network.score(
        (
            texts[doc_idx][max(start - BEFORE, 0) : start],
            texts[doc_idx][start:end],
            texts[doc_idx][end : end + AFTER],
        )
        for doc_idx, *_, start, end in candidates
    ).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT)

    spans = [[] for _ in texts]
    kinds = (*RULE_KINDS, LEARNED_KIND)
    for (doc_idx, start, end, kind_idx, *_), score, prob in zip(
        candidates, scores, model.probabilities(scores)
    ):
        if kinds[kind_idx] in RULE_KINDS or score >= model.least_score:
            spans[doc_idx].append((kinds[kind_idx], start, end, prob))
    return {"doc_id": docs["doc_id"], "spans": spans}
