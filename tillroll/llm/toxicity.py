"""Score documents with a chain of linear classifiers (Read et al., 2011).

Categories are predicted in order, and each logistic model takes the probabilities of the preceding categories as
extra features. Training uses out-of-fold predictions for these, so later models learn how reliable the earlier ones
are on unseen text. A text and its near-duplicates are assigned to the same fold.

The features are the presence of words and word stems across the whole text, plus a few style statistics. Feature
selection runs in Spark and reduces the sample's features to a lexicon of bounded size. The small models are then
trained on the driver, and scoring is a single pass over the corpus with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    element_at,
    explode,
    greatest,
    lit,
    log,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tillroll.llm.batches import (
    Columns,
    limit_arrow_batch_size,
    sizes_to_offsets,
    select_docs_with_id,
    to_list_array,
    map_slices,
    find_run_offsets,
    slice_by_bytes,
    sanitize_text,
)
from tillroll.llm.learning import Adam, sigmoid
from tillroll.llm.words import PUNCTUATION, WHITE_SPACE, WordBatch, window_hashes
from tillroll.sources.scratch import materialize_and_clean_shuffles

_STEM_BYTES = (4, 6)
_FAMILY_SHINGLE_WORDS = 8
# Style features are the text length and the ratios of uppercase letters, digits and punctuation.
_STYLE_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    PUNCTUATION.translate(None, WHITE_SPACE),
)
_NUM_STYLE_FEATURES = len(_STYLE_BYTE_CLASSES) + 1
# A feature is selected if it passes both the odds-ratio threshold and a likelihood-ratio test for some category.
_LEAST_ODDS_RATIO, _LEAST_EVIDENCE = 4.0, 12.0
_STEPS, _RATE, _L1, _L2 = 250, 0.3, 0.3, 0.02


class Features(NamedTuple):
    """Features for a batch of documents: `dense` values and sparse lexicon indicators as (`rows`, `columns`)."""

    dense: np.ndarray
    rows: np.ndarray
    columns: np.ndarray

    def with_column(self, values: np.ndarray) -> "Features":
        return self._replace(dense=np.column_stack([self.dense, values]))


class CategoryClassifier(NamedTuple):
    """Logistic model for one category. The trailing `dense` weights apply to earlier categories' probabilities."""

    bias: np.ndarray
    dense: np.ndarray
    lexical: np.ndarray

    def predict(self, features: Features) -> np.ndarray:
        lexical_logits = np.bincount(
            features.rows, self.lexical[features.columns], len(features.dense)
        )
        return sigmoid(
            self.bias + np.einsum("ij,j", features.dense, self.dense) + lexical_logits
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one classifier per category, sharing a `lexicon` of feature hashes."""

    categories: tuple[str, ...]
    lexicon: np.ndarray
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        words = WordBatch(texts, PUNCTUATION, lower=True)
        doc_indices = np.tile(
            words.per_word(np.arange(len(texts))), 1 + len(_STEM_BYTES)
        )
        features = Features(
            _extract_style_features(texts, words),
            *_lookup_feature_indices(
                self.lexicon, _extract_word_features(words).ravel(), doc_indices
            ),
        )
        for classifier in self.links:
            features = features.with_column(classifier.predict(features))
        return features.dense[:, _NUM_STYLE_FEATURES:]


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 20_000,
    max_features: int = 10_000,
    n_folds: int = 4,
) -> ClassifierChain:
    """Fit a classifier chain to the binary `categories` columns of `labels`, in order, joined to `docs` on `doc_id`.

    Training uses at most `max_rows` labelled texts, sampled by hash, and at most `max_features` words and stems.
    Duplicates count once, and texts with the same ID share its labels. A null label excludes the document for that
    category, conflicting labels resolve to 1, and rows with a null ID are ignored. A category with no positive
    examples is never predicted.
    """
    label_cols = [f"is_{i}" for i in range(len(categories))]
    labelled_df = labels.select(
        "doc_id", *(col(name).cast("boolean").cast("int") for name in categories)
    )
    labelled_df = (
        labelled_df.toDF("doc_id", *label_cols)
        .dropna("all", subset=label_cols)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    max_exprs = [F.max(name).alias(name) for name in label_cols]
    sampled_labels_df = (
        labelled_df.groupBy("doc_id")
        .agg(*max_exprs)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    sample = (
        select_docs_with_id(docs)
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("text", array(*label_cols).alias("labels"))
    )

    features_df = map_slices(
        sample,
        _extract_features,
        "family long, labels array<int>, style array<double>, words array<long>",
    )
    deduped_df = features_df.groupBy("family", "labels").agg(
        F.max(struct("style", "words")).alias("one")
    )
    features_df = materialize_and_clean_shuffles(
        deduped_df.select("family", "labels", "one.*")
    )
    # One ID can map to any number of texts, so apply the row limit to the texts as well.
    sample_key = xxhash64("family", col("labels").cast("string")).alias("key")
    max_key = (
        features_df.select(sample_key)
        .orderBy("key")
        .limit(max_rows)
        .agg(F.max("key"))
        .first()[0]
    )
    features_df = features_df.filter(sample_key <= max_key)
    lexicon = _select_features(features_df, len(categories), max_features)
    indexed_df = map_slices(
        features_df,
        partial(_restrict_to_lexicon, lexicon=lexicon),
        features_df.schema.toDDL(),
        None,
    )
    table = indexed_df.select("*", col("labels").cast("string").alias("tie")).toArrow()
    table = table.sort_by([("family", "ascending"), ("tie", "ascending")])

    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(table[name]).to_numpy()

    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["words"]).to_numpy()
    )
    features = Features(
        flatten_column("style").reshape(-1, _NUM_STYLE_FEATURES),
        rows,
        flatten_column("words"),
    )
    targets = flatten_column("labels").astype(float).reshape(-1, len(label_cols))
    fold_ids = table["family"].to_numpy() % n_folds
    return ClassifierChain(
        tuple(categories), lexicon, fit_links(features, targets, fold_ids, len(lexicon))
    )


def score(docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5) -> DataFrame:
    """Score each row of `docs`: `p_<category>` per category, and `rejected` if the last one reaches `threshold`."""
    scored_df = docs.select("doc_id", _predict_probabilities(docs, chain).alias("p"))
    probability_cols = [
        col("p")[i].alias(f"p_{name}") for i, name in enumerate(chain.categories)
    ]
    return scored_df.select(
        "doc_id",
        *probability_cols,
        (element_at("p", -1) >= threshold).alias("rejected"),
    )


def drop_rejected(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `score` does not reject, preserving all columns."""
    return docs.filter(element_at(_predict_probabilities(docs, chain), -1) < threshold)


def fit_links(
    features: Features, targets: np.ndarray, fold_ids: np.ndarray, lexicon_size: int
) -> tuple[CategoryClassifier, ...]:
    """Fit one classifier per column of `targets`, adding out-of-fold predictions of earlier columns as features."""
    classifiers = []
    for target in targets.T:
        is_labelled = ~np.isnan(target)
        classifiers.append(
            _fit_category_classifier(features, target, is_labelled, lexicon_size)
        )
        if len(classifiers) < targets.shape[1]:
            oof_predictions = np.zeros(len(target))
            for is_holdout in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
                classifier = _fit_category_classifier(
                    features, target, is_labelled & ~is_holdout, lexicon_size
                )
                oof_predictions[is_holdout] = classifier.predict(features)[is_holdout]
            features = features.with_column(oof_predictions)
    return tuple(classifiers)


def _fit_category_classifier(
    features: Features, target: np.ndarray, train_mask: np.ndarray, lexicon_size: int
) -> CategoryClassifier:
    """Fit regularized logistic regression. Word weights are non-negative, so benign words cannot offset toxic ones."""
    classifier = CategoryClassifier(
        np.zeros(1), np.zeros(features.dense.shape[1]), np.zeros(lexicon_size)
    )
    if not target[train_mask].any():
        return classifier._replace(bias=np.full(1, -np.inf))
    optimizer = Adam(classifier, _RATE, _STEPS)
    target = np.nan_to_num(target)
    for _ in range(_STEPS):
        error = (classifier.predict(features) - target) * train_mask
        dense_grad = np.einsum("i,ij", error, features.dense) + classifier.dense
        lexical_grad = (
            np.bincount(features.columns, error[features.rows], lexicon_size)
            + _L1
            + _L2 * classifier.lexical
        )
        optimizer.step([error.sum(), dense_grad, lexical_grad])
        classifier.lexical.clip(0, out=classifier.lexical)
    return classifier


def _select_features(
    described: DataFrame, n_categories: int, max_features: int
) -> np.ndarray:
    """Select the features most predictive of any category, ranked by likelihood-ratio (G-test) statistic."""
    count_exprs = [
        agg_fn(col("labels")[i]).alias(f"{name}_{i}")
        for i in range(n_categories)
        for name, agg_fn in (("n", count), ("hits", F.sum))
    ]
    totals = described.agg(*count_exprs).first()
    scores = [lit(0.0)]
    for i in range(n_categories):
        prior = ((totals[f"hits_{i}"] or 0) + 0.5) / (totals[f"n_{i}"] + 1)
        n, n_pos = col(f"n_{i}"), col(f"hits_{i}")
        log_likelihood_ratio = n_pos * log(n_pos / n / prior) + (
            n - n_pos
        ) * zeroifnull(log((n - n_pos) / n / (1 - prior)))
        scores.append(
            when(
                n_pos * (1 - prior) > _LEAST_ODDS_RATIO * prior * (n - n_pos),
                2 * log_likelihood_ratio,
            )
        )
    counts_df = (
        described.select("labels", explode("words").alias("word"))
        .groupBy("word")
        .agg(*count_exprs)
    )
    scored_df = counts_df.select("word", greatest(*scores).alias("evidence")).filter(
        col("evidence") >= _LEAST_EVIDENCE
    )
    return (
        scored_df.orderBy(desc("evidence"), "word")
        .limit(max_features)
        .toArrow()["word"]
        .to_numpy()
    )


def _predict_probabilities(docs: DataFrame, chain: ClassifierChain) -> Column:
    @arrow_udf("array<double>")
    def run_chain(texts: pa.Array) -> pa.Array:
        probabilities = np.concatenate(
            [
                [],
                *(
                    chain.predict(texts[chunk]).ravel()
                    for chunk in slice_by_bytes(texts)
                ),
            ]
        )
        return to_list_array(
            probabilities, np.arange(len(texts) + 1) * len(chain.links)
        )

    limit_arrow_batch_size(docs.sparkSession)
    return run_chain(sanitize_text())


def _extract_word_features(words: WordBatch) -> np.ndarray:
    """Return a matrix of hashes with one row for whole words and one row per stem length."""
    return np.array(
        [
            words.hashes(),
            *(words.hashes(size) + np.uint64(size) for size in _STEM_BYTES),
        ]
    ).view(np.int64)


def _extract_style_features(texts: pa.Array, words: WordBatch) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_pylist()
    complement_ratios = [
        [
            (len(text.translate(None, byte_class)) + 1) / (len(text) + 1)
            for byte_class in _STYLE_BYTE_CLASSES
        ]
        for text in encoded
    ]
    return np.column_stack(
        [np.log1p(words.counts) - 5, 10 * (1 - np.array(complement_ratios))]
    )


def _lookup_feature_indices(
    lexicon: np.ndarray, hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (document index, lexicon index) pairs as two arrays."""
    feature_indices = (
        pc.index_in(pa.array(hashes), pa.array(lexicon, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    pairs = np.unique(
        doc_indices[feature_indices >= 0].astype(np.int64) << 32
        | feature_indices[feature_indices >= 0]
    )
    return pairs >> 32, pairs & 0xFFFFFFFF


def _extract_features(sample: pa.RecordBatch) -> Columns:
    """Extract each text's features and `family`: its minimum shingle hash, which near-duplicates usually share."""
    words = WordBatch(sample["text"], PUNCTUATION, lower=True)
    features = _extract_word_features(words)
    min_hashes = []
    distinct_hashes = []
    shingles = window_hashes(features[0].view(np.uint64), _FAMILY_SHINGLE_WORDS)
    for start, end in pairwise(words.bounds.tolist()):
        hashes = np.sort(features[:, start:end], axis=None)
        doc_shingles = shingles[start:end][: 1 - _FAMILY_SHINGLE_WORDS]
        distinct_hashes.append(hashes[find_run_offsets(hashes)[:-1]])
        min_hashes.append(
            int(doc_shingles.min()) if len(doc_shingles) else xxh3_64_intdigest(hashes)
        )
    return {
        "family": np.array(min_hashes, np.uint64).view(np.int64),
        "labels": sample["labels"],
        "style": to_list_array(
            _extract_style_features(sample["text"], words).ravel(),
            np.arange(len(sample) + 1) * _NUM_STYLE_FEATURES,
        ),
        "words": to_list_array(
            np.concatenate(distinct_hashes),
            sizes_to_offsets(list(map(len, distinct_hashes))),
        ),
    }


def _restrict_to_lexicon(described: pa.RecordBatch, lexicon: np.ndarray) -> Columns:
    words = described["words"]
    doc_indices, feature_indices = _lookup_feature_indices(
        lexicon, words.flatten().to_numpy(), words.value_parent_indices().to_numpy()
    )
    indexed_words = to_list_array(
        feature_indices, np.searchsorted(doc_indices, np.arange(len(described) + 1))
    )
    return {name: described[name] for name in described.schema.names} | {
        "words": indexed_words
    }
