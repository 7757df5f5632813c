"""Group near-duplicate documents with MinHash and an LSH forest.

1. Link documents with identical shingle sets to one representative, and process only the representatives.
2. Generate candidate pairs with the forest and verify each document's best candidates on the full sets. This
   connects most of each group with about two comparisons per document.
3. Verify all remaining candidates that span different groups, since only those can change the result.
4. Recover the pairs skipped when the forest split an oversized region. An exact prefix filter over the `crowded`
   documents finds every remaining cross-group pair, so the region size limit never causes a missed link.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    stack,
    struct,
    when,
)

from tillroll.llm.batches import select_docs_with_id
from tillroll.llm.bloom import might_contain_doc_id
from tillroll.llm.lsh_forest import ForestConfig, find_candidate_pairs, prefilter_pairs
from tillroll.llm.selection import select_by_ids, exclude_documents
from tillroll.llm.shingles import (
    verify_pairs,
    meets_jaccard_threshold,
    min_symmetric_difference,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from tillroll.operators.components import connected_components
from tillroll.sources.scratch import materialize_and_clean_shuffles


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    A document's shingles are its distinct sequences of `shingle_words` words, split on ASCII whitespace with A-Z
    lowercased. A shorter text forms a single shingle. Documents are linked if the Jaccard similarity of their sets
    is at least `threshold`. There are no false positives; see `ForestConfig` for the false negative rate.

    Null texts and texts without words are never linked. Rows with the same id are treated as one document, with
    the links of all its texts and the largest shingle count. Rows with a null id are excluded.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold lies above 0 and up to 1, and a shingle needs at least one word."
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = select_docs_with_id(docs)
    sketches = materialize_and_clean_shuffles(
        compute_minhash_sketches(texts, shingle_words, forest.digits)
    )
    non_empty_sketches = sketches.filter(col("n_shingles") > 0)
    distinct_sketches = materialize_and_clean_shuffles(
        non_empty_sketches.groupBy("set_hash", "n_shingles", "signature").agg(
            F.min("doc_id").alias("doc_id")
        )
    )
    representatives = distinct_sketches.select(
        "set_hash", col("doc_id").alias("representative")
    )
    representative_links = non_empty_sketches.join(representatives, "set_hash").select(
        "doc_id", "representative"
    )

    raw_candidates = materialize_and_clean_shuffles(
        find_candidate_pairs(distinct_sketches, forest)
    )
    candidates = materialize_and_clean_shuffles(
        prefilter_pairs(raw_candidates, distinct_sketches, min_similarity, forest)
    )
    shingle_sets = materialize_and_clean_shuffles(
        compute_shingle_sets(
            select_by_ids(texts, _select_docs_to_verify(raw_candidates, candidates)),
            shingle_words,
        )
    )
    groups = connected_components(
        verify_pairs(
            _select_best_candidates(candidates), shingle_sets, min_similarity
        ).union(representative_links)
    )
    merged_groups = connected_components(
        _find_cross_group_links(candidates, shingle_sets, groups, min_similarity)
    )

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    doc_components = _with_group(
        _with_group(shingle_counts, groups, "doc_id", "group"),
        merged_groups,
        "group",
        "component_id",
    )
    is_canonical = col("doc_id") == col("component_id")
    return doc_components.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep rows with the smallest id in their `find_near_duplicates` group or a null id, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, threshold, shingle_words).filter(~col("kept"))
    )


def find_cross_group_pairs(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Use prefix filtering to return (`left`, `right`) candidates covering all similar pairs from different groups.

    Only shingles that occur in multiple groups are considered, ordered by ascending frequency. The overlap of two
    documents is bounded by either one's suffix length (`left_over`) from their first common shingle (Xiao et al.,
    2008). A document is therefore indexed only by its rarest shingles, or not at all if too few are shared, so
    common boilerplate generates no pairs. Documents just below the threshold for a dense cluster still join with
    it, but the parity filter immediately prunes nearly all of those pairs.
    """
    shingle_sets = materialize_and_clean_shuffles(shingle_sets)
    doc_shingles = shingle_sets.select(
        "doc_id",
        "group",
        F.size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    counts_by_shingle = (
        doc_shingles.groupBy("shingle", "group")
        .agg(count("*").alias("uses"))
        .groupBy("shingle")
    )
    shared_shingles = counts_by_shingle.agg(
        F.sum("uses").alias("uses"),
        max_by("group", "uses").alias("main_group"),
        count("*").alias("groups"),
    )
    shared_shingles = materialize_and_clean_shuffles(
        shared_shingles.filter(col("groups") > 1).drop("groups")
    )

    size = col("size")
    suffix_length = col("left_over")
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        desc("uses"), desc("shingle")
    )
    ranked = doc_shingles.join(shared_shingles, "shingle").withColumn(
        "left_over", row_number().over(frequency_window)
    )
    entry = struct("doc_id", "group", "size", "left_over", "parity")
    prefixes = ranked.filter(
        meets_jaccard_threshold(suffix_length, size, suffix_length, threshold)
    )
    prefixes = prefixes.join(
        shingle_sets.select("doc_id", F.size("shingles").alias("size"), "parity"),
        ["doc_id", "size"],
    )
    prefixes = materialize_and_clean_shuffles(
        prefixes.withColumn("in_main", col("group") == col("main_group"))
    )

    # The smaller set's suffix must be long enough to meet the threshold against a set of equal size.
    smaller_prefixes = prefixes.filter(
        meets_jaccard_threshold(suffix_length, size, size, threshold)
    ).select("shingle", "in_main", entry.alias("a"))
    # Add `in_main` to the join key so that members of a shingle's largest group are never joined with each other.
    partner_in_main = explode(
        when(col("in_main"), lit([False])).otherwise(lit([False, True]))
    )
    pairs = smaller_prefixes.join(
        prefixes.select("shingle", partner_in_main.alias("in_main"), entry.alias("b")),
        ["shingle", "in_main"],
    )
    sizes = col("a.size"), col("b.size")
    parity_bound = (
        sum(sizes) - min_symmetric_difference(col("a.parity"), col("b.parity"))
    ) / 2
    can_meet_threshold = meets_jaccard_threshold(
        least("a.left_over", "b.left_over", parity_bound), *sizes, threshold
    )
    pairs = pairs.filter(
        (col("a.group") != col("b.group"))
        & (col("a.size") <= col("b.size"))
        & can_meet_threshold
    )
    return pairs.select(
        least("a.doc_id", "b.doc_id").alias("left"),
        greatest("a.doc_id", "b.doc_id").alias("right"),
    )


def _select_docs_to_verify(
    raw_candidates: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the ids of documents whose full shingle sets are needed, with their `crowded` flag."""
    crowded_docs = raw_candidates.filter(col("right").isNull()).select(
        "left", lit(True)
    )
    paired_docs = candidates.select(explode(array("left", "right")), lit(False))
    return (
        crowded_docs.union(paired_docs)
        .toDF("doc_id", "crowded")
        .groupBy("doc_id")
        .agg(F.max("crowded").alias("crowded"))
    )


def _find_cross_group_links(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return pairs of `groups` linked by a verified match among the remaining candidates or `crowded` documents."""
    remaining_pairs = _with_pair_groups(candidates, groups).filter(
        col("left_group") != col("right_group")
    )
    recovered_pairs = find_cross_group_pairs(
        _with_group(shingle_sets.filter("crowded"), groups, "doc_id", "group"),
        threshold,
    )
    pairs = materialize_and_clean_shuffles(
        remaining_pairs.select("left", "right").union(recovered_pairs).distinct()
    )
    doc_id_filter = might_contain_doc_id(
        pairs.select(explode(array("left", "right")).alias("doc_id"))
    )
    return _with_pair_groups(
        verify_pairs(pairs, shingle_sets.filter(doc_id_filter), threshold), groups
    ).select("left_group", "right_group")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Pair each document with its highest-agreement candidate and, to keep graph paths short, its lowest-id one."""
    directed_edges = stack(lit(2), "left", "right", "right", "left").alias(
        "doc_id", "other"
    )
    best_match = F.max(struct("agreement", "other"))["other"]
    selected = (
        candidates.select(directed_edges, "agreement")
        .groupBy("doc_id")
        .agg(array(best_match, F.min("other")).alias("others"))
    )
    pairs = selected.select("doc_id", explode("others").alias("other"))
    return pairs.select(
        least(*pairs.columns).alias("left"), greatest(*pairs.columns).alias("right")
    ).distinct()


def _with_group(
    df: DataFrame, groups: DataFrame, join_key: str, group_col: str
) -> DataFrame:
    return df.join(groups.toDF(join_key, group_col), join_key, "left").withColumn(
        group_col, coalesce(group_col, join_key)
    )


def _with_pair_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    return _with_group(
        _with_group(pairs, groups, "left", "left_group"), groups, "right", "right_group"
    )
