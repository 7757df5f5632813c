"""Filter documents by ID without shuffling the corpus, using a Bloom filter to limit the join to candidate rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tillroll.llm.batches import sanitize_text
from tillroll.llm.bloom import might_contain_doc_id
from tillroll.sources.scratch import materialize_and_clean_shuffles


def select_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids` (assumed distinct), plus any other columns of `ids`."""
    ids = materialize_and_clean_shuffles(ids)
    return docs.filter(might_contain_doc_id(ids)).join(ids, "doc_id")


def exclude_documents(
    docs: DataFrame, exclusions: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join `docs` against `exclusions` on `doc_id`, and on `text_hash` if `exclusions` has that column.

    All columns are preserved regardless of name, and rows with a null ID are kept. If `once` is set, rows are
    also deduplicated by ID and text.
    """
    join_keys = [name for name in ("doc_id", "text_hash") if name in exclusions.columns]
    exclusions = materialize_and_clean_shuffles(exclusions.select(*join_keys))
    candidate_ids_df = exclusions.select("doc_id")
    if once:
        candidate_ids_df = candidate_ids_df.union(
            materialize_and_clean_shuffles(
                docs.groupBy("doc_id").count().filter(col("count") > 1).drop("count")
            )
        )
    is_candidate = col("doc_id").isNotNull() & might_contain_doc_id(candidate_ids_df)

    keyed_df = docs.filter(is_candidate).select(
        col("doc_id").cast("long"), xxhash64(sanitize_text()), struct("*")
    )
    retained_df = keyed_df.toDF("doc_id", "text_hash", "row").join(
        exclusions, join_keys, "left_anti"
    )
    if once:
        row_num = row_number().over(
            Window.partitionBy("doc_id", "text_hash").orderBy("doc_id")
        )
        retained_df = retained_df.withColumn("copy", row_num).filter(col("copy") == 1)
    return docs.filter(~is_candidate).union(retained_df.select("row.*"))
