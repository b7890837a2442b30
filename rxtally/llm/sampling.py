"""Size-limited stratified sampling for training the small classifiers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, struct, xxhash64

from rxtally.operators.frames import union_all


def collect_training_sample(
    texts: DataFrame, strata: Sequence[DataFrame], max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` rows and `max_bytes` of text per stratum.

    `texts` has two columns: a key and a text. Each stratum has the same key column plus any label
    columns, all of which are included in the result. Keys are sampled by hash before any text is
    read. Empty texts and texts larger than a quarter of `max_bytes` are dropped. Rows are
    deduplicated by key within each stratum.
    """
    key_col, text_col = texts.columns
    key_hash = xxhash64(key_col)
    text_bytes = octet_length(text_col)
    sampled_strata = (
        stratum.orderBy(key_hash).limit(max_rows).withColumn("stratum", lit(stratum_id))
        for stratum_id, stratum in enumerate(strata)
    )
    sampled_texts = texts.join(broadcast(union_all(*sampled_strata)), key_col).filter(
        text_bytes.between(1, max_bytes // 4)
    )
    deduplicated = (
        sampled_texts.groupBy("stratum", key_col)
        .agg(F.min(struct("*")).alias("row"))
        .select("row.*")
    )
    cumulative_bytes = F.sum(text_bytes).over(
        Window.partitionBy("stratum").orderBy(key_hash, key_col)
    )
    sample = deduplicated.withColumns(
        {"so_far": cumulative_bytes, "rank": key_hash}
    ).filter(col("so_far") <= max_bytes)
    sorted_sample = sample.toArrow().sort_by(
        [("rank", "ascending"), ("stratum", "ascending")]
    )
    return sorted_sample.drop_columns(["stratum", "so_far", "rank"])
