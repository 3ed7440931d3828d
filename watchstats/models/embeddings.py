"""Title embeddings learned from co-occurrence within sessions.

The title-by-context count matrix is factorized with implicit ALS. This is used instead of word2vec, whose Spark
implementation keeps the vectors for the whole catalogue on one machine.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.graph.edges import join_node_attributes
from watchstats.models.title_graph import count_co_occurrences
from watchstats.operators.sessions import sessionize
from watchstats.scratch import materialize, materialize_with_aggregates

_ID_BUCKETS = 4096
_COUNTS_PER_BLOCK = 2_000_000


def train_title_embeddings(
    plays: DataFrame,
    size: int = 32,
    window_size: int = 2,
    max_iter: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Return each title's `plays` count and an L2-normalized `embedding`, so dot products are cosine similarities.

    A play's context is the `window_size` plays on either side of it. Titles with no context get the zero vector.
    """
    valid_plays = plays.filter(F.col("content_id").isNotNull())
    titles = materialize(
        _assign_als_ids(
            valid_plays.groupBy("content_id").agg(F.count("*").alias("plays"))
        )
    )
    counts = materialize(
        count_co_occurrences(
            sessionize(valid_plays, "content_id"), window_size, F.col("session_start")
        )
    )
    counts = join_node_attributes(counts, titles.select("content_id", "id"))
    # Add self-loops; otherwise two titles that only co-occur with each other would appear unrelated.
    self_loops = counts.groupBy("src_id").agg(
        F.col("src_id").alias("dst_id"), F.max("weight").alias("weight")
    )
    matrix, stats = materialize_with_aggregates(
        counts.select(*self_loops.columns)
        .union(self_loops)
        .withColumn("weight", F.log1p("weight")),
        cells=F.count("*"),
    )

    zero_vector = F.array_repeat(F.lit(0.0).cast("float"), size)
    if not stats.cells:
        return titles.select("content_id", "plays", zero_vector.alias("embedding"))
    als = ALS(
        userCol="src_id",
        itemCol="dst_id",
        ratingCol="weight",
        implicitPrefs=True,
        alpha=10.0,
        regParam=0.1,
    )
    als.setParams(rank=size, maxIter=max_iter, seed=seed).setNumBlocks(
        4 + stats.cells // _COUNTS_PER_BLOCK
    )
    l2_norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("features", lambda x: (x / F.col("length")).cast("float"))
    vectors = (
        als.fit(matrix)
        .itemFactors.withColumn("length", l2_norm)
        .filter(F.col("length") > 0)
    )
    return titles.join(vectors, "id", "left").select(
        "content_id", "plays", F.coalesce(unit_vector, zero_vector).alias("embedding")
    )


def _assign_als_ids(titles: DataFrame) -> DataFrame:
    """Add the unique 32-bit `id` that ALS requires. Titles are numbered per hash bucket to avoid a global window."""
    bucket = F.pmod(F.hash("content_id"), _ID_BUCKETS)
    row_number = F.row_number().over(Window.partitionBy(bucket).orderBy("content_id"))
    return titles.withColumn("id", row_number * _ID_BUCKETS + bucket)
