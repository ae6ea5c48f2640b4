"""Find the nearest neighbors of every word in a vector table by cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from modelyard.functions.vectors import is_nonzero_vector
from modelyard.models.neighbor_index import approximate_neighbors


def find_similar_words(
    vectors_df: DataFrame,
    dimensions: int,
    k: int = 10,
    recall: float = 0.95,
    n_sample_words: int = 1024,
) -> DataFrame:
    """Return up to ``k`` rows of ``word, neighbor_rank, neighbor, cosine`` per word with a valid, nonzero vector.

    Similarities are exact, with ties broken by neighbor name. ``recall`` is measured on ``n_sample_words`` random words.
    """
    valid_df = vectors_df.filter(is_nonzero_vector(col("vector"), dimensions)).select(
        "word", "vector"
    )
    # Every word matches itself, and that self-match does not count as a neighbor.
    adjusted_recall = (recall * k + 1) / (k + 1)
    neighbors_df, _ = approximate_neighbors(
        valid_df,
        valid_df,
        "word",
        k + 1,
        recall=adjusted_recall,
        n_trials=n_sample_words,
    )
    top_neighbors = F.slice(
        F.filter("neighbors", lambda neighbor: neighbor["word"] != col("word")), 1, k
    )
    ranked_df = neighbors_df.select(
        "word", posexplode(top_neighbors).alias("place", "entry")
    )
    columns = col("place") + 1, col("entry.word"), 1 - col("entry.distance")
    return ranked_df.select("word", *columns).toDF(
        "word", "neighbor_rank", "neighbor", "cosine"
    )
