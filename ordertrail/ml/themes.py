"""Extract themes from negative reviews and measure their association with late delivery.

No dictionary or stop word list is needed, so any language with word separators is supported.
Keywords are selected by lift over the other reviews and used to cluster the complaints. Similar
clusters are then merged, so the number of themes depends on the data. The vocabulary stays in a
DataFrame and is vectorized with feature hashing, so its size is not limited.
"""

from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    try_divide,
)

from ordertrail.functions.delivery import is_late, outcome_conditions
from ordertrail.operators.joins import skew_join
from ordertrail.operators.ranking import number_rows
from ordertrail.session import materialize

_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*+"
_NUM_TOP_TERMS = 8
_MERGE_COSINE_THRESHOLD = 0.2
_NUM_FEATURES = 1 << 15


def complaint_themes(
    reviews: DataFrame, stages: DataFrame, max_themes: int = 12
) -> DataFrame:
    """Return top terms and delivery outcomes per theme for commented reviews scored 1 or 2.

    Complaints with no keywords get a null theme. `late_pct` and `not_delivered_pct` cover only
    complaints with a matching order. `late_lift` is the theme's late rate divided by the late rate
    of all complaints.
    """
    text = lower(concat_ws(" ", "review_comment_title", "review_comment_message"))
    comments = materialize(
        reviews.filter(col("review_score").between(1, 5))
        .withColumn(
            "words", array_distinct(regexp_extract_all(text, lit(_WORD_PATTERN), 0))
        )
        .filter(text.rlike(_WORD_PATTERN))
        .select("review_id", "order_id", "review_score", "words")
        .distinct()
        .withColumn("complaint", col("review_score") <= 2)
        .withColumn("comment", monotonically_increasing_id())
    )
    complaints = comments.filter("complaint")
    themes = _assign_themes(complaints, find_complaint_keywords(comments), max_themes)
    complaints_with_theme = complaints.join(
        themes.select("comment", "theme"), "comment", "left"
    )

    global_window = Window.partitionBy()
    overall_late_rate = try_divide(
        F.sum("late_count").over(global_window), F.sum("known").over(global_window)
    )
    metrics = (
        complaints_with_theme.join(stages, "order_id", "left")
        .groupBy("theme")
        .agg(
            count("*").alias("complaint_count"),
            avg("review_score").alias("avg_review_score"),
            count("delivery_status").alias("known"),
            count_if(is_late()).alias("late_count"),
            avg(is_late().cast("int")).alias("late_pct"),
            avg(outcome_conditions()["not_delivered"].cast("int")).alias(
                "not_delivered_pct"
            ),
        )
        .withColumn("late_lift", try_divide("late_pct", overall_late_rate))
        .drop("known")
    )
    metrics_with_terms = metrics.join(_top_terms(themes), "theme", "left")
    return metrics_with_terms.select(
        "theme", "top_terms", *metrics.drop("theme").columns
    )


def find_complaint_keywords(
    comments: DataFrame, min_lift: float = 2.0, min_complaints: int = 3
) -> DataFrame:
    """Return each `word` at least `min_lift` times as likely in complaints as in other comments."""
    is_complaint = col("complaint")
    counts = count_if(is_complaint).alias("complaints"), count_if(~is_complaint).alias(
        "others"
    )
    totals = comments.agg(*counts).first()
    complaint_freq = col("complaints") / max(totals.complaints, 1)
    other_freq = col("others") / max(totals.others, 1)
    return (
        comments.select(is_complaint, explode("words").alias("word"))
        .groupBy("word")
        .agg(*counts)
        .filter(
            (col("complaints") >= min_complaints)
            & (complaint_freq >= min_lift * other_freq)
        )
        .select("word")
    )


def _assign_themes(
    complaints: DataFrame, vocabulary: DataFrame, max_themes: int
) -> DataFrame:
    """Return the keywords (`words`) and `theme` of each `comment` with at least one keyword."""
    tokens = complaints.select("comment", explode("words").alias("word"))
    keywords = skew_join(tokens, vocabulary, "word", "left_semi")
    comment_keywords = keywords.groupBy("comment").agg(
        collect_list("word").alias("words")
    )
    hasher = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="words", outputCol="features"
    )
    vectors = materialize(hasher.transform(comment_keywords))
    if vectors.isEmpty():
        return vectors.select("comment", "words", lit(None).cast("int").alias("theme"))
    model = KMeans(k=max_themes, distanceMeasure="cosine", seed=0).fit(vectors)

    centroids = np.array(model.clusterCenters())
    merged = _merge_similar_clusters(
        centroids * np.array(model.summary.clusterSizes)[: len(centroids), None]
    )
    cluster_to_theme = {
        cluster: theme for theme, clusters in enumerate(merged) for cluster in clusters
    }
    theme = lit([cluster_to_theme[cluster] for cluster in range(len(centroids))])[
        col("prediction")
    ]
    return model.transform(vectors).select("comment", "words", theme.alias("theme"))


def _top_terms(themes: DataFrame) -> DataFrame:
    tokens = themes.select("theme", explode("words").alias("word"))
    counts = tokens.groupBy("theme", "word").count()
    top_terms = number_rows(counts, ["theme"], [desc("count"), "word"], _NUM_TOP_TERMS)
    sorted_terms = sort_array(collect_list(struct("row_rank", "word")))["word"]
    return top_terms.groupBy("theme").agg(
        array_join(sorted_terms, " ").alias("top_terms")
    )


def _merge_similar_clusters(weights: np.ndarray) -> list[list[int]]:
    """Merge clusters (rows of word weights) by cosine similarity; return groups largest first."""

    def cosine_similarity(pair: tuple[list[int], list[int]]) -> float:
        left, right = (weights[group].sum(axis=0) for group in pair)
        norm_product = np.linalg.norm(left) * np.linalg.norm(right)
        return left @ right / norm_product if norm_product else 1.0

    groups = [[cluster] for cluster in range(len(weights))]
    while len(groups) > 1:
        closest = max(combinations(groups, 2), key=cosine_similarity)
        if cosine_similarity(closest) < _MERGE_COSINE_THRESHOLD:
            break
        groups = [group for group in groups if group not in closest] + [
            closest[0] + closest[1]
        ]
    return sorted(groups, key=lambda group: -weights[group].sum())
