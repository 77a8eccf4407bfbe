"""Evaluate topic scores against the ground-truth ``labelled_topic``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textinfer.functions.sql import parse_exprs, literal
from textinfer.functions.topics import TWEET_CLASSES, ClassList, quantize_score
from textinfer.models.topic_model import TopicModel
from textinfer.operators.normalization import normalize_tweets


def confusion_matrix(
    labelled_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Count tweets by labelled and predicted topic. Diagonal shares are recall and precision."""
    topics = literal(classes.topics)
    zero_counts_df = labelled_df.sparkSession.sql(
        f"SELECT explode({topics})"
    ).selectExpr("*", f"explode({topics})", "0L")
    prediction_expr = f"{classes.top_topic()} AS predicted_topic"
    return (
        labelled_df.selectExpr("labelled_topic", prediction_expr, "1L AS n")
        .union(zero_counts_df)
        .groupBy("labelled_topic", "predicted_topic")
        .agg(F.expr("sum(n) AS tweets"))
        .selectExpr(
            "*",
            *(
                f"try_divide(tweets, sum(tweets) OVER (PARTITION BY {axis}_topic)) "
                f"AS share_of_{axis}"
                for axis in ("labelled", "predicted")
            ),
        )
    )


def _score_histogram(labelled_df: DataFrame, classes: ClassList) -> DataFrame:
    """Count positives and negatives per topic and score, quantized to six decimals.

    The result has at most a million rows per topic regardless of input size, so it is safe to
    run window functions over it.
    """
    return (
        labelled_df.selectExpr("labelled_topic", classes.score_rows())
        .groupBy("topic", F.expr(f"{quantize_score('score')} AS score"))
        .agg(
            *parse_exprs(
                "count_if(labelled_topic = topic) AS positives",
                "count_if(labelled_topic != topic) AS negatives",
            )
        )
    )


def compute_roc_auc(
    labelled_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Compute each topic's exact ROC AUC from ranks, avoiding a pairwise join."""
    zero_counts_df = labelled_df.sparkSession.sql(
        f"SELECT explode({literal(classes.topics)}), 0D, 0, 0"
    )
    negatives_below = "sum(negatives) OVER (PARTITION BY topic ORDER BY score) - 0.5 * negatives AS beaten"
    pair_count = "double(sum(positives)) * sum(negatives)"
    return (
        _score_histogram(labelled_df, classes)
        .union(zero_counts_df)
        .selectExpr("*", negatives_below)
        .groupBy("topic")
        .agg(
            *parse_exprs(
                "sum(positives) AS positives",
                "sum(negatives) AS negatives",
                f"try_divide(sum(positives * beaten), {pair_count}) AS auc",
            )
        )
    )


def find_best_thresholds(
    labelled_df: DataFrame, classes: ClassList = TWEET_CLASSES
) -> DataFrame:
    """Find the score threshold that maximizes F1 per labelled topic; ties go to the highest."""
    score_desc_window = "(PARTITION BY topic ORDER BY score DESC)"
    candidate_expr = (
        "struct(2 * hits / (flagged + positives) AS f1, score, flagged, hits)"
    )
    return (
        _score_histogram(labelled_df, classes)
        .selectExpr(
            "topic",
            "score",
            f"sum(positives + negatives) OVER {score_desc_window} AS flagged",
            f"sum(positives) OVER {score_desc_window} AS hits",
            "sum(positives) OVER (PARTITION BY topic) AS positives",
        )
        .filter("positives > 0")
        .groupBy("topic", "positives")
        .agg(F.expr(f"max({candidate_expr}) AS best"))
        .selectExpr(
            "topic",
            "best.score AS threshold",
            "positives",
            "best.flagged",
            "best.hits",
            "best.f1",
        )
    )


def predict_with_both_models(
    tweets_df: DataFrame, production_model: TopicModel, staging_model: TopicModel
) -> DataFrame:
    """Add ``production_topic`` and ``staging_topic`` predictions, and drop ``text``."""
    normalize_per_model = production_model.emoji_names != staging_model.emoji_names
    if not normalize_per_model:
        tweets_df = normalize_tweets(
            tweets_df, "text", production_model.emoji_names, output="text"
        )
    predictions = {
        "production_topic": production_model.top_topic("text", normalize_per_model),
        "staging_topic": staging_model.top_topic("text", normalize_per_model),
    }
    return tweets_df.withColumns(predictions).drop("text")


def compute_model_agreement(predictions_df: DataFrame) -> DataFrame:
    """Cross-tabulate two models' predictions, counting correct ones among labelled tweets."""
    return predictions_df.groupBy("production_topic", "staging_topic").agg(
        *parse_exprs(
            "count(*) AS tweets",
            "count(labelled_topic) AS labelled",
            "count_if(labelled_topic = production_topic) AS production_right",
            "count_if(labelled_topic = staging_topic) AS staging_right",
        )
    )
