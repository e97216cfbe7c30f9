"""Signed sentiment from a binary classifier's label and confidence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE_LABEL = "LABEL_1"


def signed_columns(labels: Column, scores: Column,
                   positive_label: str = POSITIVE_LABEL) -> dict[str, Column]:
    """``scores_adj``, ``scores_final`` and ``labels_final`` for a binary model.

    The confidence of the top label (0.5 to 1) is rescaled to 0 to 1, then
    signed: positive for ``positive_label``, negative for any other label.
    NULL label or score gives NULL in all three.
    """
    known = labels.isNotNull() & scores.isNotNull()
    adj = (scores - F.lit(0.5)) * F.lit(2.0)
    positive = labels == F.lit(positive_label)
    # Adding 0.0 turns a negative zero into 0.0.
    final = F.when(positive, adj).otherwise(-adj) + F.lit(0.0)
    return {
        "scores_adj": F.when(known, adj),
        "scores_final": F.when(known, final),
        "labels_final": F.when(known, F.when(positive, F.lit("Positive")).otherwise(F.lit("Negative"))),
    }


def with_signed_sentiment(df: DataFrame, label_col: str = "labels", score_col: str = "scores",
                          positive_label: str = POSITIVE_LABEL) -> DataFrame:
    cols = signed_columns(F.col(label_col), F.col(score_col), positive_label)
    return df.withColumns(cols)
