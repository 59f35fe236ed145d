"""Suggest codes for free-text answers, using manually coded rows as training data.

The model is a table rather than an in-memory object, so neither the texts nor the vocabulary need
to fit on one machine. A text seen in training gets its most frequent code. An unseen text gets the
code of its most predictive word, as in a decision list (Yarowsky, 1994), falling back to the most
frequent code overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import identifier, literal, typed
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.concurrency import run_concurrently

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Pseudocount added to each word's total so that rare words cannot get high confidence.
_SMOOTHING = 2


def suggest_codes(
    df: DataFrame, text_col: str, label_expr: str, output_col: str
) -> DataFrame:
    """Add a suggested code for each row's text, null only if there are no training rows.

    ``label_expr`` is a SQL expression for a row's code, null for rows excluded from training.
    """
    counts_df = checkpoint(
        df.selectExpr(f"{identifier(text_col)} AS text", f"{label_expr} AS code")
        .groupBy("text", "code")
        .agg(F.expr("count(*) AS n"))
    )
    training_df = counts_df.filter("code IS NOT NULL")
    words_expr = f"explode(array_distinct(regexp_extract_all(text, {literal(_WORD)}, 0))) AS word"
    word_groups = training_df.selectExpr(words_expr, "code", "n").groupBy(
        "word", "code"
    )
    word_codes_df = (
        _most_frequent_code(word_groups.agg(F.expr("sum(n) AS n")), "word")
        .selectExpr(
            "word", "code AS clue", f"votes / (total + {_SMOOTHING}) AS confidence"
        )
        .filter("confidence > 0.5")
    )
    word_lookup, fallback = run_concurrently(
        df.sparkSession,
        lambda: Lookup(word_codes_df, ["word"]),
        _most_frequent_code(
            training_df.groupBy("code").agg(F.expr("sum(n) AS n"))
        ).first,
    )
    text_codes_df = _most_frequent_code(counts_df, "text").select("text", "code")
    predictions_df = (
        word_lookup.attach(
            text_codes_df.filter("code IS NULL").selectExpr("text", words_expr)
        )
        .filter("clue IS NOT NULL")
        .groupBy("text")
        .agg(F.expr("min_by(clue, struct(-confidence, clue)) AS clue"))
    )
    suggestions_df = text_codes_df.join(predictions_df, "text", "left").selectExpr(
        "text",
        f"coalesce(code, clue, {typed(fallback.code, 'string')}) AS {identifier(output_col)}",
    )
    return Lookup(suggestions_df, ["text"]).attach(df, on=[text_col])


def _most_frequent_code(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's most frequent non-null code, highest count and total count.

    Ties are broken by the lowest code.
    """
    return counts_df.groupBy(*group_cols).agg(
        F.expr(
            "min_by(code, struct(-n, code)) FILTER (WHERE code IS NOT NULL) AS code"
        ),
        F.expr("max(n) AS votes"),
        F.expr("sum(n) AS total"),
    )
