"""Draft answers for open questions, taken from answers to the same question."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Everything but letters and decimal digits.
_FILLER = r"[^\p{L}\p{Nd}]"


def suggest_answers(questions: DataFrame) -> DataFrame:
    """One row per open question with the answer last given to the same wording, if there is one.

    White space, punctuation and the case of A-Z don't count. An answer about the same listing comes first;
    questions about no listing count as being about the same one. The best answer is found per wording
    before questions are joined, so a question asked very often makes no pairs.
    """
    worded = questions.withColumn("_wording", F.translate(
        F.regexp_replace("question", _FILLER, ""), ascii_uppercase, ascii_lowercase))
    answered = worded.where("status = 'ANSWERED' and answer is not null and _wording <> ''")
    # Nulls are the smallest, so an answer without a time comes last.
    latest = F.max(F.struct("answered_at", "question_id", "answer"))
    anywhere = answered.groupBy("_wording").agg(latest.alias("_any"))
    here = answered.groupBy("_wording", F.col("listing_id").alias("_about")).agg(latest.alias("_same")) \
        .withColumnRenamed("_wording", "_same_wording")
    same = (F.col("_wording") == F.col("_same_wording")) & F.col("listing_id").eqNullSafe(F.col("_about"))
    found = worded.where("status = 'OPEN'").join(here, same, "left").join(anywhere, "_wording", "left")
    best = F.coalesce("_same", "_any")
    return found.select(
        "question_id", best["question_id"].alias("source_id"), best["answer"].alias("answer"),
        F.when(best.isNotNull(), F.col("_same").isNotNull()).alias("same_listing"))


SUGGEST_ANSWERS_SQL = rf"""
WITH q AS (SELECT *, translate(regexp_replace(question, '{_FILLER}', '', 'g'), '{ascii_uppercase}', '{ascii_lowercase}') AS wording
           FROM questions),
r AS (SELECT o.question_id, s.question_id AS source_id, s.answer,
             CASE WHEN s.question_id IS NOT NULL THEN o.listing_id IS NOT DISTINCT FROM s.listing_id END AS same_listing,
             row_number() OVER (PARTITION BY o.question_id ORDER BY o.listing_id IS NOT DISTINCT FROM s.listing_id DESC,
                                s.answered_at DESC NULLS LAST, s.question_id DESC) AS n
      FROM q o LEFT JOIN q s ON s.wording = o.wording AND o.wording <> '' AND s.status = 'ANSWERED' AND s.answer IS NOT NULL
      WHERE o.status = 'OPEN')
SELECT question_id, source_id, answer, same_listing FROM r WHERE n = 1
"""
