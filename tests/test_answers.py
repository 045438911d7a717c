"""Draft answers against SQL on stored tables, and on questions made up for the test."""

from __future__ import annotations

import pytest
from compare import canon_rows, duck_views
from conftest import data_dir
from helpers import frame, ts

from estatelens.operators.answers import SUGGEST_ANSWERS_SQL, suggest_answers
from estatelens.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drafts_match_sql(spark, folder):
    expected = duck_views(data_dir(folder)).execute(SUGGEST_ANSWERS_SQL).fetchall()
    assert canon_rows(jobs.suggest_answers(spark, data_dir(folder)).collect()) == canon_rows(expected)


def test_same_listing_comes_first(spark):
    def question(i, text, listing_id=None, answer=None, at=None):
        return {"question_id": i, "question": text, "listing_id": listing_id, "answer": answer,
                "status": "ANSWERED" if answer is not None else "OPEN", "answered_at": at and ts(at)}

    rows = frame(spark, "questions", [
        question(1, "Is it sunny?", 5, "Yes", 1), question(2, "is it  SUNNY", 6, "No", 9), question(3, "Is it sunny", 6, "Maybe"),
        question(4, "Is it sunny!!", 5), question(5, "isitsunny", 7), question(6, "?!"), question(7, "?", None, "Hm", 3),
        question(8, "Pets?", None, "Fine", 2), question(9, "pets", None)])
    got = {r.question_id: tuple(r)[1:] for r in suggest_answers(rows).collect()}
    assert got == {4: (1, "Yes", True), 5: (2, "No", False), 6: (None, None, None), 9: (8, "Fine", True)}
