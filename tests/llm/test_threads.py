"""Test thread reconstruction from quoted text. All messages are synthetic."""

import random
import textwrap

from shelfcast.llm import threads
from tests.llm.corpora import add_conflicting_columns
from tests.support import assert_same_rows


def link_messages(spark, rows):
    messages_df = spark.createDataFrame(
        rows, "message_id long, sent_at long, role string, text string"
    )
    return threads.link_replies(add_conflicting_columns(messages_df))


def test_reconstructs_threads_from_quotes(spark):
    rows = [
        (1, 10, "ann", "Is the shop open\non Sundays?\n\nThanks"),
        (
            2,
            20,
            "bo",
            "On Monday, Ann wrote:\r\n\r\n> is the shop\r\n> open on  Sundays?\r\n\r\nOnly in summer.\r\n",
        ),
        (
            2,
            20,
            "bo",
            "On Monday, Ann wrote:\r\n\r\n> is the shop\r\n> open on  Sundays?\r\n\r\nOnly in summer.\r\n",
        ),
        (
            3,
            40,
            "ann",
            "Pity.\n> Ann wrote:\n> > Is the shop open on Sundays?\n>\n> Only in summer.\n\nI wrote:\nno",
        ),
        (
            4,
            50,
            "cy",
            ">> Is the shop open on Sundays?\n> A message that was lost.\nWhich shop?",
        ),
        (5, 30, "di", "Thanks\n\nA new topic."),
        (6, 60, "bo", "> Thanks\n>\n> A new topic.\nWelcome."),
        (7, 5, "ed", "> Only in summer.\nQuoted before it was written."),
        (8, None, None, None),
        (None, 70, "ed", "> Welcome."),
    ]
    assert_same_rows(
        link_messages(spark, rows),
        [
            (1, 0, 0, 1, None, None, "ann", "Is the shop open\non Sundays?\n\nThanks"),
            (1, 1, 1, 2, 1, 1, "bo", "Only in summer."),
            (1, 2, 1, 4, 1, 2, "cy", "Which shop?"),
            (1, 3, 2, 3, 2, 1, "ann", "Pity.\n\nI wrote:\nno"),
            (5, 0, 0, 5, None, None, "di", "Thanks\n\nA new topic."),
            (5, 1, 1, 6, 5, 1, "bo", "Welcome."),
            (5, 2, 2, None, 6, 1, "ed", ""),
            (7, 0, 0, 7, None, None, "ed", "Quoted before it was written."),
            (8, 0, 0, 8, None, None, None, ""),
        ],
    )


def test_partial_quotes_match_parent_unless_too_short(spark):
    question = "The blue mugs sold out on Monday morning. Shall we\norder another crate from the north depot\nnow? Bye."
    rows = [
        (1, 1, "ann", question),
        (
            2,
            2,
            "bo",
            "> Shall we order another crate\n> from the north depot now?\nYes.",
        ),
        (3, 3, "cy", "> order another crate from the north depot\nTwo crates."),
        (4, 4, "di", "> Something else altogether. Bye.\nWho said so?"),
    ]
    assert_same_rows(
        link_messages(spark, rows).select("message_id", "parent_id"),
        [(1, None), (2, 1), (3, 1), (4, None)],
    )


def test_empty_input_produces_no_chat_records(spark):
    assert threads.build_chat_records(link_messages(spark, [])).isEmpty()
