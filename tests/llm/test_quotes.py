"""Test quote-based reply linking on small archives. All messages are synthetic."""

import random
import textwrap

from starforge.llm.quotes import format_dialogues, link_replies
from tests.llm.support import make_dataframe, random_sentences
from tests.support.compare import assert_rows_equal, rows_of

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
QUESTION = "How long should green tea steep?"
ANSWER = "Two minutes are quite enough."


def quote_lines(text: str) -> str:
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_links_branching_thread_with_nested_quotes(spark):
    rows = [
        (1, 0, "ann", f"Hello all. {QUESTION}"),
        (1, 1, "cy", "Unrelated: 2 > 1, as someone wrote:"),
        (
            1,
            2,
            "bo",
            f"Today, Ann wrote:\r\n> HOW long should\r\n> green tea steep\r\n{ANSWER}",
        ),
        (1, 3, "di", f"Use cooler water.\n\nAnn wrote:\n\n>{QUESTION}"),
        (1, 4, "ann", f"> Ann wrote:\n> > {QUESTION}\n> {ANSWER}\n\nThanks!"),
        (1, 5, "ed", f">> {ANSWER}\n> This message is not in the archive.\nAgreed."),
        (2, 9, "flo", f"> {QUESTION}\nAnother topic."),
    ]
    linked = link_replies(make_dataframe(spark, rows, MESSAGE_SCHEMA))
    columns = ["turn", "reply_to", "quote_level", "dialogue.turn", "position", "text"]
    assert rows_of(linked, *columns) == [
        (0, None, None, 0, 0, rows[0][3]),
        (1, None, None, 1, 0, rows[1][3]),
        (2, 0, 1, 0, 1, ANSWER),
        (3, 0, 1, 3, 0, "Use cooler water."),
        (4, 2, 1, 0, 2, "Thanks!"),
        (5, 2, 2, 5, 0, "Agreed."),
        (9, None, None, 9, 0, "Another topic."),
    ]
    first_dialogue = format_dialogues(linked, part_messages=2).filter("first_turn = 0")
    assert rows_of(first_dialogue, "part", "transcript") == [
        (0, f"<|ann|>\n{rows[0][3]}<|end|>\n<|bo|>\n{ANSWER}<|end|>"),
        (1, "<|ann|>\nThanks!<|end|>"),
    ]


def test_recovers_random_reply_tree_from_quotes(spark):
    rng = random.Random(1)
    bodies = [random_sentences(rng, 3) for _ in range(150)]
    parents = [
        None,
        *(
            turn - 1 if rng.random() < 0.9 else rng.randrange(turn)
            for turn in range(1, 150)
        ),
    ]

    def render_message(turn: int, levels: int) -> str:
        text = bodies[turn] if levels == 3 else textwrap.fill(bodies[turn], 30 + levels)
        if parents[turn] is None or not levels:
            return text
        return f"{quote_lines(render_message(parents[turn], levels - 1))}\n\n{text}"

    positions = []
    for turn, parent in enumerate(parents):
        is_first_reply = parent is not None and parents.index(parent) == turn
        positions.append(
            (positions[parent][0], positions[parent][1] + 1)
            if is_first_reply
            else (turn, 0)
        )
    archive = [(7, turn, "user", render_message(turn, 3)) for turn in range(150)]
    linked = link_replies(make_dataframe(spark, archive, MESSAGE_SCHEMA))
    assert_rows_equal(
        linked.select("turn", "text", "reply_to", "dialogue.turn", "position").toDF(
            *"abcde"
        ),
        [(turn, bodies[turn], parents[turn], *positions[turn]) for turn in range(150)],
    )


def test_finds_parent_with_only_short_sentences(spark):
    texts = [
        QUESTION,
        f"> {QUESTION}\nNo idea. Ask Bo.",
        f"> > {QUESTION}\n> no idea.\n> Ask\n> Bo.\nOK",
        "> OK\n👍",
        "> 👍\nWarm it. Fill it. Wait. Pour. Sip.",
        "> Fill it. Wait. Pour.\nWhy?",
        "> OK\nGood.\n> Why?\nHabit.",
        "> Good.\nYes.\n> Habit.\nNo.",
        "> 👎\n>> Sip.\n>>>\nWho said so?",
    ]
    rows = [(1, turn, "ann", text) for turn, text in enumerate(texts)]
    linked = link_replies(
        make_dataframe(spark, [*rows, (2, 9, "bo", "> OK\nElsewhere.")], MESSAGE_SCHEMA)
    )
    parents = [None, 0, 1, 2, 3, 4, 5, 6, None, None]
    assert rows_of(linked, "turn", "reply_to") == list(enumerate(parents))


def test_full_quote_links_to_latest_preceding_match(spark):
    rng = random.Random(3)
    rows = []
    expected = []
    latest_turns = {}
    for turn in [None, *sorted(rng.sample(range(-3000, 3000), 80))]:
        quote, body = rng.choices(["Yes.", "No.", "+1", ANSWER], k=2)
        rows += [(None, turn, "ann", f"> {quote}\n{body}")] * 2
        expected.append(
            (turn, latest_turns.get(quote), 1 if quote in latest_turns else None)
        )
        latest_turns[body] = turn
    linked = link_replies(make_dataframe(spark, rows, MESSAGE_SCHEMA))
    assert_rows_equal(linked.select("turn", "reply_to", "quote_level"), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = random_sentences(random.Random(2), 4000)
    rows = [
        (None, None, None, QUESTION),
        *[(None, 1, "bo", f"> {QUESTION}")] * 2,
        (1, 0, "ann", None),
        (1, 0, "bo", f"> {ANSWER}\nA quote from the future."),
        (1, 1, "ann", f"{ANSWER}\n{long_text}"),
        (1, 2, "bo", f"{'>' * 50_000} deep\n{quote_lines(long_text)}\nToo long."),
    ]
    messages = make_dataframe(spark, rows, MESSAGE_SCHEMA)
    dialogues = format_dialogues(link_replies(messages))
    assert rows_of(dialogues, "conv_id", "messages.turn", "transcript") == [
        (None, [None, 1], f"<|unknown|>\n{QUESTION}<|end|>"),
        (1, [0], ""),
        (1, [0], "<|bo|>\nA quote from the future.<|end|>"),
        (1, [1, 2], f"<|ann|>\n{ANSWER}\n{long_text}<|end|>\n<|bo|>\nToo long.<|end|>"),
    ]
    assert rows_of(format_dialogues(link_replies(messages.limit(0)))) == []
