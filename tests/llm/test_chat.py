"""All chat turns here are made up for the tests."""

import math
from itertools import product

import pytest

from corespan.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def test_labelled_conversations_keep_their_roles(spark, small):
    given = {(r.conv_id, r.turn): r for r in spark.read.parquet(f"{small}/conversations.parquet").collect()}
    rows = queries.formatted_chats(spark, small).collect()
    assert {(r.conv_id, r.turn) for r in rows} == set(given)
    assert sum(given[r.conv_id, r.turn].role == r.role for r in rows) >= 0.99 * len(rows)
    assert all(r.rendered == f"<|{r.role}|>\n{r.text}\n<|end|>\n" for r in rows)


def test_roles_are_recovered(spark, small):
    chats = spark.read.parquet(f"{small}/conversations.parquet")
    hidden = chats.selectExpr("conv_id", "turn", "if(turn % 3 = 1, null, role) as role", "text")
    roles = {(r.conv_id, r.turn): r.role for r in chats.collect()}
    rows = chat.format_chats(hidden).collect()
    assert sum(roles[r.conv_id, r.turn] == r.role for r in rows) >= 0.97 * len(rows)


def test_written_markers_split_a_message(spark):
    text = "User: What is two and two?\nPlease answer.\nAssistant: Four.\nHuman: Thanks."
    rows = chat.format_chats(spark.createDataFrame([(1, 0, None, text, "x")], SCHEMA)).orderBy("part").collect()
    assert [(r.part, r.role, r.text) for r in rows] == [
        (0, "user", "What is two and two?\nPlease answer."), (1, "assistant", "Four."), (2, "user", "Thanks.")]


def test_labelled_messages_keep_role_and_text(spark):
    given = [("user", "Model: Toyota Corolla\nYear: 2011"), ("user", "System: Windows 11, the printer is offline"),
             ("tool", "User: 3 rows found"), ("Human", "Thanks.")]
    found = chat.format_chats(spark.createDataFrame([(1, i, role, text, "x") for i, (role, text) in enumerate(given)], SCHEMA))
    assert [(r.role, r.text) for r in found.orderBy("turn").collect()] == [*given[:3], ("user", "Thanks.")]


def test_short_conversations_take_the_best_of_all_role_sequences(spark):
    rows = [(1, 0, None, "Can you help me?\nIt is urgent.", "x"), (1, 1, None, "Sure, here is how:\n1. Wait", "x"),
            (1, 2, "user", "Thanks!", "x"), (1, 3, None, "You are welcome.", "x")]
    chances = chat.line_chances(spark.createDataFrame(rows, SCHEMA))
    lines, _ = chat._lines([(turn, role, text) for _, turn, role, text, _ in rows])
    evidence = chat._evidence(lines, chances)

    def score(roles):
        total = math.log(chat.START[roles[0]]) + evidence[0][1][roles[0]]
        for (starts, seen), before, role in zip(evidence[1:], roles, roles[1:]):
            total += seen[role] + (chat.MOVE_TURN if starts else chat.MOVE_LINE)[before][role]
        return total

    best = max(score(roles) for roles in product(chat.ROLES, repeat=len(lines)))
    assert score(chat.speakers(lines, chances)) == pytest.approx(best)


def test_long_conversations_and_odd_rows(spark):
    rows = [(1, i, ("user", "assistant")[i % 2] if i % 10 else None, f"line {i}", "x") for i in range(2000)]
    rows += [(None, None, None, None, "x"), (2, None, "robot", "", "x"), (2, 1, "user", "a", "x"), (2, 1, "user", "a", "x")]
    found = chat.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    long = {r.turn: r.role for r in found if r.conv_id == 1}
    assert long == {i: ("user", "assistant")[i % 2] for i in range(2000)}
    assert chat.format_chats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_segments_agree_with_the_whole_conversation(spark):
    marked = {3: "assistant", 1000: "user", 1700: "assistant"}
    rows = [(1, i, marked.get(i), "line", "x") for i in range(1800)] + [(2, 0, "user", "line", "x"), (2, 1, "assistant", "line", "x")]
    chats = spark.createDataFrame(rows, SCHEMA)
    found = {r.turn: r.role for r in chat.format_chats(chats).where("conv_id = 1").collect()}
    whole = chat.turns([(i, role, text) for conv, i, role, text, _ in rows if conv == 1], chat.line_chances(chats))
    changes = [sum(a[i] == a[i + 1] for i in range(1799)) for a in (found, {t[0]: t[2] for t in whole})]
    assert {i: found[i] for i in marked} == marked
    assert changes[0] == changes[1]


def test_roles_last_over_many_unmarked_turns(spark):
    rows = [(1, i, ("assistant", "user")[i % 2] if i < 5 else None, "line", "x") for i in range(1100)]
    found = {r.turn: r.role for r in chat.format_chats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: ("assistant", "user")[i % 2] for i in range(1100)}
