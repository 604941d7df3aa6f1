import heapq

from hypothesis import given, settings
from hypothesis import strategies as st

from ludoframe.llm.conversation_repair import cheapest_edits, repair_conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def searched(symbols):
    """The cheapest edits of one conversation by a search over positions and last roles."""
    queue, done = [(0, "", 0, "")], {}
    while queue:
        cost, audit, at, last = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done[at, last] = cost, audit
        answer = "a" if last == "u" else "u"
        ways = [(2, "I", at, answer)]
        if at < len(symbols):
            role, broken = symbols[at].lower(), int(symbols[at].isupper())
            ways.append((3, "D", at + 1, last))
            if role != "-":
                ways.append((2 + broken, "R", at + 1, answer))
                if (last, role) in NEXT:
                    ways.append((broken, "K", at + 1, NEXT[last, role]))
        for price, edit, to, role in ways:
            heapq.heappush(queue, (cost + price, audit + edit, to, role))
    return min(done[len(symbols), last] for last in ("", "a") if (len(symbols), last) in done)


@given(st.lists(st.text("suaoSUAO-", max_size=12), max_size=8), st.text("uaUA-", min_size=60, max_size=150))
@settings(max_examples=150, deadline=None)
def test_shared_tables_give_the_cheapest_edits(conversations, long):
    found = cheapest_edits([*conversations, long])
    for symbols in (*conversations, long):
        assert found[symbols] == searched(symbols)


def test_very_long_conversation():
    assert cheapest_edits(["ua" * 100_000 + "u"])["ua" * 100_000 + "u"] == (2, "K" * 200_001 + "I")


# Conversations made up for the test; their faults are meant.
TURNS = [
    (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi!"),
    (2, 1, "user", "Where is it?"), (2, 1, "user", "Where is it?"), (2, 4, "assistant", "Over there"), (2, 5, "user", " \t"),
    (3, None, None, None), (3, None, "tool", "42."),
    (None, 7, "assistant", "Well."),
]
TURNS = [(*t, 0) for t in TURNS]


def test_faults_edits_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, turns int").repartition(4)
    ids = spark.createDataFrame([(1,), (4,)], "conv_id long")
    found = {r["conv_id"]: (tuple(r)[1:8], [tuple(t) for t in r["repaired"]]) for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: ((0, 0, 0, 0, 0, 0, "KKK"), [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]),
        2: ((2, 1, 1, 1, 1, 7, "KDKD"), [("user", "Where is it?"), ("assistant", "Over there")]),
        3: ((0, 1, 0, 0, 1, 6, "DD"), []),
        4: ((0, 0, 0, 0, 0, 0, ""), []),
        None: ((0, 0, 0, 0, 0, 2, "IK"), [("user", ""), ("assistant", "Well.")]),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
