"""All conversations here are made up for the tests."""

from finishline.llm.chat_format import END, conversations, format_preferences

TURNS = "array<struct<role:string,text:string>>"


def plain(chosen, rejected):
    chosen, rejected, n = chosen or [], rejected or [], 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    render = lambda t: [(f"<|{t[0] or 'unknown'}|>\n", False), ((t[1] or "") + END, t[0] == "assistant")]
    rest = lambda turns: [s for t in turns[n:] for s in render(t)]
    return "".join(s for t in chosen[:n] for s, _ in render(t)), rest(chosen), rest(rejected), n


def test_pairs_equal_plain_python(spark):
    system, ask, good, bad = ("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello!"), ("assistant", "What?")
    pairs = [([system, ask, good], [system, ask, bad]), ([ask, good], [ask, good]), ([ask, good], [ask]), ([ask], [ask, bad, ask]),
             ([good], [bad]), (None, [ask]), ([], None), ([("user", None), good], [("user", None), bad]), ([(None, "x")], [(None, "y")]),
             ([ask, good] * 2000 + [good], [ask, good] * 2000 + [bad]), ([ask, good, ask, good], [ask, bad, ask, good])]
    df = spark.createDataFrame([(i, c, r, "old") for i, (c, r) in enumerate(pairs)], f"id int, chosen {TURNS}, rejected {TURNS}, prompt string")
    found = {r.id: (r.prompt, [tuple(s) for s in r.chosen], [tuple(s) for s in r.rejected], r.shared_turns) for r in format_preferences(df).collect()}
    assert found == {i: plain(*p) for i, p in enumerate(pairs)}
    assert format_preferences(df.limit(0)).count() == 0


def test_conversations_are_in_order_of_turns(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None)]
    found = conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}
