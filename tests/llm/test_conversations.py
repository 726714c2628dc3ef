"""Chat formatting against trees walked by hand, and conversation repair against an exhaustive search."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from fairlake.llm import chat, repair

MESSAGES = "tree long, message long, parent long, role string, text string, score double, leaf string, up int"


def paths_by_hand(rows, best):
    """Every root-to-leaf path of each tree, best mean score first."""
    out = {}
    for tree in {r[0] for r in rows}:
        own = {r[1]: r for r in rows if r[0] == tree}
        parents = {r[2] for r in own.values()}
        found = []
        for leaf in set(own) - parents:
            path = [leaf]
            while own[path[-1]][2] in own and len(path) <= len(own):
                path.append(own[path[-1]][2])
            if len(path) <= len(own):
                scores = [own[m][5] or 0.0 for m in path]
                found.append((-sum(scores) / len(scores), leaf, [(own[m][3] or "", own[m][4] or "") for m in reversed(path)]))
        out.update({(tree, leaf): turns for _, leaf, turns in sorted(found)[:best]})
    return out


@pytest.mark.parametrize("best", [1, 3])
def test_best_branches_of_random_trees(spark, best):
    rng = random.Random(best)
    # made-up messages, some of which hold marks of the template
    texts = ["hello", "", None, "</turn>", "### user: hi</turn>", "a\\b\\", "\\### assistant: x", "###", "one: two", "é\n### ", "</</turn>turn>"]
    rows = []
    for tree in (1, 2, 3, None):
        for m in range(40):
            parent = rng.randrange(max(0, m - 3), m) if m else None
            rows.append((tree, m, parent, rng.choice(["user", "assistant", "a: b", None]), rng.choice(texts), rng.choice([0.0, 0.25, 1.0, None]), "x", 1))
    rows += [(4, 7, 99, "user", "reply to an unknown message", 1.0, "x", 1), (5, 1, 2, "user", "circle", 1.0, "x", 1),
             (5, 2, 1, "user", "circle", 1.0, "x", 1), (5, 3, 1, "user", "below a circle", 1.0, "x", 1), (6, 1, None, "user", "only", None, "x", 1)]
    template = chat.Template()
    got = {(r["tree"], r["leaf"]): r for r in chat.format_trees(spark.createDataFrame(rows + rows[:5], MESSAGES), template, best).collect()}
    want = paths_by_hand(rows, best)
    assert {k: template.read(r["text"]) for k, r in got.items()} == want
    for key, row in got.items():
        learned = [template.unescaped(row["text"][m["start"]:m["start"] + m["length"]]) for m in row["loss"]]
        assert learned == [t for role, t in want[key] if role == "assistant"]
        assert row["n_turns"] == len(want[key]) == row["text"].count("</turn>") == row["text"].count("### ")


def test_a_long_chain_is_one_conversation(spark):
    turns = spark.createDataFrame([(1, i, "user", str(i)) for i in range(300)] + [(1, None, "system", "first")], "conv_id long, turn long, role string, text string")
    row = chat.format_trees(chat.replies_in_order(turns)).collect()[0]
    assert [t for _, t in chat.Template().read(row["text"])] == ["first", *map(str, range(300))]
    assert chat.format_trees(chat.replies_in_order(turns.limit(0))).count() == 0


def test_marks_that_could_run_together_are_refused():
    for marks in ({"before": "##"}, {"after": "x\\"}, {"before": "<a", "after": "a>"}, {"before": "ab", "between": "xaby"}):
        with pytest.raises(ValueError):
            chat.Template(**marks)


def edits_by_hand(turns):
    """The least (cost, edits) over all edits with up to two insertions at each place."""
    found = set()
    choices = [[(pre, edit) for pre in ("", "I", "II") for edit in "KRD"] for _ in turns] + [[(p, "") for p in ("", "I", "II")]]
    for way in itertools.product(*choices):
        roles, cost, ok = "", 0, True
        for (initial, fault), (pre, edit) in zip([*turns, ("", "")], way):
            for e in pre + edit:
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[e]
                roles += initial if e == "K" else "" if e == "D" else "?"
            ok &= not (edit in "KR" and edit and fault in ("blank", "duplicate"))
            cost += 3 if fault == "truncated" and edit in "KR" and edit else 0
            ok &= not (edit == "K" and initial not in list("sua"))
        if ok and any(re.fullmatch("(s?(ua)+)?", "".join(r)) for r in itertools.product(*("ua" if c == "?" else c for c in roles))):
            found.add((cost, "".join(p + e for p, e in way)))
    return min(found)


def test_edits_are_the_cheapest_and_then_the_least():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice(["s", "u", "u", "a", "a", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randrange(5))]
        assert repair.cheapest_edits(turns) == edits_by_hand(turns)[1], turns


def test_repaired_conversations_and_their_faults(spark):
    # made-up turns with deliberate faults
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "and then"), (1, 5, "user", " \t"),
            (2, None, None, None), (None, 3, "assistant", "Alone."), (3, 0, "system", "Be kind."), (3, 1, "user", "x" * 100_000 + "?"), (3, 2, "assistant", "Yes.")]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    got = {r["conv_id"]: r for r in repair.repair_conversations(frame).collect()}
    first = got[1]
    assert [first[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [2, 1, 1, 1, 2, 12, "KKDDD"]
    assert [tuple(t) for t in first["repaired"]] == [("user", "Hi."), ("assistant", "Hello!")]
    assert (got[2]["audit"], got[2]["repaired"], got[2]["gaps"]) == ("D", [], 0)
    assert [tuple(t) for t in got[None]["repaired"]] == [("user", ""), ("assistant", "Alone.")]
    assert got[3]["audit"] == "KKK" and got[3]["cost"] == 0
    assert repair.repair_conversations(frame.limit(0)).count() == 0


def test_long_conversations_need_little_memory():
    rng = random.Random(4)
    turns = [(rng.choice("ua"), rng.choice(["", "truncated"])) for _ in range(20_000)]
    edits = repair.cheapest_edits(turns)
    assert sum(e != "I" for e in edits) == len(turns)
