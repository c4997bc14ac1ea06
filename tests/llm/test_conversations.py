"""Repairs against all edits that lead to a sound conversation, tried one by one. All turns are made up."""

import hashlib
import itertools
import random
import re

import pytest

from skyweave.llm import conversations

SOUND = re.compile(r"(s?(ua)+)?")


def plain_edits(turns):
    """Every sequence of edits up to a number of insertions; the cheapest one, and the first of these."""
    best = None
    for mask in map("".join, itertools.product("KRD", repeat=len(turns))):
        if any(fault in "bd" and edit != "D" for edit, (_, fault) in zip(mask, turns, strict=True)):
            continue
        cost = sum({"K": 0, "R": 2, "D": 3}[e] + (f == "t" and e != "D") for e, (_, f) in zip(mask, turns, strict=True))
        kept = [(e, initial if e == "K" else "ua") for e, (initial, _) in zip(mask, turns, strict=True) if e != "D"]
        for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(mask) + 1), n) for n in range(len(kept) + 2)):
            if best and cost + 2 * len(places) > best[0]:
                break
            edits, options = "", []
            for k in range(len(mask) + 1):
                edits += "I" * places.count(k) + mask[k:k + 1]
                options += ["ua"] * places.count(k)
                if mask[k:k + 1] == "K":
                    options.append(turns[k][0])
                elif mask[k:k + 1] == "R":
                    options.append("ua")
            if any(SOUND.fullmatch("".join(initials)) for initials in itertools.product(*options)):
                best = min(best or (99, ""), (cost + 2 * len(places), edits))
    return best


def test_cheapest_edits():
    draw = random.Random(5)
    for size in [0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 4, 4, 4, 4, 4, 4] * 6:
        turns = tuple(draw.choice("suua?") + draw.choice("---tbd") for _ in range(size))
        assert conversations.cheapest_edits(turns, "", ("", "a")) == plain_edits(turns), turns


@pytest.mark.parametrize("piece", [1, 3])
def test_long_conversations_are_searched_in_pieces(monkeypatch, piece):
    draw = random.Random(8)
    monkeypatch.setattr(conversations, "PIECE", piece)
    for _ in range(60):
        turns = tuple(draw.choice("suuaa?") + draw.choice("---tbd") for _ in range(draw.randint(1, 12)))
        whole = conversations._Conversation(1)
        for number, (initial, fault) in enumerate(turns):
            whole.add(number, initial, fault)
        assert whole.row()[-2:] == conversations.cheapest_edits(turns, "", ("", "a"))


def test_repaired_turns(spark, tmp_root):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 5, "user", "So?"), (1, 6, "user", "Well, yes"),
            (2, None, "user", "Who?"), (2, 1, "assistant", None), (2, 1, None, "Me."), (2, 1, None, "Me."), (3, 4, "user", " \t"), (None, 1, "assistant", "Yes.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(turns, ids, f"{tmp_root}/audits").collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 0, 1, 1, 3, "KKKKR", digest("system:Be brief.", "user:Hi!", "assistant:Hello.", "user:So?", "assistant:Well, yes")),
        2: (0, 1, 1, 0, 3, 8, "KRDD", digest("user:Who?", "assistant:Me.")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")), 4: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Yes."))}
    repaired = conversations.repair_conversations(turns, spark.read.parquet(f"{tmp_root}/audits")).where("conv_id = 1").sort("position").collect()
    assert [(r.position, r.edit, r.role) for r in repaired] == [
        (1, "K", "system"), (2, "K", "user"), (3, "K", "assistant"), (4, "K", "user"), (5, "R", "assistant")]
    assert conversations.repair_report(turns.where("false"), ids, f"{tmp_root}/none").where("cost = 0 and audit = ''").count() == 5
