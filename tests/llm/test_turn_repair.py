"""Conversation repair against a search through all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from tessera.llm import turn_repair
from tessera.llm.frames import SCHEMAS

SOUND = re.compile(r"(s?(ua)+)?")


def search(codes: str) -> tuple[int, str]:
    """The cheapest edits, found by trying every edit of every turn and up to two insertions before each."""
    found = []

    def extend(at: int, roles: str, cost: int, edits: str) -> None:
        if at == len(codes):
            ends = ["", "u", "a", "ua"]
            found.extend((cost + 5 * len(e), edits + "I" * len(e)) for e in ends if SOUND.fullmatch(roles + e))
            return
        code = codes[at]
        for added in ("", "u", "a", "ua", "au"):
            start = (roles + added, cost + 5 * len(added), edits + "I" * len(added))
            extend(at + 1, start[0], start[1] + 2, start[2] + "D")
            if code != "-":
                extra = 5 * code.isupper()
                if code.lower() != "x":
                    extend(at + 1, start[0] + code.lower(), start[1] + extra, start[2] + "K")
                for role in "ua":
                    extend(at + 1, start[0] + role, start[1] + extra + 1, start[2] + "R")

    extend(0, "", 0, "")
    return min(found)


def test_edits_are_the_cheapest_of_all():
    patterns = ["".join(p) for n in range(3) for p in product("suaxSUAX-", repeat=n)]
    dice = random.Random(5)
    patterns += ["".join(dice.choices("suaUA-", k=4)) for _ in range(60)]
    for codes in patterns:
        assert turn_repair.cheapest_edits(codes) == search(codes), codes


def test_blocks_give_the_edits_of_the_whole(monkeypatch):
    dice = random.Random(6)
    patterns = ["".join(dice.choices("suaxSUA-", weights=[1, 9, 9, 1, 1, 2, 2, 2], k=dice.randrange(9, 60))) for _ in range(150)]
    patterns += ["u" * 41, "-" * 40, "s" * 40, "ua" * 20 + "U"]
    whole = [turn_repair.cheapest_edits(codes) for codes in patterns]
    monkeypatch.setattr(turn_repair, "BLOCK", 4)
    assert [turn_repair.cheapest_edits(codes) for codes in patterns] == whole


def test_long_conversations_take_time_in_proportion():
    cost, edits = turn_repair.cheapest_edits("uaauUaa-" * 20000)
    assert len(edits.replace("I", "")) == 160000 and cost > 0


def test_repairs_and_reports(spark):
    turns = [
        (1, 1, "user", "Hi there."),
        (1, 2, "user", "Hi there."),
        (1, 5, "assistant", "Hello! \n"),
        (1, None, "system", "Be kind."),
        (2, 1, None, None),
        (3, 7, "assistant", "Right?"),
        (3, 8, "assistant", "cut o"),
        (4, 3, "user", "é" * 300000 + "."),
        (4, 4, "tool", "Done.\u2028"),
    ]
    table = spark.createDataFrame(turns, SCHEMAS["conversations"])
    table = table.selectExpr("*", "'x' AS position", "1 AS fault", "2 AS step")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:-1] for r in turn_repair.report_repairs(table, ids).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 2, "KKDK"),
        2: (0, 1, 0, 0, 0, 2, "D"),
        3: (0, 0, 0, 1, 1, 4, "DD"),
        4: (0, 0, 0, 1, 1, 4, "DD"),
        5: (0, 0, 0, 0, 0, 0, ""),
    }
    digests = {r["conv_id"]: r["repaired_sha256"] for r in turn_repair.report_repairs(table, ids).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hi there.\nassistant:Hello! \n").hexdigest()
    assert digests[2] == digests[5] == hashlib.sha256(b"").hexdigest()
    edits = turn_repair.repair_turns(table).where("conv_id = 1").orderBy("step").collect()
    assert [(r["edit"], r["turn"], r["repaired_role"], r["fault"]) for r in edits] == [
        ("K", None, "system", None),
        ("K", 1, "user", None),
        ("D", 2, None, "duplicate"),
        ("K", 5, "assistant", None),
    ]
    assert turn_repair.report_repairs(table.limit(0), ids.limit(0)).count() == 0


def test_inserted_and_changed_turns_alternate(spark):
    turns = [(1, i, role, f"{i}.") for i, role in enumerate(["user", "user", "assistant", "assistant", "user", "tool"])]
    edits = turn_repair.repair_turns(spark.createDataFrame(turns, SCHEMAS["conversations"])).orderBy("step").collect()
    roles = [r["repaired_role"] for r in edits if r["edit"] != "D"]
    assert roles == ["user", "assistant"] * (len(roles) // 2) and roles
