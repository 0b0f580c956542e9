"""Repair of conversations against a plain search over all edits. All turns are made up."""

import hashlib
import itertools
import re

import pytest

from stockwise.llm import conversations as repair

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(marks):
    """Cost, audit and role initials of every way to edit the turns, with up to two inserts in
    each gap."""
    gaps = [("", "", 0), *[("I" * n, "".join(new), 2 * n) for n in (1, 2)
                           for new in itertools.product("ua", repeat=n)]]
    choices = []
    for mark in marks:
        extra = int(mark.isupper())
        kept = [] if mark == "-" else [("K", mark.lower(), extra), ("R", "u", 2 + extra),
                                       ("R", "a", 2 + extra)]
        choices += [gaps, [("D", "", 3), *kept]]
    for way in itertools.product(*choices, gaps):
        audit, roles, costs = zip(*way, strict=True)
        yield sum(costs), "".join(audit), "".join(roles)


@pytest.mark.parametrize("marks", ["", "u", "ua", "x", "A", "-", "su", "sa", "us", "uu", "aU", "xx",
                                   "sx", "Ss", "-a", "uxa", "auu", "SuA", "aa-", "xUs"])
def test_cheapest_edits_are_those_of_a_full_search(marks):
    best = min((cost, audit) for cost, audit, roles in all_edits(marks) if SOUND.fullmatch(roles))
    assert repair.joined([repair.ways(marks)]) == best


def test_stretches_combine_to_the_result_of_the_whole():
    marks = "suaAxu--aauUsuxaaauS" * 3
    whole = repair.joined([repair.ways(marks)])
    for cut in (1, 7, 30, 59):
        assert repair.joined([repair.ways(marks[:cut]), repair.ways(marks[cut:])]) == whole


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def report(spark):
    def of(rows, ids=None):
        turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
        more = spark.createDataFrame([(i,) for i in ids], "conv_id long") if ids else None
        return {r.conv_id: tuple(r)[1:] for r in repair.conversation_report(turns, more).collect()}
    return of


def test_faults_repair_and_digest(report):
    found = report([
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "Well"),
        (3, 5, "assistant", "Yes."),
        (4, None, None, None), (4, 2, "other", "What?"),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Hi."), (None, 3, "assistant", " ok.\n")])
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.\nassistant:Hello!"))
    assert found[2] == (2, 0, 1, 1, 1, 4, "KDK", digest("user:Hi.\nassistant:Well"))
    assert found[3] == (0, 0, 0, 0, 0, 2, "IK", digest("user:\nassistant:Yes."))
    assert found[4] == (0, 1, 0, 0, 1, 6, "DD", digest(""))
    assert found[None] == (0, 0, 0, 0, 0, 0, "KKK",
                           digest("system:Be kind.\nuser:Hi.\nassistant: ok.\n"))


def test_conversations_without_turns_get_zeros(report):
    nothing = (0, 0, 0, 0, 0, 0, "", digest(""))
    assert report([], [7]) == {7: nothing}
    assert report([(1, 0, "user", "")], [1, 2])[2] == nothing
    assert report([]) == {}


def test_a_conversation_over_many_stretches(spark, monkeypatch):
    monkeypatch.setattr(repair, "STRETCH_BITS", 2)
    turns = spark.createDataFrame(
        [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(50) if i != 21],
        "conv_id long, turn long, role string, text string")
    row = repair.conversation_report(turns).first()
    # Two user turns meet: an assistant's turn between them is missing.
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 2)
    assert row.audit == "K" * 21 + "I" + "K" * 28
