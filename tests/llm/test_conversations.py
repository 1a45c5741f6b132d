import hashlib
import heapq
import itertools
import re

import numpy as np
import pytest

from strata.llm.conversations import cheapest_edits, repair_report, repaired_conversations

# All messages here are made up for the test.
SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def searched(messages):
    """Lowest cost and first edits in ASCII order, from a best-first search over whole edit strings."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        options = [("I", 5, "u", at), ("I", 5, "a", at)]
        if at < len(messages):
            initial, fault = messages[at]
            extra = 5 if fault == "truncated" else 0
            options.append(("D", 2, "", at + 1))
            if fault not in ("blank", "duplicate"):
                options += [("K", extra, initial, at + 1), ("R", 1 + extra, "u", at + 1), ("R", 1 + extra, "a", at + 1)]
        for edit, price, role, after in options:
            if (edit in "D" or role) and re.fullmatch("(s?(ua)*u?)?", roles + role):
                heapq.heappush(heap, (cost + price, edits + edit, after, roles + role))


def test_edits_equal_a_full_search():
    kinds = list(itertools.product("sua ", ["", "truncated"])) + [("u", "blank"), ("a", "duplicate")]
    draw = np.random.default_rng(3)
    cases = [[], *([k] for k in kinds)] + [[kinds[i] for i in draw.integers(0, len(kinds), size)]
                                           for size in (2, 3, 4, 5, 6) for _ in range(60)]
    for messages in cases:
        cost, edits = cheapest_edits(messages)
        assert (cost, "".join(e for e, _ in edits)) == searched(messages)


def test_long_conversations_take_linear_work():
    cost, edits = cheapest_edits([("u", ""), ("a", "truncated")] * 50_000)
    assert len(edits) == 100_000 and cost == 125_000


def test_report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, None, "user", "What now?"), (2, 3, "user", "What now?"), (2, 7, "assistant", None),
        (3, 5, None, "Well\n"), (None, 1, "user", "  "), (None, 1, "user", "  "),
    ]
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    whole = hashlib.sha256(b"system:Be kind.\nuser:Hi?\nassistant:Hello.").hexdigest()
    nothing = hashlib.sha256().hexdigest()
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", whole)
    assert tuple(found[2])[1:] == (3, 1, 1, 0, 1, 6, "DDD", nothing)
    assert tuple(found[3])[1:] == (0, 0, 0, 1, 0, 2, "D", nothing)
    assert tuple(found[None])[1:] == (0, 2, 0, 0, 1, 4, "DD", nothing)


def test_repaired_messages_and_odd_tables(spark):
    rows = [(1, 2, "user", "Bye."), (1, 1, "user", "Hi."), (1, 0, "assistant", "Yes."), (1, 3, "assistant", "Bye!")]
    df = spark.createDataFrame(rows, SCHEMA)
    done = [tuple(r) for r in repaired_conversations(df.selectExpr("*", "1 as place", "2 as fault")).collect()]
    assert done == [(1, 1, "R", "user", "Yes."), (1, 2, "R", "assistant", "Hi."), (1, 3, "K", "user", "Bye."),
                    (1, 4, "K", "assistant", "Bye!")]
    assert repair_report(df.limit(0)).count() == repaired_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 3])
def test_small_batches_change_nothing(spark, size):
    rows = [(c, t, "user" if t % 2 else "assistant", f"Word {t % 3}.") for c in range(4) for t in range(7)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = sorted(repair_report(df).collect())
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    try:
        assert sorted(repair_report(df).collect()) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
