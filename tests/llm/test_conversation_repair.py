import heapq
import random

from meterflow.llm.conversation_repair import repair_conversations

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen
                     else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(rows):
    """Search over all edits in order of cost, then of their initials."""
    fault, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        roles = [r for r in FULL if r in FOLLOW[last]]
        for r in roles:
            heapq.heappush(queue, (cost + 3, audit + "I", i, r, (*out, (FULL[r], ""))))
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
            if fault[i] in (None, "truncated"):
                extra, (_, role, text) = 3 * (fault[i] is not None), rows[i]
                if role[:1] and role[:1] in FOLLOW[last]:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))
                for r in roles:
                    heapq.heappush(queue, (cost + extra + 3, audit + "R", i + 1, r, (*out, (FULL[r], text))))


def check(spark, conversations):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    report, turns = repair_conversations(df)
    report = {r["conversation"]: r for r in report.collect()}
    repaired = {}
    for r in turns.orderBy("step").collect():
        repaired.setdefault(r["conversation"], []).append((r["role"], r["text"]))
    assert report.keys() == conversations.keys()
    for c, turns in conversations.items():
        ordered = sorted([(t, r or "", x or "") for t, r, x in turns], key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        cost, audit, out = cheapest(ordered)
        assert (report[c]["cost"], report[c]["audit"], repaired.get(c, [])) == (cost, audit, out)
        numbers = {t for t, _, _ in turns if t is not None}
        assert report[c]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        found = faults(ordered)
        assert [report[c][f] for f in ("blank", "duplicate", "truncated")] == [
            found.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(ordered, ordered[1:])]
        assert report[c]["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_random_conversations_equal_an_exhaustive_search(spark):
    # Made-up turns with every kind of fault.
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "so", " \n", "", None, "Why? \t", "é…"]
    check(spark, {c: [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9))]
                  for c in range(400)})


def test_long_common_and_null_conversations(spark):
    # Made-up turns: a long conversation, one that many share, and rows without a conversation.
    long = [(i, "user" if i % 3 else "assistant", f"{i}.") for i in range(1200)]
    common = {c: [(0, "user", "Hello"), (1, "assistant", "Hi.")] for c in range(10, 200)}
    check(spark, {1: long, None: [(0, "system", "Be brief."), (1, "assistant", "Ok.")], **common})


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.collect() == [] and turns.collect() == []
