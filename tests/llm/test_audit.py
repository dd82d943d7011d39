"""Filter audit against a direct run of every order on invented texts."""

from __future__ import annotations

from itertools import permutations

from pitpanel.llm import audit


def test_every_order_equals_a_direct_run(spark):
    long, many = " ".join(f"w{k}" for k in range(60)), "again " * 80
    texts = [long, long, long, long + " $", "SHOUT " * 9, many, many + "#", None, "", " \n", "one two", "É é " * 30, long.upper() + "|", long + " x", long]
    rows = [(k if k < 14 else None, t, "ab"[k % 2] if k % 5 else None, "clash") for k, t in enumerate(texts)] + [(2, long, "a", "clash"), (0, long, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part string").repartition(3)
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, None), (2, 1, 0), (5, 0, 1), (None, 1, 1), (14, 1, 1)]
    good, toxic = {0, 1, 2}, {1, 5}

    def fails(i, text):
        words = (text or "").split()
        checks = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in text or "") > 5 * len(text or ""),
                  "D": any(c in "#$%&*|" for c in text or ""), "E": i is not None and any(j is not None and j < i and (u or "") == (text or "") for j, u, *_ in rows)}
        return {f for f, failed in checks.items() if failed}

    want = set()
    for part in ("", "a", "b"):
        own, shapley, found = [(i, fails(i, t)) for i, t, p, _ in rows if (p or "") == part], dict.fromkeys("ABCDE", 0), []
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                shapley[f] += len(gone)
                found.append((part, "".join(order), step, len(left), len(gone), sum(f in s for _, s in own) - len(gone), sum(s == {f} for _, s in own), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone), f))
        want |= {(*r[:-1], shapley[r[-1]]) for r in found}
    got = audit.filter_interactions(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == 1800 and {tuple(r) for r in got} == want
    assert audit.filter_interactions(docs.where("false"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_fields_hold_large_counts():
    n = 2**40 + 7
    total = sum(n * audit.wide_removals(mask) for mask in range(32))
    assert all(sum(steps) == 31 * n for steps in audit.fields(total))
