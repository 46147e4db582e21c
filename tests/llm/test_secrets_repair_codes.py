"""Secret search, conversation repair and vector codes against plain versions."""

import random
import re
from itertools import product

import numpy as np
import pytest

from storelens.llm.codes import Neighbours, encoded_vectors
from storelens.llm.repair import cheapest_edits, repaired_conversations
from storelens.llm.secrets import best_tags, find_secrets, fit_tagger, learning_sample

rng = np.random.default_rng(3)
PLAIN = ["w%s" % c for c in "abcdefghijklmnopqrst"] + ["over", "the", "1999", "12.5", "Mr.", "x=y", "(so)"]


def prose(n):
    return " ".join(rng.choice(PLAIN, n))


def hexadecimal(n):
    return "".join(rng.choice(list("0123456789abcdef"), n))


def test_best_tags_equal_all_sequences():
    for _ in range(200):
        n = rng.integers(1, 7)
        scores, steps, text = rng.normal(0, 2, (n, 3)), rng.normal(0, 1, (3, 3)), np.sort(rng.integers(0, 2, n))
        found = best_tags(scores, text, steps)
        for one in set(text):
            at = np.flatnonzero(text == one)
            score = lambda tags: sum(scores[i, y] for i, y in zip(at, tags)) + sum(steps[a, b] for a, b in zip((0, *tags), (*tags, 0)))
            assert tuple(found[at]) == max(product(range(3), repeat=len(at)), key=score)


@pytest.fixture(scope="module")
def tagger(spark):
    # Made-up credentials.
    rows = [(i, f'{prose(40)} token = "{hexadecimal(40)}" {prose(40)}' if i % 2 else prose(80)) for i in range(160)]
    return fit_tagger(learning_sample(spark.createDataFrame(rows, "doc_id long, text string")))


def test_secrets_by_rule_and_by_tagger(spark, tagger):
    # Made-up credentials and texts that only look like some.
    value = hexadecimal(40)
    texts = {
        1: f"é {prose(20)} api-key: x api_key: 'abcDEF/1' {prose(5)}",
        2: f"{prose(20)} credential = \"{value.upper()}\" {prose(20)}",
        3: "AKIA" + "A" * 15 + " AKIA" + "B" * 16,
        4: prose(300),
        5: None,
        6: "",
        7: "token=" + "a" * 30,
        8: " \n ",
        9: "token = short",
    }
    rows = [(i, t, "en", "x") for i, t in texts.items()] * 2
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string, doc string")
    found = {}
    for row in find_secrets(documents, tagger).collect():
        spans = [(s.kind, texts[row.doc_id][s.start : s.end]) for s in row.spans]
        assert found.setdefault(row.doc_id, spans) == spans
    assert found[1] == [("assign", "api_key: 'abcDEF/1")]
    assert found[2] == [("tagged", value.upper())]
    assert ("access", "AKIA" + "B" * 16) in found[3]
    assert found[7] == [("assign", texts[7]), ("hex", "a" * 30)]
    assert [found[i] for i in (4, 5, 6, 8, 9)] == [[]] * 5


def test_held_out_secrets_under_other_names(spark, tagger):
    # Made-up credentials under a name that no rule knows.
    rows = [(i, f'{prose(30)} credential = "{hexadecimal(40).upper()}" {prose(30)}' if i % 2 else prose(60)) for i in range(100)]
    found = {r.doc_id: len(r.spans) for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()}
    assert sum(found[i] == 1 for i in range(1, 100, 2)) >= 45 and not any(found[i] for i in range(0, 100, 2))


def test_no_examples_and_no_rows(spark):
    plain = spark.createDataFrame([(1, prose(50)), (None, None)], "doc_id long, text string")
    assert fit_tagger(learning_sample(plain)) is None and fit_tagger(learning_sample(plain.limit(0))) is None
    assert all(r.spans == [] for r in find_secrets(plain, None).collect()) and find_secrets(plain.limit(0), None).count() == 0


def all_edits(rows):
    """The best of all edits with at most two insertions in one place."""
    best = (3 * len(rows), "D" * len(rows))

    def go(at, audit, cost, roles, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, audit + "I", cost + 2, roles + role, inserted + 1)
        if at < len(rows):
            initial, fault = rows[at]
            go(at + 1, audit + "D", cost + 3, roles, 0)
            if fault not in ("blank", "duplicate"):
                left = fault == "truncated"
                go(at + 1, audit + "K", cost + left, roles + initial, 0)
                for role in "ua":
                    go(at + 1, audit + "R", cost + 2 + left, roles + role, 0)

    go(0, "", 0, "", 0)
    return best


def test_cheapest_edits_equal_all_edits():
    dice = random.Random(1)
    for _ in range(200):
        rows = tuple((dice.choice("suaua "), dice.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(dice.randrange(6)))
        assert cheapest_edits(rows) == all_edits(rows), rows


def test_long_conversations_are_searched_in_proportion():
    rows = tuple(zip("uasuuaa" * 3000, ["", "truncated", "blank"] * 7000))
    cost, audit = cheapest_edits(rows)
    assert len(audit.replace("I", "")) == len(rows) and cost < 3 * len(rows)


def test_repaired_conversations(spark):
    # Made-up conversations.
    log = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 2, "assistant", "So."), (1, 5, "user", "And"),
        (2, None, None, None), (2, None, "user", "\t\n"), (4, 1, "user", "Now?"), (4, 2, "user", "Now!"),
    ]
    turns = spark.createDataFrame([(*row, "x") for row in log], "conv_id long, turn int, role string, text string, rows string")
    known = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: r for r in repaired_conversations(turns, known).collect()}
    assert set(found) == {1, 2, 3, 4, None}
    counts = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
    assert counts(found[1]) == (2, 0, 1, 1, 1, 6, "KKKDD")
    assert [tuple(t) for t in found[1].turns] == [("system", "Be kind."), ("user", "Why?"), ("assistant", "So.")]
    assert counts(found[2]) == (0, 2, 0, 0, 1, 6, "DD") and found[2].turns == []
    assert counts(found[3]) == (0, 0, 0, 0, 0, 0, "") and found[3].turns == []
    assert counts(found[4]) == (0, 0, 0, 0, 1, 2, "KR") and [tuple(t) for t in found[4].turns] == [("user", "Now?"), ("assistant", "Now!")]
    assert repaired_conversations(turns.limit(0)).count() == 0


def test_nearest_entry_is_exact():
    for n in (1, 3, 64, 65, 256):
        entries, points = rng.integers(-9, 9, (n, 5)), rng.integers(-12, 12, (500, 5))
        distance = ((points[:, None] - entries) ** 2).sum(2)
        entry, least = Neighbours(entries).nearest(points, rng.integers(0, n, 500))
        assert (entry == distance.argmin(1)).all() and (least == distance.min(1)).all()


def test_vector_codes_equal_plain_rounds(spark):
    values = np.round(rng.normal(0, 0.2, (700, 8)), 3)
    rows = [(i, values[i % 600].tolist(), None if i % 5 == 0 else i % 3) for i in range(700)]
    odd = [(800, None, 1), (801, [None] + [0.0] * 7, 1), (802, [float("nan")] * 8, 1), (803, [float("inf")] * 8, 1)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    coded = encoded_vectors(vectors)
    whole = np.floor(1024 * np.array([r[1] for r in rows])).astype(int).reshape(700, 4, 2)
    codes, errors = np.empty((700, 4), int), np.zeros(700, int)
    for part in range(4):
        points, book = whole[:, part], whole[:256, part].copy()
        for turn in range(5):
            distance = ((points[:, None] - book) ** 2).sum(2)
            nearest = distance.argmin(1)
            for k in set(nearest) if turn < 4 else ():
                own = points[nearest == k]
                book[k] = own.sum(0) // len(own)
        assert (coded.codebooks[part] == book).all()
        codes[:, part], errors = nearest, errors + distance.min(1)
    labels = [r[2] for r in rows]
    found = {r.vec_id: r for r in coded.vectors.collect()}
    assert len(found) == 700
    for i in range(700):
        total = sum(int(e) for e, label in zip(errors, labels) if label == labels[i])
        assert (found[i].code, found[i].error, found[i].label_error) == (codes[i].tolist(), errors[i], total)


def test_few_and_uneven_vectors(spark):
    rows = [(1, [0.5, 0.25], 1), (2, [1e300, 0.0, 0.0, 0.0, 0.0], None), (2, [], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert sorted((r.vec_id, r.error) for r in encoded_vectors(vectors).vectors.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert encoded_vectors(vectors.limit(0)).vectors.count() == 0
