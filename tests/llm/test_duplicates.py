"""Similar documents, shared passages, fingerprints and benchmark copies against plain Python."""

import random
import re

import numpy as np
from starforge.llm.decontaminate import contaminated_documents
from starforge.llm.fingerprints import edited_sum, likeness, paragraphs_sum
from starforge.llm.similar_sets import part_tokens, similar_documents, without_similar

random.seed(3)
WORDS = ["".join(random.choice("abcdefghij") for _ in range(5)) for _ in range(4000)]


def prose(n):
    return [random.choice(WORDS) for _ in range(n)]


def edited(words, changes):
    out = list(words)
    for i in random.sample(range(len(out)), changes):
        out[i] = random.choice(WORDS)
    return out


def similar_by_hand(rows, n, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {(i, len(s), top(i), links[i]) for i, s in sets.items()}


def test_similar_documents_match_all_pairs(spark, documents):
    base, tail = prose(120), prose(60)
    rows = [" ".join(edited(base, random.randint(0, 3))) for _ in range(120)] + [" ".join(prose(40) + tail) for _ in range(40)]
    rows += [None, "", "  \t", "One", "one", "two words", "Two  Words", " ".join(base).upper(), "a b a b a b a b", "long " * 3000]
    rows = list(enumerate(rows))
    table = documents([(i, t, "a") for i, t in rows])
    for n, percent in ((3, 90), (5, 80)):
        got = {tuple(r) for r in similar_documents(table, shingle_words=n, percent=percent).collect()}
        assert got == similar_by_hand(rows, n, percent)
    assert similar_documents(table.limit(0)).count() == 0


def test_sets_within_the_threshold_share_a_token():
    some = np.random.default_rng(5)
    order = np.zeros(1 << 20, np.int32)
    order[some.integers(0, 1 << 20, 200_000)] = 50
    for percent in (80, 90):
        for size in [*range(1, 60), 240, 1000] * 12:
            union = np.unique(some.integers(0, 1 << 64, size, np.uint64))
            gone = some.permutation(size)[: size * (100 - percent) // 100]
            cut = some.integers(0, len(gone) + 1)
            a, b = np.delete(union, gone[:cut]), np.delete(union, gone[cut:])
            if len(gone):
                assert len(np.intersect1d(part_tokens(a, percent, order), part_tokens(b, percent, order)))


def test_benchmark_copies_are_found_when_edited(spark, documents):
    items = [prose(40) for _ in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    rows = [prose(300) + items[0] + prose(50), edited(items[1], 5), prose(20) + items[2][:15] + ["new"] * 2 + items[2][15:], prose(500), items[3][:6] + prose(90)]
    table = documents([(i, ", ".join(w).title(), "a") for i, w in enumerate(rows)] + [(7, None, "a"), (8, "", "a")])
    found = {(r.doc_id, r.item_id): r.score for r in contaminated_documents(table, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (2, 2)} and found[0, 0] == 1
    assert contaminated_documents(table, benchmark.limit(0)).count() == 0
    assert contaminated_documents(table.limit(0), benchmark).count() == 0


def test_heavily_edited_benchmark_copies_are_found(spark, documents):
    items = [prose(40) for _ in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    table = documents([(i, " ".join(prose(30) + edited(w, 6 + i % 5) + prose(30)), "a") for i, w in enumerate(items)])
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(table, benchmark).collect()}
    assert found == {(i, i) for i in range(len(items))}


def test_fingerprints_ignore_order_and_follow_edits():
    lines = [" ".join(prose(12)) + ". " + " ".join(prose(5)) for _ in range(30)]
    text = "\n".join(lines)
    mark = paragraphs_sum(text)
    assert (mark == paragraphs_sum("\n".join(reversed(lines)))).all()
    assert (mark != paragraphs_sum(text + "\n")).any() and (mark != paragraphs_sum(text.replace(". ", "\n", 1))).any()
    for other in (text, "", "\n".join(lines[:20]) + "\nnew end", text[:500] + "é" + text[500:]):
        assert (edited_sum(mark, text, other) == paragraphs_sum(other)).all()
    assert likeness(mark, mark) == 1 and likeness(paragraphs_sum(""), paragraphs_sum("")) == 1
    near, far = paragraphs_sum("\n".join(lines[:20])), paragraphs_sum("\n".join(" ".join(prose(17)) for _ in range(30)))
    assert likeness(mark, near) > 0.6 > 0.4 > likeness(mark, far)


def test_likeness_holds_for_a_long_text_that_repeats_a_line():
    text = "\n".join([("a line that comes again " * 5)[:100]] * 4000)
    mark, edited_mark = paragraphs_sum(text), paragraphs_sum(text[: len(text) * 2 // 3])
    assert 0.8 < likeness(mark, edited_mark) < 1


def test_one_document_of_each_group_stays(documents):
    base = prose(100)
    near = " ".join(edited(base, 1))
    rows = [(1, " ".join(base)), (1, " ".join(base)), (2, near), (3, "alone"), (3, "alone"), (4, None), (5, ""), (None, near), (None, near), (None, "x"), (None, None)]
    kept = without_similar(documents([(*r, "a") for r in rows]))
    assert kept.columns == documents([]).columns
    key = lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted(
        [(1, " ".join(base)), (3, "alone"), (4, None), (5, ""), (None, near), (None, "x"), (None, None)], key=key
    )
