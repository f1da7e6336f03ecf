"""Near words, forms and roots against comparing every pair of words."""

from __future__ import annotations

import random

from recflow.llm import spelling_variants as sv


def _near(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(uses: dict[str, int]) -> list[tuple]:
    words = {w: n for w, n in uses.items() if len(w) >= sv.LETTERS and n >= sv.USES}
    near = {w: [o for o in words if _near(w, o)] for w in words}
    best = {w: min(found, key=lambda o: (-words[o], o)) for w, found in near.items() if found}
    form = {w: o for w, o in best.items() if words[o] >= sv.LEADS * words[w]}
    out = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(out, key=str)


def _made_uses() -> dict[str, int]:
    """Made-up words over few letters, so that many are near, with chains, ties and very long ones."""
    draw = random.Random(8)
    words = {"".join(draw.choice("abcé") for _ in range(draw.randint(5, 8))) for _ in range(500)}
    uses = {w: draw.choice([1, 4, 5, 5, 9, 30, 160]) for w in words}
    chain = {"zzzzzz" + "y" * k: 5 * 5**k for k in range(5)}
    return uses | chain | {"ß" * 3000: 5, "ß" * 3001: 25, "ß" * 2999 + "a": 6}


def test_groups_equal_all_pairs(spark, monkeypatch):
    uses = _made_uses()
    rows = spark.createDataFrame([(w, "extra") for w, n in uses.items() for _ in range(n)] + [(None, "x")],
                                 "word string, n string")
    expected = _expected(uses)
    assert sorted(map(tuple, sv.spelling_variants(rows).collect()), key=str) == expected
    monkeypatch.setattr(sv, "BLOCK", 40)  # several blocks a length
    assert sorted(map(tuple, sv.spelling_variants(rows).collect()), key=str) == expected
    assert sv.spelling_variants(rows.limit(0)).collect() == []


def test_tiles_miss_no_pair(monkeypatch):
    words = sorted(w for w in _made_uses() if len(w) == 7)
    longer = sorted(w for w in _made_uses() if len(w) == 8)
    monkeypatch.setattr(sv, "TILE", 7)
    for right in (words, longer):
        x, y = sv.near_pairs(words, right)
        assert sorted(zip(x.tolist(), y.tolist(), strict=True)) == [
            (i, j) for i, a in enumerate(words) for j, b in enumerate(right) if _near(a, b)]


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(t,) for t in ("Don't STOP Évian-Bär×x", None, "", "123 中文")], "text string")
    assert [r[0] for r in texts.select(sv.letter_runs("text")).collect()] == [
        ["don", "t", "stop", "Évian", "bär×x"], None, [], []]
