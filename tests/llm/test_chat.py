"""Roles of chat turns; all conversations here are made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np

from cachelens.llm import chat

SCHEMA = "conv_id bigint, turn int, role string, text string, mark string"


def test_markers_split_a_transcript():
    text = "Be brief.\nUser: Hi: there?\n### Assistant\nHello.\nNote: fine\n<|user|>Bye"
    found = chat.pieces_of(text)
    assert [(p.mark, p.text.strip()) for p in found] == [(-1, "Be brief."), (1, "Hi: there?"), (2, "Hello.\nNote: fine"), (1, "Bye")]
    assert "".join(p.marker + p.text for p in found) == text
    assert [(p.mark, p.text) for p in chat.pieces_of(None, "Human")] == [(1, "")]


def test_ordinary_words_are_no_markers(spark):
    config = "My config:\nmodel: resnet50\nsystem: linux\nfix it"
    rows = [(1, 0, "user", config, None), (1, 1, "assistant", "Try this.\nA: first\nB: second", None), (1, 2, "user", "model: T4", None),
            (2, 0, None, "Q: how long?\nA: two days\nQ: and back?\nA: three", None)]
    found = sorted(chat.formatted(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: (r.conversation, r.turn, r.part))
    assert [(r.role, r.content) for r in found if r.conversation == 1] == [
        ("user", config), ("assistant", "Try this.\nA: first\nB: second"), ("user", "model: T4")]
    assert [(r.role, r.content) for r in found if r.conversation == 2] == [
        ("user", "how long?"), ("assistant", "two days"), ("user", "and back?"), ("assistant", "three")]


def test_nothing_is_lost(spark, monkeypatch):
    monkeypatch.setattr(chat, "STRETCH", 4)
    monkeypatch.setattr(chat, "LONGEST", 64)
    rng = random.Random(2)
    texts = ["".join(rng.choice(["User: ", "model: ", "\n", "### Assistant\n", "word ", "A: ", "why? ", "[human] "]) for _ in range(rng.randrange(12))) for _ in range(300)]
    # a placeholder id whose turn numbers start again and again
    rows = [(0, i % 7, rng.choice([None, "user", "assistant"]), t, None) for i, t in enumerate(texts)]
    messages = {}
    for r in chat.formatted(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect():
        messages.setdefault(r.turn, []).append(r)
    plain = [re.sub(r"\s", "", r.marker + r.content) for rs in messages.values() for r in rs]
    assert sum(r.part == 0 for rs in messages.values() for r in rs) == len(texts)
    assert Counter("".join(plain)) == Counter(re.sub(r"\s", "", "".join(texts)))


def test_viterbi_equals_trying_all_paths():
    rng = np.random.default_rng(3)
    model = chat.RoleModel(*[np.log(rng.dirichlet(np.ones(n), size)) for n, size in ((3, None), (3, 3), (44, 3))])
    for size in (1, 2, 5):
        seen = model.seen(rng.integers(-1, 3, size), rng.integers(0, 44, size))

        def score(path):
            return model.start[path[0]] + sum(model.moves[a, b] for a, b in zip(path, path[1:])) + sum(seen[i, r] for i, r in enumerate(path))
        best = max(itertools.product(range(3), repeat=size), key=score)
        assert tuple(model.decode(seen)) == best
        assert np.isclose(model.across(seen)[-1].max(), score(best))


def test_roles_are_recovered_over_long_conversations_and_odd_rows(spark):
    long = [(1, t, "user" if t % 2 == 0 else "assistant", "word " * (3 if t % 2 == 0 else 40), "x") for t in range(700)]
    hidden = {5, 6, 300, 511, 512, 513, 699}
    rows = [(c, t, None if t in hidden else r, x, m) for c, t, r, x, m in long]
    rows += [(2, 0, None, "User: a?\nBot: b", "x"), (2, 0, None, "User: a?\nBot: b", "x"), (3, 0, "user", None, "x"),
             (None, 4, "assistant", "", "x"), (4, None, None, "lost", None)]
    found = chat.formatted(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.role for r in sorted((r for r in found if r.conversation == 1), key=lambda r: r.turn)] == [r for _, _, r, _, _ in long]
    assert sorted((r.part, r.role, r.content) for r in found if r.conversation == 2) == [(0, "user", "a?")] * 2 + [(1, "assistant", "b")] * 2
    assert [r.rendered for r in found if r.conversation == 3] == ["<|user|>\n\n<|end|>\n"]
    assert len(found) == 700 + 4 + 3
    assert chat.formatted(spark.createDataFrame([], SCHEMA)).count() == 0
