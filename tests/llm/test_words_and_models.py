"""Word fingerprints, trees, the recurrent network and the pattern finders against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from stratus.llm import personal_data, recurrent, secret_scan, toxicity
from stratus.llm.words import split_words, stretches

TEXTS = [None, "", " \n", "é b\tc\x0b d\x85e\xa0f", "the " * 40, "x" * 9000, "a b c d e f g h i j k l m n o p"]


def test_words_are_runs_between_ascii_space():
    words = split_words(pa.array(TEXTS))
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in TEXTS]
    assert words.counts.tolist() == [len(own) for own in expected]
    flat = [word.encode() for own in expected for word in own]
    assert [bytes(words.data[a:b]) for a, b in zip(words.starts, words.ends)] == flat
    assert len(set(words.hashes.tolist())) == len(set(flat))


def test_texts_that_share_a_window_share_its_anchor():
    random.seed(1)
    texts = [" ".join(random.choices("abc", k=60)) for _ in range(30)]
    found = stretches(split_words(pa.array(texts)), 6, 3)
    anchors = np.repeat(found.anchor, np.diff(found.first))
    by_window: dict[int, set[int]] = {}
    for window, anchor in zip(found.windows.tolist(), anchors.tolist()):
        by_window.setdefault(window, set()).add(anchor)
    assert len(found.windows) == 30 * 55 and all(len(own) == 1 for own in by_window.values())


def test_network_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {name: x.astype(float) for name, x in recurrent.new_network(3, 2, rng).items()}
    vectors, ids, weight = rng.standard_normal((5, 3)), rng.integers(0, 5, (4, 6)), rng.standard_normal(4)
    present = np.arange(6) < np.array([[6], [3], [1], [6]])

    def loss(net):
        return (recurrent.forward(net, toxicity._gates(recurrent.gates_of(net, vectors), ids), present)[0] * weight).sum()

    _, run = recurrent.forward(net, toxicity._gates(recurrent.gates_of(net, vectors), ids), present)
    grads, _ = recurrent.backward(net, run, weight)
    for name in ("state", "attend", "out", "offset"):
        at = (0,) * net[name].ndim
        up, down = ({k: v.copy() for k, v in net.items()} for _ in range(2))
        up[name][at] += 1e-3
        down[name][at] -= 1e-3
        assert abs((loss(up) - loss(down)) / 2e-3 - grads[name][at]) < 1e-4


def test_toxicity_generalises_to_held_out_texts_and_new_forms():
    # Made-up words; those that begin with "grum" are the insults of this language.
    rng = random.Random(3)
    clean = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(400)]

    def text(toxic: bool) -> str:
        words = rng.choices(clean, k=rng.randint(20, 200))
        if toxic:
            words.insert(rng.randrange(len(words)), "grum" + "".join(rng.choices("aeiou", k=3)))
        return " ".join(words)

    labels = np.array([i % 2 for i in range(500)])
    texts = [text(bool(label)) for label in labels]
    model = toxicity.fit(texts[:300], labels[:300])
    scores = toxicity.raw_scores(model, pa.array([*texts[300:], None, ""]))
    assert ((scores[:-2] >= 0.5) == labels[300:]).mean() > 0.95
    assert scores[-2] == scores[-1] < 0.5
    assert toxicity.raw_scores(toxicity.fit([], np.array([])), pa.array(["a", None])).max() < 0.5


def test_patterns_match_plain_expressions():
    email, ip, card, phone = (
        re.compile(x)
        for x in (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]",
        )
    )

    def plain(text: str) -> list:
        digits = {m: re.sub("[^0-9]", "", m[0]) for x in (card, phone) for m in x.finditer(text)}
        return (
            [("email", *m.span()) for m in email.finditer(text)]
            + [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) < 256 for x in m[0].split("."))]
            + [("card", *m.span()) for m in digits if m.re == card and 16 <= len(digits[m]) <= 19 and personal_data.luhn(digits[m])]
            + [("phone", *m.span()) for m in digits if m.re == phone and 8 <= len(digits[m]) <= 15]
        )

    rng = random.Random(1)
    parts = ["1", "23", "4", "0", ".", ".", "-", " ", "@", "a", "b_", "+", "(", ")", "é", "4539578763621486", "255"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(30)))
        assert personal_data.pattern_spans(text) == plain(text), text


def test_models_select_held_out_examples():
    # All examples are made up by the library's generators, with another seed than in training.
    selector = personal_data.fit_selector()
    examples = personal_data.example_spans(2000, 77)
    scores = selector.trees.predict(np.array([personal_data.features(text, span) for text, span, _ in examples]))
    chosen = [label for score, (_, span, label) in zip(scores, examples) if score >= selector.thresholds[span[0]]]
    assert sum(chosen) > 0.97 * len(chosen) and len(chosen) > 300
    forest, findings = secret_scan.fit_forest(), secret_scan.example_findings(1000, 78)
    votes = forest.predict(np.array([secret_scan.features(*f[:3]) for f in findings]))
    assert ((votes >= 0.5) == np.array([f[3] for f in findings])).mean() > 0.97


def test_short_and_punctuated_passwords_are_secrets():
    # The passwords are made up for this test.
    forest = secret_scan.fit_forest()
    for text, secrets in [
        ("log in with password=hunter2, then wait", ["hunter2"]),
        ("user: jo password: P@ss-w0rd! host: a", ["P@ss-w0rd!"]),
        ('{"db_password": "k9 !x&Qz", "port": 1}', ["k9 !x&Qz"]),
        ("password: required and token: none", []),
    ]:
        assert [text[start:end] for start, end, _ in secret_scan.secret_spans(text, forest)] == secrets


def test_long_candidates_count_all_their_transitions():
    short, long = ("a1" * n for n in (500, 5000))
    assert abs(secret_scan.features(short, 0, len(short))[1] - secret_scan.features(long, 0, len(long))[1]) < 0.01


def test_spelled_out_and_unbroken_personal_data_is_found():
    # The addresses and numbers are made up for this test.
    selector = personal_data.fit_selector()
    for text, kind, data in [
        ("write jo (at) mail.com today", "email", "jo (at) mail.com"),
        ("please call 5551234567 now", "phone", "5551234567"),
        ("paid by amex 378282246310005 now", "card", "378282246310005"),
    ]:
        assert [(k, text[a:b]) for k, a, b in selector.added(text, personal_data.pattern_spans(text))] == [(kind, data)]
    assert selector.added("order 5551234567 is late", []) == []
