"""Small documents made up for the tests, with the odd rows every operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents(seed: int = 1, count: int = 60) -> list[tuple]:
    """Invented words with shared passages, copies, near copies, nulls, repeats and one long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(n))
    shared = [text(n) for n in (12, 13, 20, 40, 90)]
    rows = []
    for i in range(count):
        body = text(rng.randint(1, 120))
        if rng.random() < 0.6:
            body = text(rng.randint(0, 30)) + rng.choice(shared) + body
        if rows and rng.random() < 0.2:
            body = rng.choice(rows)[1] or ""
        if rows and rng.random() < 0.2:
            parts = (rng.choice(rows)[1] or "").split(" ")
            parts[rng.randrange(len(parts))] = "changed"
            body = " ".join(parts)
        rows.append((i * 3, body, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "é", None]), len(body)))
    rows += [(1000, None, None, None, None), (1001, "", "en", "s1", 0), (None, rows[0][1], "en", "s2", 1), (1002, " \n\t", "fr", "s1", 3),
             (1003, "　\x00 \x1c mixed space \x85 end", "en", "s2", 9), (rows[5][0], rows[5][1], "en", "s1", 1),
             (1004, "ab" * 400 + "a" * 300, "en", "s1", 1100), (1005, text(4000) + rows[3][1], "en", "s1", 1), (1006, "ab" * 300, "en", "s1", 600)]
    rng.shuffle(rows)
    return rows
