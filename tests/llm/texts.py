"""Small documents for the tests, with copies, shared passages and odd texts (all made up)."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, source string, hashes string, bucket int"


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def documents(seed: int = 3) -> list[tuple]:
    """Rows with ids out of order, and columns whose names the operators use themselves."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "🙂", "x y"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = prose(70), prose(300)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), base.upper(), prose(80) + "\n" + passage, passage + " " + prose(90), prose(10) + passage[:200] + prose(60)]
    texts += [None, "", " \n\t ", "one", "one", "one two", "One  two", "a " * 500, "a " * 700, prose(5000), passage, prose(49), prose(50), "x" * 20_000]
    texts += [prose(rng.randint(1, 200)) for _ in range(30)]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, rng.choice(["a", "b", "c", None]), "h", 1) for i, t in zip(ids, texts, strict=True)]
