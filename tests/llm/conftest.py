import os
import random

import pytest

# Tasks import the package too, wherever the tests are started.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture
def made_up_documents():
    """Invented texts with exact copies, edited copies, shared passages, loops, and null, blank and very short texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéf") for _ in range(rng.randint(1, 7))) for _ in range(200)]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passages = [text(40) for _ in range(5)]
    docs = []
    for i in range(200):
        body = text(rng.randint(0, 90)).split()
        if i % 4 == 1:
            body = docs[rng.randrange(len(docs))][1].split()
            for _ in range(rng.randint(0, 4)):
                if body:
                    body[rng.randrange(len(body))] = rng.choice(words)
        if i % 5 == 2:
            body = [*body, *rng.choice(passages).split(), *body[:3]]
        docs.append((i, "ab " * 150 if i % 50 == 7 else " ".join(body)))
    return [*docs, (900, None), (901, ""), (902, " \n\t "), (903, "A b"), (904, "a B"), (905, "x" * 5000)]
