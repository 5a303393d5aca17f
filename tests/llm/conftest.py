"""Made-up rows for the corpus operators' tests."""

import random

import pytest


@pytest.fixture(scope="session")
def words():
    """A function that draws n invented words, the same for the same seed."""

    def draw(n: int, seed: int) -> list[str]:
        rng = random.Random(seed)
        return ["".join(rng.choices("abcdefghij", k=4)) for _ in range(n)]

    return draw
