import random

import pytest

from rxlens.llm.jobs import ready
from rxlens.session import local_session


@pytest.fixture(scope="session")
def spark():
    return ready(local_session(cores=4, shuffle_partitions=4, app="corpus-tests"))


@pytest.fixture(scope="session")
def prose():
    """Made-up English-like and German-like sentences, by number."""
    en = "the river and of water near old bridge when people walk slowly home after long day with their dogs".split()
    de = "der fluss und das wasser bei alten brücken wenn menschen langsam nach hause gehen mit ihren hunden".split()

    def text(i, lang="en", n=80):
        words = en if lang == "en" else de
        return " ".join(random.Random(i).choices(words, k=n)) + "."

    return text
