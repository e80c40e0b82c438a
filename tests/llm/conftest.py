import random

import pytest

SYLLABLES = {"xa": ["ka", "ro", "mi", "tel", "su"], "yo": ["zhe", "brü", "ach", "önn", "ver"]}


def prose(draw: random.Random, lang: str, words: int) -> str:
    """Invented words of one made-up language."""
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented documents with nulls, empty, blank and long texts, repeats, and columns named like results."""
    draw = random.Random(1)
    shared = "This line is found in many documents"
    texts = [None, "", " \n\t", "a", "ß é x ▁ <s> \U0001f600", shared, f"{shared}\nown\n{shared.upper()} ", f"x\n {shared}\n",
             "\n\n", prose(draw, "xa", 60_000), prose(draw, "xa", 40), prose(draw, "yo", 40)]
    texts += [texts[-1]] * 3 + [texts[-1] + " more"]
    rows = [(i, text, ["xa", "yo", None][i % 3], ["s1", "S2", None, "é"][i % 4], None, 1.5, "p", 7) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                       "score double, Position string, N_LINES int")
