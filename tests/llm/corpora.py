"""Small invented corpora: random words with copies, shared passages and odd rows."""

import random

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d", "é ü 漢字 \x00 x", "tail  ", "\n\nlead", "🙂" * 40]


def corpus(seed: int, size: int = 40, words: int = 90) -> list[tuple]:
    """(doc_id, text, spans) rows; the third column clashes with names used inside."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdeéñ", k=pick.randint(1, 6))) for _ in range(300)]
    shared = " ".join(pick.choices(vocabulary, k=70))
    texts = list(ODD_TEXTS)
    while len(texts) < size:
        text = " ".join(pick.choices(vocabulary, k=pick.randint(1, 2 * words)))
        kind = pick.random()
        if kind < 0.2 and texts[-1]:
            text = texts[-1]
        elif kind < 0.4 and texts[-1]:
            near = texts[-1].split(" ")
            near[pick.randrange(len(near))] = "changed"
            text = " ".join(near)
        elif kind < 0.7:
            cut = pick.randrange(len(text) + 1)
            text = f"{text[:cut]} {shared} {text[cut:]}"
        texts.append(text)
    texts.append("long " + " ".join(pick.choices(vocabulary, k=20_000)))
    pick.shuffle(texts)
    return [(i * 3, t, i) for i, t in enumerate(texts)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, spans int")
