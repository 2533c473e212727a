import pytest

# Made-up words, so that no text is anyone's.
WORDS = "alder birch cedar dogwood elm fir gorse hazel iris juniper kelp larch maple nettle oak pine quince rowan sorrel thyme".split()


def prose(seed: int, length: int) -> str:
    """Repeatable word salad."""
    state, out = seed + 1, []
    for _ in range(length):
        state = state * 6364136223846793005 + 1442695040888963407 & (1 << 64) - 1
        out.append(WORDS[(state >> 33) % len(WORDS)] + str((state >> 40) % 50))
    return " ".join(out)


@pytest.fixture(scope="session")
def texts(spark):
    """Documents with copies, near copies, shared passages and odd rows, plus columns whose names jobs use inside."""
    long = prose(1, 400)
    shared = prose(99, 70)
    rows = [
        (1, long), (2, long), (3, long.replace("oak1 ", "oak2 ", 1)), (4, prose(2, 120) + " " + shared + " " + prose(3, 40)),
        (5, prose(4, 30) + "\n" + shared.replace(" ", "\t", 3) + "\n" + prose(5, 90)), (6, None), (7, ""), (8, " \n\t "), (9, "one"),
        (10, "two words"), (11, "a " * 300), (12, "ab " * 90), (12, "ab " * 90), (13, "Straße 日本語 ½   x\x0by"), (14, prose(6, 3000)),
    ]
    return spark.createDataFrame([(i, t, "w", "h", 0) for i, t in rows], "doc_id long, text string, row string, hash string, print long")


@pytest.fixture(scope="session")
def no_texts(texts):
    return texts.where("false")
