"""Document rows that tests build: odd texts, repeated rows, and columns that clash with results."""

WORDS = "river stone walks under the old bridge while seven quiet birds watch it turn slowly home".split()


def prose(start, count):
    """Different words for different starts, the same for equal ones."""
    return " ".join(f"{WORDS[(start * 7 + i * i) % len(WORDS)]}{(start * 31 + i) % 97}" for i in range(count))


def documents(spark, texts, **more):
    """A documents table with ids 0, 1, ... and the given texts; ``more`` holds further columns' values."""
    names = ["doc_id", "text", "lang", "source", "n_chars", *more]
    rows = [(i, t, None if i % 3 else "en", None if i % 5 == 4 else f"s{i % 3}", None if t is None else len(t),
             *(values[i] for values in more.values())) for i, t in enumerate(texts)]
    kinds = {"doc_id": "long", "n_chars": "long"}
    return spark.createDataFrame(rows, ", ".join(f"`{n}` {kinds.get(n, 'string')}" for n in names))


def odd_texts():
    """Null, empty, blank, one word, one very long text, and repeated rows."""
    return [None, "", " \n\t", "word", prose(1, 40), prose(1, 40), prose(2, 30_000), "é ß 漢字   x", prose(3, 11)]
