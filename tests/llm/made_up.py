"""Synthetic test documents, including deliberately corrupted ones."""

import random
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.made_up import create_dataframe

# Names that collide with the operators' internal columns or need special handling in Spark.
CLASHING_COLUMNS = "content id_key text_key column_0 bucket kept score spans ids count part _salt TEXT a.b `".split()


def random_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic words with a skewed frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Generate nulls, empty, periodic and very long texts, shared passages, and duplicate texts, rows and ids."""
    rng = random.Random(1)
    original, passage, repeated_passage, duplicate_text = (
        random_text(rng, n_words) for n_words in (400, 70, 60, 80)
    )
    texts = [
        None,
        "",
        " \t\r\n",
        "\n\n",
        "one",
        "One",
        "É",
        "é",
        "a\x00b\x00\x00",
        "a b\x1cc\x85d e\x0bf\x0cg",
    ]
    texts += [
        "a" * 700,
        "ab " * 300,
        "日本語" * 100,
        f"{repeated_passage} between {repeated_passage}",
        original,
        original.upper(),
    ]
    texts += [original] * 30 + [
        replace_random_words(rng, original, n_edits) for n_edits in (1, 1, 2, 3, 5, 8)
    ]
    texts += [
        f"{random_text(rng, rng.randrange(60))}\n{passage}\n{random_text(rng, rng.randrange(60))}"
        for _ in range(25)
    ]
    texts += [f"{random_text(rng, 150_000)}\n {passage.upper()}\r\n{passage}"]
    id_edge_cases = [
        (None, None),
        (None, original),
        (None, random_text(rng, 50)),
        (4, random_text(rng, 50)),
        (-(2**63), "one"),
    ]
    return [*enumerate(texts), *id_edge_cases, *[(2**62, duplicate_text)] * 12]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name if len(name) % 2 else None).cast("string").alias(name)
            for name in CLASHING_COLUMNS
        ),
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang) rows, adding `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        create_dataframe(
            spark, rows, "doc_id bigint, text string, lang string"
        ).repartition(3)
    )


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    """Return the half-open (start, end) span of each maximal run of true flags."""
    runs = [
        list(positions)
        for flag, positions in groupby(range(len(flags)), flags.__getitem__)
        if flag
    ]
    return [(positions[0], positions[-1] + 1) for positions in runs]
