"""Small synthetic text corpora, including the edge cases that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlens.sources.tables import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key",
    "text_key",
    "row",
    "block",
    "size",
    "score",
    "count",
    "origin",
    "removed",
    "digest",
    "a.b",
)
_SYLLABLES = ("ka", "lo", "mi", "nu", "pé", "ra", "st", "ü", "vo", "zen", "语", "th")


def generate_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).rstrip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, rng.randint(1, 2))
    return " ".join(words)


def generate_edge_case_rows(seed: int = 0) -> list[tuple]:
    """Generate (doc_id, text, source) rows with (near) duplicates, shared passages, nulls, blanks and a long text."""
    rng = random.Random(seed)
    texts = [
        generate_text(rng, rng.choice([1, 2, 4, 9, 30, 64, 70, 130, 260]))
        for _ in range(50)
    ]
    passage = generate_text(rng, 60)
    texts += [
        f"{generate_text(rng, 40)}\n{passage}\n{generate_text(rng, 5)}"
        for _ in range(6)
    ]
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randint(0, 3)) for _ in range(50)
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \t\n\x0b",
        "😀 " * 40,
        "a" * 3000,
        "a" * 2500,
        "ab " * 500,
        texts[3].upper(),
    ]
    texts += [generate_text(rng, 30_000) + " " + passage]
    rng.shuffle(texts)
    rows = [
        (3 * i - 70, text, rng.choice(["web", "web", "books", "Zine", None]))
        for i, text in enumerate(texts)
    ]
    return [
        *rows,
        *rows[:9],
        (None, passage, "web"),
        (None, None, None),
        (rows[20][0], passage + " too", "web"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    df = create_local_df(
        spark,
        [(*row, "web")[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def distinct_documents(rows: list[tuple]) -> list[tuple[int | None, str]]:
    """Return the distinct (doc_id, text) pairs, sorted by ID with nulls last."""
    return sorted(
        {(row[0], row[1] or "") for row in rows}, key=lambda doc: (rank(doc[0]), doc[1])
    )


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
