"""Small test corpora. All words, names and addresses in this folder are synthetic."""

import random

DOCS_SCHEMA = "doc_id bigint, text string"
STOP_WORDS = ("the", "of", "and", "to", "a", "in", "is", "that", "was", "for")
SYLLABLES = (
    "ba",
    "do",
    "fen",
    "gri",
    "lo",
    "mü",
    "na",
    "pre",
    "sto",
    "tiv",
    "ul",
    "wé",
)
# Column names that operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "Rank",
    "block",
    "size",
    "spans",
    "node",
    "topic",
    "weight",
    "a.b",
    "count",
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate ``count`` words: about 30% English stop words, the rest synthetic."""
    return [
        (
            rng.choice(STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate synthetic sentences with about ``word_count`` words in total."""
    sentences = (
        " ".join(words(rng, rng.randint(6, 14)))
        for _ in range(max(word_count // 10, 1))
    )
    return " ".join(sentence.capitalize() + "." for sentence in sentences)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` after ``num_edits`` random word replacements."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = words(rng, 1)[0]
    return " ".join(tokens)


def make_documents_df(spark, texts):
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_conflicting_columns(df):
    """Add columns whose names may collide with an operator's internal columns."""
    return df.selectExpr(
        "*", *[f"map('extra', 1) AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def get_component_ids(ids, edges):
    """Return the minimum non-null ID in each node's connected component.

    ``edges`` holds pairs of indices into ``ids``.
    """
    components = [{index} for index in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for member in merged:
                components[member] = merged
    return [
        min((ids[m] for m in component if ids[m] is not None), default=None)
        for component in components
    ]
