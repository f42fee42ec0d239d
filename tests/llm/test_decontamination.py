"""Test that only documents containing benchmark items are flagged. All items are synthetic."""

import random

from barolake.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contamination,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{0} bought {2} {4} of flour and gave {1} some. How much has {5} left if {6} got {3} {4} of it?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "Bert", "12", "3", "kg", "Anna", "Bert"
)


def test_flags_reparameterised_items_with_consistent_slot_values(spark):
    rng = random.Random(8)
    passages = [
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.upper().replace(" ", "\n "),
        ORIGINAL_QUESTION.lower(),
        QUESTION_TEMPLATE.format(
            "Zoé", "Karl", "1,200.5", "seven", "pounds", "Zoé", "Karl"
        ),
        QUESTION_TEMPLATE.format("Zoé", "Karl", "40", "9", "kg", "Mia", "Noah"),
        QUESTION_TEMPLATE.format("Zoé", "Zoé", "40", "9", "kg", "Zoé", "Zoé"),
        "Anna bought 12 kg of sugar and lost it. How much flour has Bert got?",
    ]
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(rng, 50)} {text} {generate_text(rng, 50)}"
            for text in passages
        ],
    )
    flags = flag_contamination(
        docs, spark.createDataFrame([(7, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    )
    expected = [(doc_id, True, [7], 1.0, doc_id == 3) for doc_id in range(4)]
    assert_same_rows(
        flags, expected + [(doc_id, False, [], 0.0, False) for doc_id in (4, 5, 6)]
    )


def test_matches_slot_values_with_different_word_counts(spark):
    mary, karl = "Mary Ann", "Karl-Heinz Roth"
    multiword_question = QUESTION_TEMPLATE.format(
        mary, karl, "two hundred", "twenty-five", "kg", mary, karl
    )
    inconsistent_question = QUESTION_TEMPLATE.format(
        mary, karl, "2 million", "9", "kg", karl, mary
    )
    docs = make_documents_df(
        spark,
        [f"Yesterday {ORIGINAL_QUESTION}", multiword_question, inconsistent_question],
    )
    benchmark = spark.createDataFrame(
        [(1, ORIGINAL_QUESTION), (2, multiword_question)], ITEMS_SCHEMA
    )
    matches = find_benchmark_matches(docs, benchmark)
    actual = matches.select("key.doc_id", "item_id", "matched_share", "reparameterised")
    expected = [
        (0, 1, 1.0, False),
        (0, 2, 1.0, True),
        (1, 1, 1.0, True),
        (1, 2, 1.0, False),
    ]
    assert_same_rows(actual, expected)

    lowercase_flags = flag_contamination(
        make_documents_df(spark, [multiword_question.lower()]), benchmark
    )
    assert_same_rows(lowercase_flags, [(0, True, [2], 1.0, False)])


def test_verbatim_matches_equal_brute_force_ngram_search(spark):
    rng = random.Random(9)
    items = [generate_text(rng, 30).lower().replace(".", "").split() for _ in range(30)]
    texts = []
    for _ in range(150):
        item, start = rng.choice(items), rng.randrange(10)
        texts.append(
            f"{generate_text(rng, 40)} {' '.join(item[start : start + rng.randrange(25)])} end"
        )

    def is_contaminated(text, item):
        padded = f" {text.lower().replace('.', '')} "
        starts = [
            i
            for i in range(len(item) - 7)
            if f" {' '.join(item[i : i + 8])} " in padded
        ]
        n_covered = len({i + offset for i in starts for offset in range(8)})
        return n_covered >= 13 or n_covered >= 0.7 * len(item)

    benchmark = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], ITEMS_SCHEMA
    )
    expected = [
        [i for i, item in enumerate(items) if is_contaminated(text, item)]
        for text in texts
    ]
    assert 30 < sum(map(bool, expected)) < 120
    flags = flag_contamination(make_documents_df(spark, texts), benchmark)
    assert_same_rows(flags.select("doc_id", "item_ids"), list(enumerate(expected)))


def test_mostly_numeric_items_match_by_value(spark):
    rng = random.Random(10)
    items = [
        "Find the mean of 12, 15, 18, 22, 27, 31, 35, 40, 44 and 52.",
        "What is 12 + 7 * 3 - 4 / 2 + 19?",
        "Add 3 kg, 41 kg, 5.5 kg",
        "Anna 31, Bert 47, Karl 58, Mia 62, Noah 75",
    ]
    unrelated = ["What is 90 + 8 * 6 - 5 / 1 + 77?", " ".join(map(str, range(100)))]
    passages = [*items, *map(str.upper, items), *unrelated]
    docs = make_documents_df(
        spark,
        [
            f"{generate_text(rng, 50)} {text}. {generate_text(rng, 50)}"
            for text in passages
        ],
    )
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEMS_SCHEMA)
    expected = [(doc_id, True, [doc_id % 4], 1.0, False) for doc_id in range(8)]
    expected += [(doc_id, False, [], 0.0, False) for doc_id in (8, 9)]
    assert_same_rows(flag_contamination(docs, benchmark), expected)
    assert_same_rows(drop_contaminated(docs, benchmark).select("doc_id"), [(8,), (9,)])


def test_edge_case_rows(spark):
    short_text = "why do wet stones look darker"
    numeric_text = " ".join(map(str, range(20)))
    items = [
        (1, None),
        (2, ""),
        (3, "what is it"),
        (5, ORIGINAL_QUESTION),
        (4, ORIGINAL_QUESTION),
        (6, numeric_text),
    ]
    benchmark = with_conflicting_columns(
        spark.createDataFrame([*items, (None, short_text)], ITEMS_SCHEMA)
    )
    long_text = f"{generate_text(random.Random(1), 100_000)} {ORIGINAL_QUESTION}"
    rows = [
        (1, None),
        (2, ""),
        (3, "what is it"),
        (3, "what is it"),
        (3, ORIGINAL_QUESTION * 3),
        (4, long_text),
    ]
    rows += [
        (None, f"So {short_text}?"),
        (None, numeric_text),
        (5, ORIGINAL_QUESTION[:40]),
        (6, ORIGINAL_QUESTION[40:80]),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))

    flags = flag_contamination(docs, benchmark).select("doc_id", "item_ids")
    clean_rows = [(doc_id, []) for doc_id in (1, 2, 3, 3, 5, 6)]
    assert_same_rows(flags, [*clean_rows, (3, [4]), (4, [4]), (None, []), (None, [6])])
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs.select("doc_id"), [row[:1] for row in clean_rows])


def test_empty_documents_or_benchmark(spark):
    benchmark = spark.createDataFrame([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    assert flag_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            make_documents_df(spark, [ORIGINAL_QUESTION]), benchmark.limit(0)
        ).count()
        == 1
    )
