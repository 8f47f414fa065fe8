"""Small synthetic corpora for tests."""

import random

SYLLABLES = "ba ce di fo gu la mé ni ño pu ra sü ti vo za".split()
# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = "data offset start end rank row variant ranges features label node count _record_0 _ranges_0 _raw_0".split()


def generate_text(num_words: int, seed) -> str:
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(token + rng.choice([""] * 8 + [",", "."]) for token in tokens)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS {name}" for name in CONFLICTING_COLUMNS))


def table(spark, docs, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) pairs and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(num_partitions)
    )


def generate_corpus_with_duplicates(seed: int, passage_words: int) -> list[tuple]:
    """Generate documents with exact and near duplicates, shared passages, periodic text and edge cases.

    ``passage_words`` sets the approximate length of the shared passages.
    """
    rng = random.Random(seed)
    passages = [
        generate_text(rng.randint(passage_words - 3, 4 * passage_words), rng.random())
        for _ in range(6)
    ]
    texts = [generate_text(60 * passage_words, seed)]
    for _ in range(90):
        passage = rng.choice(passages[:1] * 3 + passages)
        source_text = rng.choice(texts)
        offset = rng.randrange(len(source_text) + 1)
        new_texts = [
            generate_text(rng.randrange(2 * passage_words), rng.random())
            for _ in range(2)
        ]
        variants = (
            new_texts[0],
            source_text,
            f"{source_text[:offset]}é{source_text[offset + 1 :]}",
            source_text[offset : offset + rng.randrange(12 * passage_words)],
            f"{new_texts[0]} {passage}\n{new_texts[1]}",
            f"{new_texts[0]} {passage}\n{new_texts[1]}",
            f"{new_texts[0]} {new_texts[1]} {new_texts[0]}",
            " "
            + passage.replace(
                " ", rng.choice(["\t", " \r\n", "\x0b", "\N{NO-BREAK SPACE}"]), 3
            ),
        )
        texts.append(rng.choice(variants))
    texts += [
        None,
        "",
        " \n ",
        "a" * 30 * passage_words,
        "ab " * 3 * passage_words,
        "ab " * 4 * passage_words,
    ]
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    unique_text, duplicate_text = (
        generate_text(2 * passage_words, name) for name in ("alone", "twice")
    )
    id_edge_cases = [
        (None, passages[0]),
        (None, unique_text),
        (600, unique_text),
        (601, duplicate_text),
        (601, duplicate_text),
        (601, passages[1]),
    ]
    return [*docs, *id_edge_cases, (2**63 - 1, passages[2])]
