"""Small test corpora. All text is synthetic."""

import random

SYLLABLES = "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro sé sü ta te ti to".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row score words key rank tie place weight text_hash node region cleaned stratum _range seeds label".split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(seed, count=60):
    return " ".join(words(seed, count))


def mutate_text(text, seed, n_edits):
    rng = random.Random(seed)
    mutated_words = text.split()
    for word in words(f"edit {seed}", n_edits):
        mutated_words[rng.randrange(len(mutated_words))] = word
    return " ".join(mutated_words)


LONG_TEXT = "\n".join(random_text(f"long {line}", 100) for line in range(2500))
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c\n"),
    (9004, "one"),
    (9005, "É é K k İ x y \x00 \x1c 🙂🙂 日本語\u0085z"),
    (9006, random_text("repeated row")),
    (9006, random_text("repeated row")),
    (9007, random_text("shared id a")),
    (9007, random_text("shared id b")),
    (None, random_text("no id")),
    (None, None),
    (-(2**63), random_text("lowest id")),
    (2**63 - 1, LONG_TEXT),
]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, adding null columns that collide with internal column names."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.selectExpr(
        "*", *(f"CAST(NULL AS string) AS {name}" for name in CONFLICTING_COLUMNS)
    )
