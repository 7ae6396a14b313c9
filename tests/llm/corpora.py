"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at es ou ing".split(),
    "de": "sch ung ein ver keit ä ü ß ach lich ge be".split(),
    "ru": "ра но ст ов ко ли ны же бы чи".split(),
}

# Null, empty and blank texts, null and duplicate IDs, a duplicate row, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (9004, "one id"),
    (9004, "for two different texts"),
    (9005, "a row that comes twice"),
    (9005, "a row that comes twice"),
    (-(2**63), "\x00 İ ẞ \U0001f600 \u00a0 日本語"),
    (2**63 - 1, "12345 !!!"),
]

# Names that can collide with the columns the operators add.
CONFLICTING_COLUMN_NAMES = (
    "document",
    "score",
    "size",
    "kept",
    "node",
    "root",
    "block",
    "leaks",
    "a.b c",
)


def generate_text(seed, num_words, language="en"):
    """Generate synthetic words from the syllables of the given language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed=0):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(spark, rows, schema="doc_id bigint, text string", clashing=False):
    """Create a multi-partition DataFrame, adding `CONFLICTING_COLUMN_NAMES` if `clashing` is set."""
    docs = spark.createDataFrame(list(rows), schema).repartition(3)
    extra_columns = (
        [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
        if clashing
        else []
    )
    return docs.selectExpr("*", *extra_columns)
