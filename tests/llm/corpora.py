"""Small corpora for the tests. All text is synthetic."""

import random

import pyarrow as pa

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row chunk digest draw size rows copies rank length score count node root class_id n_words"
    " spans tail text_hash host rule verdict hits _slice _rows _salt a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu ñe ßa".split()
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with nulls, blanks, duplicate rows and IDs, and a long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        *[(5, generate_text(5, 60))] * 3,
        (6, generate_text(6, 40)),
        (6, generate_text(7, 50)),
        (None, generate_text(8, 30)),
        (None, None),
        (
            -(2**63),
            "  naïve\u00a0café 日本語 🙂 e\u0301 <|endoftext|>  it's \x00 1234\n\n",
        ),
        (2**63 - 2, generate_text(9, 30_000)),
    ]


def table(spark, rows, schema="doc_id long, text string", clashing: bool = False):
    """Create a DataFrame from tuples; ``clashing`` adds ``CONFLICTING_COLUMNS`` as strings."""
    arrow_types = {
        "int": pa.int32(),
        "long": pa.int64(),
        "double": pa.float64(),
        "string": pa.string(),
        "array<double>": pa.list_(pa.float64()),
    }
    fields = [field.split() for field in schema.split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], arrow_types[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    for name in CONFLICTING_COLUMNS if clashing else ():
        columns.setdefault(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(pa.table(columns))


def sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
