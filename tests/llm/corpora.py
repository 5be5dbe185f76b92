"""Small test corpora. All text is synthetic."""

import random
import re

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row words start hash hashes key number head fingerprint size kept chunk ids cut n_words body"
).split()

_SYLLABLES = "ka lo mi ra ten sol vé ün ção the".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            ["", "", ","]
        )

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, repetition, ties, duplicates, shared passages and unusual Unicode."""
    rng = random.Random(7)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 900)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "Two WORDS",
        "two words",
        original,
        original,
        original.replace(" the ", " a ", 1),
        original.upper(),
        f"{generate_text(rng, 31)} {passage}\n\n{generate_text(rng, 9)}",
        f"  {passage.replace(' ', '  ', 20)}\t{generate_text(rng, 40)} {passage} ",
        "echo " * 200,
        "echo " * 13,
        "the same line again\n" * 12 + "\n \n",
        "no break space   x\u0085y \x1c\x1f \x00 İß ΣΑΣ é ≮ 😀😀 漢字 кот",
        "it's  we'll 'S don't   \n\n  12345.6 a1b2 <|endoftext|> x'' ### $$$ | | |",
        "Released under the MIT License. Licensed under CC BY-NC 4.0.",
        "a" * 30_000,
        generate_text(rng, 40_000),
        *(generate_text(rng, rng.randint(1, 400)) for _ in range(60)),
    ]
    rows = [(3 * index - 7, text) for index, text in enumerate(texts)]
    rows += [rows[6], rows[6], rows[0], (rows[10][0], passage), (2**62, passage)]
    rows += [(None, original), (None, None), (None, generate_text(rng, 50))]
    rng.shuffle(rows)
    return rows


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame of `(doc_id, text)` rows with extra columns to expose name collisions."""
    docs = make_dataframe(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )
    extra_columns = (f"'{name}' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    return docs.selectExpr(
        "*", *extra_columns, "string(null) as lang", "map(1, 2) as `odd.name`"
    )
