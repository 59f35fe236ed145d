"""Synthetic documents for the tests."""

import os
import random

import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tests.helpers import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka ki ku ma mi mu ta ti tu na ni nu".split(),
    "bb": "sch ber ung lich heit ver ein ach tz pf ö ü".split(),
    "cc": "по ст ра но ть ов ен ли ка го ще ый".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 !!!",
    "\xa0\u2003\u0085\u3000",
    "nul\0inside and\ra return\n\nlast line\n",
    "Cafe\u0301 ΟΔΟΣ İstanbul STRAẞE 中文 😀👩\u200d👩\u200d👧",
]


def generate_prose(num_words, seed, lang="aa"):
    """Generate deterministic lines of sentences in a synthetic language."""
    rng, parts = random.Random(f"{seed} {lang}"), []
    for _ in range(num_words):
        parts.append("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))))
        parts.append(rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts[:-1]) + "."


def replace_random_words(text, num_replacements, seed):
    """Replace randomly chosen words in the text with random tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.getrandbits(24):x}"
    return " ".join(words)


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id bigint, text string", enumerate(texts)).repartition(
        partitions
    )


def collect_ordered(df, *columns):
    """Collect rows sorted by ``doc_id``, as values for one column or tuples for several."""
    rows = [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def load(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def load_reference_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
